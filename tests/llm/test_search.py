"""Block-max pruning against scoring every document, on made-up words."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from assetlake.llm import search


@pytest.mark.parametrize("block", [1, 3, 64])
def test_pruned_search_equals_scoring_everything(block):
    pick = np.random.default_rng(block)
    texts = [" ".join(f"w{min(w, 400)}" for w in pick.zipf(1.3, pick.integers(0, 60))) for _ in range(300)]
    ids = pick.permutation(300).tolist()
    ids[5], texts[9], texts[11] = ids[4], texts[8], None
    rows = search._packed(list(search.index_shard(ids, texts, block)), 0)
    rows["number"] = range(-1, len(rows) - 1)
    shard, mean = search.Shard(rows, 25.0, block), 25.0
    held = [Counter((t or "").split()) for t in texts]
    numbers = dict(zip(rows["word"], rows["number"]))
    for text in texts[:40]:
        words = sorted(set((text or "").split()), key=numbers.get)
        weights = pick.uniform(0.1, 5, len(words))
        best = {}
        for doc_id, own in zip(ids, held):
            norm = search.K1 * (1 - search.B + search.B * sum(own.values()) / mean)
            score = sum(x * own[w] * (search.K1 + 1) / (own[w] + norm) for w, x in zip(words, weights) if own[w])
            best[doc_id] = max(best.get(doc_id, 0), score)
        expected = sorted(((i, s) for i, s in best.items() if s), key=lambda x: (-round(x[1], 9), x[0]))[:10]
        found = shard.best(np.array([numbers[w] for w in words], np.int64), weights, 10)
        assert [i for i, _ in found] == [i for i, _ in expected]
        assert [s for _, s in found] == pytest.approx([s for _, s in expected])


def test_blocks_that_cannot_reach_the_best_are_not_read(monkeypatch):
    texts = ["rare " * 5 if k < 20 else "common word" for k in range(2_000)]
    rows = search._packed(list(search.index_shard(list(range(2_000)), texts, 10)), 0)
    rows["number"] = range(-1, len(rows) - 1)
    shard, read = search.Shard(rows, 2.0, 10), []
    scores = shard._scores
    monkeypatch.setattr(shard, "_scores", lambda entries, *rest: read.append(len(entries)) or scores(entries, *rest))
    numbers = dict(zip(rows["word"], rows["number"]))
    found = shard.best(np.array(sorted([numbers["rare"], numbers["common"]])), np.array([9.0, 0.1]), 10)
    assert [i for i, _ in found] == list(range(10)) and sum(read) <= 10


@pytest.mark.parametrize("frequent", [0.0, 1 / 8, 2.0])
def test_long_queries_scored_together_equal_single_ones(monkeypatch, frequent):
    monkeypatch.setattr(search, "LONG", 50)
    monkeypatch.setattr(search, "FREQUENT", frequent)
    pick = np.random.default_rng(7)
    texts = [" ".join(f"w{min(w, 300)}" for w in pick.zipf(1.3, pick.integers(0, 80))) for _ in range(400)]
    texts[40:70] = [texts[40]] * 30  # more equal scores than are asked for
    ids = pick.permutation(400).tolist()
    ids[5] = ids[4]
    rows = search._packed(list(search.index_shard(ids, texts)), 0)
    rows["number"] = range(-1, len(rows) - 1)
    shard, numbers = search.Shard(rows, 30.0), dict(zip(rows["word"], rows["number"]))
    queries = [np.array(sorted(numbers[w] for w in set(t.split())), np.int64) for t in texts[:90]]
    queries = [(q, pick.uniform(0.1, 5, len(q))) for q in queries]
    expected = [shard.best(*q, 10) for q in queries]
    single = []
    best = shard.best
    monkeypatch.setattr(shard, "best", lambda *q: single.append(q) or best(*q))
    found = dict(shard.best_of_each(queries, 10))
    assert [found[k] for k in range(90)] == expected and len(single) < 20


def test_shards_asked_in_turn_leave_only_the_best_of_all():
    pick = np.random.default_rng(3)
    texts = [" ".join(f"w{min(w, 200)}" for w in pick.zipf(1.3, pick.integers(1, 60))) for _ in range(400)]
    numbers = {w: k for k, w in enumerate(sorted({w for t in texts for w in t.split()}))}
    queries = [np.array(sorted(numbers[w] for w in set(t.split())), np.int64) for t in texts[:50]]
    queries = [(q, pick.uniform(0.1, 5, len(q))) for q in queries]

    def shard(ids):
        rows = search._packed(list(search.index_shard(ids, [texts[k] for k in ids])), 0)
        rows["number"] = [numbers.get(w, -1) for w in rows["word"]]
        return search.Shard(rows, 30.0)

    expected = dict(shard(list(range(400))).best_of_each(queries, 10))
    best, given = search.Best(len(queries), 10), []
    for start in range(0, 400, 50):
        for place, hits in shard(list(range(start, start + 50))).best_of_each(queries, 10, best.least):
            given.append(len(hits))
            if hits:
                best.add(place, hits)
    rows = [r for batch in best.rows(np.arange(50)) for r in batch.to_pylist()]
    for place in range(50):
        found = [(r["id"], r["score"]) for r in rows if r["query"] == place]
        assert [i for i, _ in found] == [i for i, _ in expected[place]]
        assert [s for _, s in found] == pytest.approx([s for _, s in expected[place]])
    assert len(rows) <= 500 and sum(given) < 50 * 8 * 10
