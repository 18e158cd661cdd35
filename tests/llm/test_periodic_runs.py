"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from assetlake.llm import periodic_runs, queries


def plain_runs(words: list, least_words: int = 24) -> list[tuple[int, int, int]]:
    """(start, length, shortest period) of every run, in order."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least_words, 3 * period) and end > start:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def invented(pick: random.Random) -> list[int]:
    words = [pick.randrange(pick.choice([1, 2, 3, 40])) for _ in range(pick.choice([0, 1, 7, 40, 200]))]
    if words and pick.random() < 0.6:
        start, period = pick.randrange(len(words)), pick.randint(1, 12)
        words[start:] = [words[start : start + period][k % len(words[start : start + period])] for k in range(len(words) - start)]
    return words + [pick.randrange(40) for _ in range(pick.randrange(20))]


@pytest.mark.parametrize("points", [7, 1_000_000])
def test_runs_equal_trying_everything(monkeypatch, points):
    monkeypatch.setattr(periodic_runs, "POINTS", points)
    pick = random.Random(points)
    for _ in range(60):
        texts = [invented(pick) for _ in range(pick.randint(1, 6))]
        sizes = np.array([len(t) for t in texts])
        codes = np.array([c for k, t in enumerate(texts) for c in [*t, 1_000 + k]])
        starts = (np.cumsum(sizes + 1) - sizes - 1).tolist()
        expected = [[s + at, s + at + n, p] for at, t in zip(starts, texts) for s, n, p in plain_runs(t, 6)]
        assert periodic_runs.runs_of(codes, sizes, 6, 3).tolist() == expected


def test_digests_and_collapsed_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "CHUNK", 300)
    pick = random.Random(4)
    texts = [" ".join(f"w{c}" for c in invented(pick)) for _ in range(40)]
    texts += [None, "", " \t\n", "a\x0bb c d " * 9, "x " * 2_000, texts[3], texts[3]]
    rows = [(k, t, "kept") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic string").repartition(2)
    found = {r["doc_id"]: r for r in queries.periodic_run_digests(docs).collect()}
    assert len(found) == len(rows)
    for number, text, _ in rows:
        words = (text or "").encode().split()
        runs, row = plain_runs(words), found[number]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1_000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(kept).hexdigest()


def test_no_rows_and_short_runs(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.collapse_runs(nothing).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(nothing, least_times=2)
