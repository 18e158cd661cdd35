"""Near-duplicates by MinHash against comparing all pairs of small invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from assetlake.llm import minhash


def plain_set(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


def plain_components(rows: list[tuple], width: int) -> dict[int, int]:
    sets, root = {i: plain_set(t, width) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def edited(words: list[str], changes: int, pick: random.Random) -> str:
    words = list(words)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10_000)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick, rows = random.Random(8), []
    for _ in range(8):
        words = [f"w{pick.randrange(3_000)}" for _ in range(pick.choice([12, 60, 150]))]
        rows += [edited(words, pick.randrange(len(words) // 8), pick) for _ in range(12)]
        chain = words
        for _ in range(6):  # each like the one before, the last unlike the first
            chain = edited(chain, len(words) // 25 + 1, pick).split()
            rows.append(" ".join(chain))
    rows += [None, "", " \n", "one", "ONE", "one two", "One\ttwo", "a b a b a b", "b a b", rows[0], rows[0].upper()]
    pick.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("tile", [4_000, 5], ids=["whole-groups", "tiles"])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, rows, tile):
    monkeypatch.setattr(minhash, "TILE", tile)
    monkeypatch.setattr(minhash, "TILE_SHINGLES", 500 * tile)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, node string, id string").repartition(3)
    found = {r["doc_id"]: r for r in minhash.near_duplicates(docs, width=2).collect()}
    expected = plain_components(rows, 2)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(plain_set(t, 2)) for i, t in rows}
    assert {i: r["kept"] for i, r in found.items()} == {i: i == c for i, c in expected.items()}


def test_estimates_are_close():
    pick = np.random.default_rng(1)
    for share in (0.5, 0.8, 0.95):
        both = pick.integers(0, 1 << 63, 4_000, dtype=np.uint64)
        cut = int(4_000 * (1 - share) / 2)
        a, b = (minhash.packed(minhash.minima(np.sort(s))).view(np.uint64) for s in (both[cut:], both[: 4_000 - cut]))
        equal = int(minhash.agreement(a, b[None])[0])
        assert minhash.least_agreement(share) <= equal
        assert abs((equal / minhash.HASHES - 0.25) / 0.75 - share) < 0.15


def test_marked_texts_are_kept_and_most_others_are_not(spark):
    docs = spark.range(4_000).selectExpr("id", "concat('text ', id) as text")
    kept = docs.where("id % 10 = 0").select(minhash.text_key(F.col("text")).alias("key"))
    found = {r["id"] for r in minhash.without_most_others(docs, kept).collect()}
    assert set(range(0, 4_000, 10)) <= found and len(found) < 410


def test_no_rows(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
