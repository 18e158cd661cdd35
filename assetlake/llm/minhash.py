"""Near-duplicate texts by b-bit MinHash, confirmed on whole shingle sets.

Every text becomes the set of its word shingles, and texts with equal sets are
one node from there on.  Of ``HASHES`` random orders of all shingles, the least
member of a set under each is its signature; two sets agree in a share of their
minima that is close to their Jaccard similarity.

* Bands of ``ROWS`` minima make the candidates: sets that agree in a whole band
  share a bucket.  At a similarity of 0.8 a pair shares none of the buckets once
  in about 20 million cases.
* ``BITS`` low bits of each minimum are kept and packed.  Equal minima have equal
  bits, others agree by chance once in 2 ** BITS; counting bits and correcting
  for that chance estimates the similarity, and pairs whose estimate is five
  standard errors too low are put aside.
* What is left is decided by the sets themselves, compared in full.

No step lists the pairs of a group.  Within a bucket, sets are reached from one
another, and only the link that reached each one is kept; what hangs together
by estimates is a cluster.  Within clusters the same walk follows exact
similarities.  Groups too large for one task are searched in tiles, every tile
with every other, so no pair is missed.

Defined results: NULL texts and texts without words have an empty set, which is
linked with nothing; rows with equal texts share a component; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import sqrt

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlake.llm.components import connected_components
from assetlake.llm.working import WorkingTables, keep_documents, text_key

HASHES, BITS = 256, 2
#: Minima in a band, and bands; together they use the first half of the hashes.
ROWS, BANDS = 4, 32
#: Sets of a bucket, and shingles of a cluster, that are compared in one task.
TILE, TILE_SHINGLES = 4_000, 2_000_000
#: Bits that mark which texts are asked for.
MARKS = 1 << 26
#: Shingles hashed at once.
BLOCK = 1 << 10

_random = np.random.default_rng(13)
_FACTORS = _random.integers(0, 1 << 31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
_PLACES = (np.arange(HASHES) % (64 // BITS) * BITS).astype(np.uint64)
#: The lowest bit of each packed minimum.
_LOWEST = np.uint64(sum(1 << k for k in range(0, 64, BITS)))
_LONGS = HASHES * BITS // 64
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ numbers >> np.uint64(32)) * _MIX
    return numbers ^ numbers >> np.uint64(29)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        shingles = _mixed(shingles * _MIX + hashes[k : k + len(shingles)])
    return np.unique(shingles)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least hash of a set under each random order."""
    hashes, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(hashes), BLOCK):
        mixed = hashes[at : at + BLOCK] * _FACTORS
        mixed += _SHIFTS
        np.minimum(least, mixed.min(axis=1), out=least)
    return least


def packed(least: np.ndarray) -> np.ndarray:
    """``BITS`` bits of each minimum, as signed 64-bit numbers.  The lowest
    twelve are passed over, as multiplication mixes them least."""
    low = (least >> np.uint32(12) & np.uint32((1 << BITS) - 1)).astype(np.uint64) << _PLACES
    return np.bitwise_or.reduce(low.reshape(_LONGS, -1), axis=1).view(np.int64)


def band_keys(least: np.ndarray) -> list[int]:
    bands = least[: ROWS * BANDS].reshape(BANDS, ROWS)
    return [xxhash.xxh3_64_intdigest(row.tobytes(), k) - (1 << 63) for k, row in enumerate(bands)]


def least_agreement(similarity: float) -> int:
    """Equal minima that a pair of this similarity has, less five standard errors."""
    chance = 2.0**-BITS
    equal = similarity + (1 - similarity) * chance
    return int(HASHES * equal - 5 * sqrt(HASHES * equal * (1 - equal)))


def agreement(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many kept minima a packed signature shares with each of others."""
    differing = others ^ one
    for bit in range(1, BITS):
        differing |= (others ^ one) >> np.uint64(bit)
    return HASHES - np.bitwise_count(differing & _LOWEST).sum(axis=1, dtype=np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``(id, key, node, n_shingles, bits, bands)`` per row of ``(id, text)``;
    equal sets have the same node, empty ones none."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, key in zip(batch["id"], batch["text"], batch["key"]):
                held = shingle_set(text, width)
                least = minima(held)
                rows.append((doc_id, key, _node(held), len(held), packed(least), band_keys(least) if len(held) else []))
            yield pd.DataFrame(rows, columns=["id", "key", "node", "n_shingles", "bits", "bands"])

    schema = f"id {docs.schema['id'].dataType.simpleString()}, key long, node binary, n_shingles long, bits array<long>, bands array<long>"
    return docs.withColumn("key", text_key(F.col("text"))).mapInPandas(signed, schema)


def _node(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def whole_sets(docs: DataFrame, width: int) -> DataFrame:
    """``(node, shingles)`` of texts that all have different sets."""

    def told(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                held = [shingle_set(text, width) for text in batch["text"][at : at + 500]]
                yield pd.DataFrame({"node": map(_node, held), "shingles": [h.view(np.int64) for h in held]})

    return docs.select("text").mapInPandas(told, "node binary, shingles array<long>")


def walk(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected among ``count`` members.
    ``near`` picks, of some members, those that one member is linked with."""
    left = np.arange(count)
    while len(left) > 1:
        root, left, reached = left[0], left[1:], [left[0]]
        while reached and len(left):
            found = near(reached.pop(), left)
            if len(found):
                reached.extend(found)
                yield from ((root, k) for k in found)
                left = np.setdiff1d(left, found, assume_unique=True)


def similar_signatures(group: pd.DataFrame, least: int) -> Iterator[tuple[int, int]]:
    bits = np.stack(group["bits"].to_numpy()).view(np.uint64)
    return walk(len(bits), lambda k, left: left[agreement(bits[k], bits[left]) >= least])


def similar_sets(group: pd.DataFrame, least: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets with a Jaccard similarity of ``percent`` or more."""
    bits = np.stack(group["bits"].to_numpy()).view(np.uint64)
    sizes = group["shingles"].map(len).to_numpy()
    first = np.cumsum(sizes) - sizes
    known, shingles = np.unique(np.concatenate(group["shingles"].to_numpy()), return_inverse=True)
    held = np.zeros(len(known), np.int32)

    def near(k: int, left: np.ndarray) -> np.ndarray:
        left = left[agreement(bits[k], bits[left]) >= least]
        own = shingles[first[k] : first[k] + sizes[k]]
        held[own] = 1
        if 4 * len(left) > len(sizes):
            common = np.add.reduceat(held[shingles], first)[left]
        else:
            common = np.array([held[shingles[first[j] : first[j] + sizes[j]]].sum() for j in left], np.int64)
        held[own] = 0
        return left[100 * common >= percent * (sizes[k] + sizes[left] - common)]

    return walk(len(bits), near)


def linked_in_groups(members: DataFrame, tiles: DataFrame, links: Callable[[pd.DataFrame], Iterator[tuple[int, int]]]) -> DataFrame:
    """Distinct ``(left, right)`` found by ``links`` among the ``members`` of each
    ``group``.  ``tiles`` says in how many parts a group is searched, every two of
    them together."""
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    placed = members.join(tiles, "group").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    placed = placed.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("tiles", "own", "other")
    keys = ["group", "low", "high"]

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        found, nodes = [], rows["node"].to_numpy()
        cuts = np.flatnonzero((rows[keys] != rows[keys].shift()).any(axis=1))
        for a, b in zip(cuts, [*cuts[1:], len(rows)]):
            if b - a > 1:
                found.extend((nodes[a + i], nodes[a + j]) for i, j in links(rows[a:b]))
        return pd.DataFrame(found, columns=["left", "right"]).drop_duplicates()

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
            yield linked(rows[~last])
            rest = rows[last]
        if rest is not None:
            yield linked(rest)

    found = placed.repartition(*keys).sortWithinPartitions(*keys, "node").mapInPandas(searched, "left binary, right binary")
    return found.distinct()


def without_most_others(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Documents whose text may be among the keys of ``kept``, found before texts are
    shuffled.  Keys are marked in a bitmap of ``MARKS`` bits, 8 MB at most at any
    size of the corpus; some other texts share a bit and stay."""

    def slot(key: Column) -> Column:
        return F.pmod(key, F.lit(MARKS))

    marks = kept.groupBy(F.bitmap_bucket_number(slot(F.col("key"))).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot(F.col("key")))).alias("marks"))
    own = slot(text_key(F.col("text")))
    place = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring(F.col("marks"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    return docs.join(F.broadcast(marks), (F.bitmap_bucket_number(own) == F.col("bucket")) & marked, "left_semi")


def link_sets(docs: DataFrame, nodes: DataFrame, width: int, similarity: float, tables: WorkingTables) -> DataFrame:
    """``(node, root)`` of all sets that are linked with another one.  ``nodes``
    has the signature of every different set, and the id and key of a text."""
    least, percent = least_agreement(similarity), round(100 * similarity)
    banded = nodes.select("node", F.explode("bands").alias("group"))
    buckets = banded.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    buckets = tables.save("buckets", buckets.select("group", F.ceil(F.col("size") / TILE).cast("int").alias("tiles")))
    members = banded.join(buckets.select("group"), "group").join(nodes.select("node", "bits"), "node")
    alike = tables.save("alike", linked_in_groups(members, buckets, lambda group: similar_signatures(group, least)))

    clusters = connected_components(alike, WorkingTables(docs.sparkSession, "minhash-clusters"))
    clustered = tables.save("clustered", clusters.withColumnRenamed("root", "group").join(nodes.drop("bands", "least"), "node"))
    texts = keep_documents(without_most_others(docs, clustered), clustered.select("id", "key"), "id", "text")
    sizes = clustered.groupBy("group").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("tiles"))
    sets = clustered.select("group", "node", "bits").join(whole_sets(texts, width), "node")
    links = linked_in_groups(sets, sizes, lambda group: similar_sets(group, least, percent))
    return connected_components(tables.save("links", links), tables)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` per row of ``docs``.

    Texts are linked if their sets of ``width``-word shingles have a Jaccard
    similarity of ``similarity``, taken in whole percent, or more.
    ``component_id`` is the smallest id that links lead to, and that document
    is ``kept``.
    """
    tables = WorkingTables(docs.sparkSession, "minhash")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = tables.save("signed", signatures(docs, width))
    named = signed.where("node is not null")
    # Equal sets have equal signatures; any text of a node may stand for it.
    nodes = tables.save("nodes", named.groupBy("node").agg(F.min("id").alias("least"), *[F.first(c).alias(c) for c in ("bits", "bands", "n_shingles")], F.min(F.struct("id", "key")).alias("text")).select("node", "least", "bits", "bands", "n_shingles", "text.*"))
    roots = link_sets(docs, nodes, width, similarity, tables)
    classes = tables.save("classes", nodes.select("node", "least").join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root")))
    smallest = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    of_node = tables.save("components", classes.join(smallest, "root").select("node", "component_id"))
    linked = named.join(of_node, "node").select("id", "n_shingles", "component_id")
    alone = signed.where("node is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
