"""Near-duplicate texts by SimHash, found through an inverted index of the
fingerprints' bytes.

Two 64-bit fingerprints that differ in at most three bits differ in at most
three of their eight bytes, so they share at least five bytes at the same
positions.  The index therefore need not hold single bytes, whose lists would
grow with the corpus: the eight positions have fourteen quadruples (those
whose numbers cancel under XOR) such that any five positions contain one.
Fingerprints listed under the same quadruple and bytes are candidates; a pair
is kept if enough of its bytes agree, and then its bits are compared.

Lists that grow long are split by the same rule over the bits left open,
first by nibbles, then by pairs of bits; after that at most 256 different
fingerprints can share a list.  No list or candidate is dropped.

Defined results: NULL and empty texts have fingerprint zero and are linked
like any other; repeated rows share a component; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlake.llm.components import connected_components
from assetlake.llm.working import WorkingTables, keep_documents, text_key

#: Seed of the shingles' XXH64.
SEED = 42
#: The quadruple rule below holds up to this many differing bits.
MOST_BITS = 3
#: Longer lists of the index are split.
LONG_LIST = 2_000
#: Positions whose numbers cancel under XOR: any five of eight contain one.
QUADRUPLES = [q for q in combinations(range(8), 4) if q[0] ^ q[1] ^ q[2] ^ q[3] == 0]


def fingerprint_text(text: str | None, width: int) -> int:
    """SimHash over ``width``-word shingles, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    spans = zip(starts.tolist(), ends[width - 1 :].tolist()) if len(words) >= width else [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0].astype(np.uint64).astype(np.int64))


def fingerprint(text: Column, width: int = 3) -> Column:
    """The SimHash of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, width) for t in texts], dtype="int64")

    return of(text)


def _masks(level: int) -> list[list[int]]:
    """For each list number of the level before, the bits that its finer lists
    fix: four of eight equal parts of what was still open, and all fixed before."""
    fixed = [0]
    for depth in range(level):
        finer = []
        for mask in fixed:
            free = [bit for bit in range(64) if not mask >> bit & 1]
            size = len(free) // 8
            parts = [sum(1 << bit for bit in free[i * size : (i + 1) * size]) for i in range(8)]
            finer.append([mask | sum(parts[i] for i in q) for q in QUADRUPLES])
        if depth == level - 1:
            return [[m - (1 << 64) if m >> 63 else m for m in row] for row in finer]
        fixed = [m for row in finer for m in row]
    return []


def _lists(points: DataFrame, level: int) -> DataFrame:
    """``(list, bytes, point)``: every list of this level that a point is in."""
    masks = F.array(*[F.array(*[F.lit(m).cast("long") for m in row]) for row in _masks(level)])
    finer = points.select("point", "list", F.posexplode(F.element_at(masks, F.col("list") + 1)).alias("part", "mask"))
    return finer.select(
        (F.col("list") * len(QUADRUPLES) + F.col("part")).cast("int").alias("list"),
        F.col("point").bitwiseAND(F.col("mask")).alias("bytes"),
        "point",
    )


def _whole_lists(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The points of each list with more than one, from rows sorted by list."""
    rest = np.empty((0, 3), dtype=np.int64)
    for batch in batches:
        rows = np.concatenate([rest, batch[["list", "bytes", "point"]].to_numpy(dtype=np.int64)])
        cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        bounds = np.append(0, cuts)
        for k in np.flatnonzero(np.diff(bounds) > 1):
            yield rows[bounds[k] : bounds[k + 1], 2]
        rest = rows[bounds[-1] :]
    if len(rest) > 1:
        yield rest[:, 2]


def _links(points: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected within one list: each found
    point is linked to the one from which its group was reached first."""
    left = np.unique(points).view(np.uint64)
    while len(left) > 1:
        root, left, found = left[0], left[1:], [left[0]]
        while found and len(left):
            differing = left ^ found.pop()
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - bits
            near[near] = np.bitwise_count(differing[near]) <= bits
            if near.any():
                found.extend(left[near])
                yield from ((int(root.astype(np.int64)), int(p)) for p in left[near].astype(np.int64))
                left = left[~near]


def link_fingerprints(points: DataFrame, bits: int, tables: WorkingTables) -> DataFrame:
    """Links ``(left, right)`` whose components are those of all pairs of
    different fingerprints in column ``point`` at most ``bits`` bits apart."""
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"at most {MOST_BITS} differing bits can be searched, not {bits}")

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[int, int]] = []
        for members in _whole_lists(batches):
            found.extend(_links(members, bits))
            if len(found) >= 10_000:
                yield pd.DataFrame(found, columns=["left", "right"])
                found = []
        yield pd.DataFrame(found, columns=["left", "right"], dtype="int64")

    links, open_points = None, points.select("point", F.lit(0).alias("list"))
    for level in (1, 2, 3):
        lists = _lists(open_points, level)
        long_lists = None
        if level < 3:
            counts = lists.groupBy("list", "bytes").count().where(F.col("count") > LONG_LIST)
            long_lists = tables.save(f"long-lists-{level}", counts.select("list", "bytes"))
            if long_lists.isEmpty():
                long_lists = None
        short = lists.join(long_lists, ["list", "bytes"], "left_anti") if long_lists is not None else lists
        part = short.repartition("list", "bytes").sortWithinPartitions("list", "bytes").mapInPandas(linked, "left long, right long")
        links = part if links is None else links.unionByName(part)
        if long_lists is None:
            return links
        open_points = tables.save(f"open-{level}", lists.join(long_lists, ["list", "bytes"], "left_semi").select("point", "list"))
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, bits: int = 3) -> DataFrame:
    """``(id_col, fingerprint, component_id, kept, key)`` per row of ``docs``.

    Rows are linked if their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest id that links lead to, and that document
    is ``kept``.  ``key`` tells apart documents that share an id.
    """
    tables = WorkingTables(docs.sparkSession, "simhash")
    text = F.col(text_col)
    prints = tables.save("prints", docs.select(F.col(id_col).alias("id"), text_key(text).alias("key"), fingerprint(text, width).alias("point")))
    points = tables.save("points", prints.groupBy("point").agg(F.min(F.struct("id", "key")).alias("least")))
    roots = connected_components(link_fingerprints(points, bits, tables), tables)
    classes = points.join(roots.withColumnRenamed("node", "point"), "point", "left").withColumn("root", F.coalesce("root", "point"))
    least = classes.groupBy("root").agg(F.min("least").alias("first"))
    first_of = tables.save("first", classes.join(tables.save("least", least), "root").select("point", "first"))
    return prints.join(first_of, "point").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key"))).alias("kept"),
        "key",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, bits: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, with all columns."""
    kept = near_duplicates(docs, id_col, text_col, width, bits).where("kept").select(F.col(id_col).alias("id"), "key")
    return keep_documents(docs, kept, id_col, text_col)
