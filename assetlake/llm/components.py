"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlake.llm.working import WorkingTables


def connected_components(edges: DataFrame, tables: WorkingTables) -> DataFrame:
    """``(node, root)`` for every node that has an edge, ``root`` being the
    smallest node of its component.

    ``edges`` has two columns of one orderable type.  Alternating star steps
    hang every neighbour on the smallest one until nothing moves, which takes
    a number of steps logarithmic in the longest path.  Each step's smallest
    neighbours are pre-aggregated and written before they are joined, so a
    node with very many neighbours is split over tasks.
    """
    left, right = edges.columns
    current = tables.save(
        "edges-0",
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a <> b").distinct(),
    )
    seen, step = None, 0
    while seen != (state := _fingerprint(current)):
        seen = state
        for larger_only in (True, False):
            both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else current
            step += 1
            least = tables.save(f"least-{step}", both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")))
            hung = both.join(least, "a")
            if larger_only:
                moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
            else:
                moved = hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
            current = tables.save(f"edges-{step}", moved.where("a <> b").distinct())
            tables.drop(f"least-{step}", f"edges-{step - 1}")
    roots = current.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 20))).first())
