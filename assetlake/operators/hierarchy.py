"""Following parent keys to the top of a hierarchy of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlake.operators.schema import q
from assetlake.session import checkpoint_dir, warehouse_dir


def trace_roots(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """``(key, root, depth, has_loop)`` for every different ``key``.

    A parent that is NULL or no key counts as none.  Where parents lead into a
    loop, ``root`` is the smallest key on the loop and ``depth`` is NULL.

    Every step doubles how far each row looks ahead, so a chain of a thousand
    parents takes ten joins.  A step that reaches no further end leaves only
    loops, and these are known once rows look ahead as far as there are rows.
    Each step is checkpointed.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark, f"{warehouse_dir(spark)}/checkpoints")
    nodes = rows.select(F.col(q(key)).alias("id"), F.col(q(parent)).alias("next")).where("id is not null").dropDuplicates(["id"])
    known = nodes.select(F.col("id").alias("next"), F.lit(True).alias("known"))
    linked = nodes.join(known, "next", "left").select("id", F.when(F.col("known"), F.col("next")).alias("next")).checkpoint()
    top = linked.where("next is null").select("id", F.col("id").alias("root"), F.lit(0).cast("long").alias("depth"))
    # Rows on their way: where they have looked to, how many steps, and the least key passed.
    state = linked.where("next is not null").select("id", "next", F.lit(1).cast("long").alias("steps"), F.col("id").alias("low"))
    reached, waiting, ahead, only_loops = top, state.count(), 1, False
    while waiting and not (only_loops and ahead >= waiting):
        if not only_loops:
            ends = reached.select(F.col("id").alias("next"), "root", "depth")
            reached = reached.unionByName(state.join(ends, "next").select("id", "root", (F.col("steps") + F.col("depth")).alias("depth")).checkpoint())
        ahead_of = state.select(F.col("id").alias("next"), F.col("next").alias("further"), F.col("steps").alias("more"), F.col("low").alias("lower"))
        state = state.join(ahead_of, "next").select(
            "id", F.col("further").alias("next"), (F.col("steps") + F.col("more")).alias("steps"), F.least("low", "lower").alias("low")
        ).checkpoint()
        left = state.count()
        only_loops, waiting, ahead = only_loops or left == waiting, left, 2 * ahead
    # What a row looks ahead to lies on the loop by now, and has passed all of it.
    loops = state.select("id", "next").join(state.select(F.col("id").alias("next"), F.col("low").alias("root")), "next")
    loops = loops.select("id", "root", F.lit(None).cast("long").alias("depth"), F.lit(True).alias("has_loop"))
    return reached.withColumn("has_loop", F.lit(False)).unionByName(loops).withColumnRenamed("id", key)
