"""Joins over time: what held at a moment, what happened shortly before, and what came in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlake.operators.schema import q


def value_periods(changes: DataFrame, key: str, time: str, tie: str, old: str, new: str) -> DataFrame:
    """``(key, valid_from, valid_to, value)`` from a log of changes: the old value
    of a key's first change before it, then each new value until the next change.
    Changes at the same time follow ``tie``.  Open ends are NULL."""
    by_time = Window.partitionBy(q(key)).orderBy(time, tie)
    ordered = changes.where(F.col(time).isNotNull()).withColumns({"__next": F.lead(time).over(by_time), "__n": F.row_number().over(by_time)})
    never = F.lit(None).cast("timestamp")
    later = F.struct(F.col(time).alias("valid_from"), F.col("__next").alias("valid_to"), F.col(new).alias("value"))
    first = F.when(F.col("__n") == 1, F.struct(never.alias("valid_from"), F.col(time).alias("valid_to"), F.col(old).alias("value")))
    return ordered.select(F.col(q(key)).alias(key), F.inline(F.array_compact(F.array(later, first))))


def value_at(rows: DataFrame, key: str, time: str, periods: DataFrame, out: str) -> DataFrame:
    """Add the value that held for ``key`` at ``time`` as ``out``; NULL where no
    period holds the time.  A key has few periods that do not overlap, so every
    row stays one row, and the rows of a busy key can be split over tasks."""
    p = periods.select(F.col(q(key)).alias("__key"), "valid_from", "valid_to", F.col("value").alias(out))
    at = F.col(q(time))
    held = (F.col("valid_from").isNull() | (at >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return rows.join(p, (F.col(q(key)) == F.col("__key")) & at.isNotNull() & held, "left").drop("__key", "valid_from", "valid_to")


def shortly_before(rows: DataFrame, keys: list[str], row_id: str, start: str, end: str, hours: int) -> DataFrame:
    """For each row, the other rows with equal ``keys`` that ended at its start or
    up to ``hours`` before: how many (``earlier``), and the one that ended last
    (``previous_id``, ``previous_end``; ties to the smaller id).  Rows without any
    are left out, and so are NULL keys and times.

    No pair of rows is ever built.  Time is cut into blocks of ``hours``; an end
    counts in its own block and the next, so windows stay small even for a key
    that holds much of the table.
    """
    span = hours * 3_600_000_000
    told = rows.select(*[F.col(q(k)) for k in keys], F.col(row_id).alias("id"), F.unix_micros(start).alias("start"), F.unix_micros(end).alias("end")).dropna(subset=[*keys, "id"])
    block = F.floor(F.col("at") / span)
    ends = told.where("end is not null").select(*keys, "id", F.lit(0).alias("kind"), F.col("end").alias("at"), "end")
    ends = ends.withColumn("block", F.explode(F.array(block, block + 1)))
    starts = told.where("start is not null").select(*keys, "id", F.lit(1).alias("kind"), F.col("start").alias("at"), "end").withColumn("block", block)
    both = ends.unionByName(starts)

    in_order = Window.partitionBy(*keys, "block").orderBy("kind", "at", F.desc("id"))
    last = F.struct("at", F.row_number().over(in_order).alias("n"), "id", F.lag("at").over(in_order).alias("at_before"), F.lag("id").over(in_order).alias("id_before"))
    both = both.withColumn("last", F.when(F.col("kind") == 0, last))
    recent = Window.partitionBy(*keys, "block").orderBy("at").rangeBetween(-span, 0)
    found = both.withColumns({"found": F.count("last").over(recent), "last": F.max("last").over(recent)}).where("kind = 1")

    itself = F.coalesce(F.col("end").between(F.col("at") - span, F.col("at")), F.lit(False))
    # Where the row itself ended last, the end before that one is next in line.
    second = itself & (F.col("last.id") == F.col("id"))
    found = found.withColumn("earlier", F.col("found") - itself.cast("long")).where("earlier > 0")
    return found.select(
        *keys,
        F.col("id").alias(row_id),
        "earlier",
        F.when(second, F.col("last.id_before")).otherwise(F.col("last.id")).alias("previous_id"),
        F.timestamp_micros(F.when(second, F.col("last.at_before")).otherwise(F.col("last.at"))).alias("previous_end"),
    )


def dense_periods(rows: DataFrame, group: str, time: str, hours: int, member: str) -> DataFrame:
    """Longest series of two and more rows of a ``group`` in which each row comes
    at most ``hours`` after the one before: ``(group, first, last, rows, members)``
    with the number of different values of ``member``.  NULL is a group; rows
    without a time are left out.

    Rows of one block of ``hours`` always belong together, so only block
    summaries are put in order.  A group that holds most of the table gives one
    summary per block, not a partition of all its rows.
    """
    gap = hours * 3_600_000_000
    at = F.unix_micros(time)
    told = rows.where(F.col(time).isNotNull()).select(F.col(q(group)).alias("group"), F.col(q(member)).alias("member"), at.alias("at"), F.floor(at / gap).alias("block"))
    told = told.groupBy("group", "block", "member").agg(F.count("*").alias("rows"), F.min("at").alias("first"), F.max("at").alias("last"))
    blocks = told.groupBy("group", "block").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("group").orderBy("block")
    before = F.lag("last").over(in_order)
    begins = F.when(before.isNull() | (F.col("first") - before > gap), F.col("first"))
    series = blocks.withColumn("begins", begins).select(
        F.col("group").alias("__group"), F.col("block").alias("__block"), F.last("begins", ignorenulls=True).over(in_order).alias("begin")
    )
    placed = told.join(series, F.col("group").eqNullSafe(F.col("__group")) & (F.col("block") == F.col("__block")))
    found = placed.groupBy("group", "begin").agg(F.max("last").alias("last"), F.sum("rows").alias("rows"), F.count_distinct("member").alias("members"))
    return found.where("rows > 1").select(
        F.col("group").alias(group), F.timestamp_micros("begin").alias("first"), F.timestamp_micros("last").alias("last"), "rows", "members"
    )
