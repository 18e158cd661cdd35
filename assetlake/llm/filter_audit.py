"""How filters of documents interact, over every order in which they can run.

A filter pipeline reports what each filter removed, but that number depends on
what ran before it.  Running all orders would read the corpus once for each of
them (120 times for five filters).  Here it is read once:

1. every document gets a mask of the filters it fails, and documents are
   counted by part and mask;
2. the orders are ranked lexicographically by their Lehmer code, so all orders
   that begin alike are neighbours.  A document leaves at the first filter in
   its mask, which depends only on how an order begins; for each mask and step
   the orders in question are a few intervals of ranks;
3. a mask's count is added where an interval begins and taken away where it
   ends, and running sums over the ranks give every order's figures.

Defined results: NULL texts count as empty and a NULL part as ''; equal texts
with equal ids are not copies of each other; a document without an id is never
a later copy, and carries no flag; several rows of flags for one id count as
one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetlake.llm.working import WorkingTables

#: More filters would have too many orders to report.
MOST_FILTERS = 6
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text: what stands between spaces and line breaks."""
    return F.array_remove(F.split(text, SPACE), "")


def order_rank(order: tuple[int, ...], filters: int) -> int:
    """Lexicographic rank of the first order that begins with ``order``."""
    left, rank = list(range(filters)), 0
    for place, item in enumerate(order):
        rank += left.index(item) * factorial(filters - 1 - place)
        left.remove(item)
    return rank


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """``(mask, step, low, high)``: in the orders ranked ``low`` to ``high - 1``,
    documents that fail the filters in ``mask`` leave at ``step``."""
    found = defaultdict(list)
    for step in range(1, filters + 1):
        for begun in permutations(range(filters), step):
            low = order_rank(begun, filters)
            later = [f for f in range(filters) if f not in begun]
            for chosen in range(1 << len(later)):
                mask = 1 << begun[-1] | sum(1 << f for k, f in enumerate(later) if chosen >> k & 1)
                ends = found[mask, step]
                if ends and ends[-1][1] == low:
                    ends[-1][1] += factorial(filters - step)
                else:
                    ends.append([low, low + factorial(filters - step)])
    return [(mask, step, low, high) for (mask, step), ends in found.items() for low, high in ends]


def count_masks(docs: DataFrame, checks: dict[str, Column], part: Column, flags: DataFrame | None, id_col: str, text_col: str) -> DataFrame:
    """``(part, mask, docs, flagged...)``.  The last filter, whose bit follows
    those of ``checks``, is failed by later copies of a text."""
    names = [c for c in flags.columns if c != id_col] if flags is not None else []
    mask = F.lit(0)
    for bit, failed in enumerate(checks.values()):
        mask = mask + F.when(failed, 1 << bit).otherwise(0)
    told = docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)).alias("digest"),
        F.coalesce(part, F.lit("")).alias("part"),
        mask.alias("mask"),
    )
    if names:
        known = flags.groupBy(F.col(id_col).alias("id")).agg(*[F.max(F.coalesce(F.col(n) == 1, F.lit(False))).alias(n) for n in names])
        told = told.join(known, "id", "left")
    marks = [F.coalesce(F.col(n), F.lit(False)).alias(n) for n in names]
    # Equal texts fail the same checks, so a group of copies is a few rows from here on.
    rows = told.groupBy("digest", "id", "part", "mask", *marks).agg(F.count("*").alias("n"))
    groups = rows.groupBy("digest", "part", "mask", *names).agg(F.sum("n").alias("n"), F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"), F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"))
    least = F.min("first.id").over(Window.partitionBy("digest"))
    first = F.col("unnamed") + F.when(F.col("first.id") == F.col("least"), F.col("first.n")).otherwise(0)
    split = F.explode(F.array(F.struct(F.col("mask").alias("bits"), first.alias("docs")), F.struct((F.col("mask") + (1 << len(checks))).alias("bits"), (F.col("n") - first).alias("docs"))))
    counted = groups.withColumn("least", least).select("part", *names, split.alias("s")).select("part", *names, "s.*")
    flagged = [F.sum(F.when(F.col(n), F.col("docs")).otherwise(0)).alias(f"docs_{n}") for n in names]
    return counted.groupBy("part", F.col("bits").alias("mask")).agg(F.sum("docs").alias("docs"), *flagged)


def audit_filters(
    docs: DataFrame,
    checks: dict[str, Column],
    copies: str,
    part: Column,
    flags: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per part, order of the filters and step of the order.

    ``checks`` maps one-letter names to conditions that a document fails by;
    ``copies`` names one more filter, failed by texts that a smaller id has
    too.  ``flags`` has a 0/1 column for each kind of document whose removal is
    to be counted.  Columns: ``part``, ``filter_order``, ``step``, then counts
    of documents: ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter but removed before), ``unique_fails`` (failing no other
    filter), ``removed_<flag>``, and ``shapley``, what the step's filter
    removes over all orders together.
    """
    names = [*checks, copies]
    if len(names) > MOST_FILTERS or any(len(n) != 1 for n in names) or len(set(names)) < len(names):
        raise ValueError(f"up to {MOST_FILTERS} filters with different one-letter names can be audited")
    spark, orders = docs.sparkSession, factorial(len(names))
    masks = WorkingTables(spark, "filter-audit").save("masks", count_masks(docs, checks, part, flags, id_col, text_col))
    sums = [c for c in masks.columns if c.startswith("docs")]

    intervals = spark.createDataFrame(removal_intervals(len(names)), "mask int, step int, low int, high int")
    ends = F.explode(F.array(F.struct(F.col("low").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("high").alias("rank"), F.lit(-1).alias("sign"))))
    changes = masks.join(F.broadcast(intervals), "mask").select("part", "step", *sums, ends.alias("e"))
    changes = changes.select("part", "step", "e.rank", *[(F.col(c) * F.col("e.sign")).alias(c) for c in sums]).where(F.col("rank") < orders)

    bits = [F.col("mask").bitwiseAND(F.lit(1 << k)) > 0 for k in range(len(names))]
    totals = masks.groupBy("part").agg(
        F.sum("docs").alias("all"),
        F.array(*[F.sum(F.when(bit, F.col("docs")).otherwise(0)) for bit in bits]).alias("fails"),
        F.array(*[F.sum(F.when(F.col("mask") == 1 << k, F.col("docs")).otherwise(0)) for k in range(len(names))]).alias("alone"),
    )
    grid = totals.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step"))
    grid = grid.select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))).alias("rank"), *[F.lit(0).cast("long").alias(c) for c in sums])
    by_rank = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    removed = changes.unionByName(grid).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in sums])
    removed = removed.select("part", "step", "rank", *[F.sum(c).over(by_rank).alias(c) for c in sums])

    ranked = F.array(*[F.lit("".join(o)) for o in permutations(names)])
    order = F.element_at(ranked, F.col("rank") + 1)
    number = F.array_position(F.array(*map(F.lit, names)), F.substr(order, F.col("step"), F.lit(1))).cast("int")
    told = removed.join(totals, "part").select("*", order.alias("filter_order"), number.alias("filter"))
    so_far = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return told.select(
        "part",
        "filter_order",
        "step",
        (F.col("all") - F.sum("docs").over(so_far)).alias("kept"),
        F.col("docs").alias("removed"),
        (F.element_at("fails", F.col("filter")) - F.col("docs")).alias("redundant"),
        F.element_at("alone", F.col("filter")).alias("unique_fails"),
        *[F.col(c).alias(c.replace("docs", "removed", 1)) for c in sums[1:]],
        F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
