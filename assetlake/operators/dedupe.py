"""Deduplication, best-record selection and per-key windows.

"Keep one row per key" is written as ``row_number() = 1`` over a key partition;
Spark plans it with a per-partition group limit before the shuffle, so each map
task forwards at most one row per key and a hot key does not pile up in one
task.  Orders always end in a unique tie-break so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetlake.operators.schema import q


def distinct_keys(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``column``."""
    return df.select(F.col(q(column)).alias(out or column)).where(F.col(q(out or column)).isNotNull()).distinct()


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key by ``order`` (NULL keys form one group)."""
    w = Window.partitionBy(*[F.col(q(k)) for k in keys]).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key by an explicit order (arrival order is not
    stable in a distributed table, so callers name the order)."""
    return latest_per_key(df, keys, order)


def dedupe_by_key(df: DataFrame, keys: list[str] | None = None, order: list[Column] | None = None) -> DataFrame:
    """One row per key, using the key columns that exist.

    With ``order`` the first row by that order wins; without it rows of a key
    are expected to be copies and any is kept.  With no usable key column,
    identical rows are removed.  NULL keys form one group.
    """
    present = [k for k in (keys or []) if k in df.columns]
    if not present:
        return df.distinct()
    if order:
        return latest_per_key(df, present, order)
    return df.dropDuplicates(present)


def dedupe_repeated(df: DataFrame, key: str, repeated: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """:func:`dedupe_by_key` for tables where few keys repeat: only rows of the keys
    listed in ``repeated`` are shuffled, all others stay where they are read."""
    listed = F.broadcast(repeated.select(F.col(q(key)).alias("__repeated")))
    same = F.col(q(key)).eqNullSafe(F.col("__repeated"))
    return df.join(listed, same, "left_anti").unionByName(dedupe_by_key(df.join(listed, same, "left_semi"), [key], order))


def key_multiplicity(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Per key: rows, distinct non-NULL ids, and whether there are several rows."""
    return (
        df.groupBy(F.col(q(key)).alias(key))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(q(id_column))).alias("n_ids"))
        .withColumn("several", F.col("n_rows") > 1)
    )


def pick_survivor(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per non-NULL key, the first by ``order``."""
    return latest_per_key(df.where(F.col(q(key)).isNotNull()), [key], order)


def most_complete(df: DataFrame, key: str, null_count: Column, tie_break: str) -> DataFrame:
    """Per key, the row with the fewest missing cells, ties to the smaller ``tie_break``."""
    return latest_per_key(
        df.where(F.col(q(key)).isNotNull()), [key], [null_count.asc(), F.col(q(tie_break)).asc()]
    )


def reconcile_by_code(df: DataFrame, key: str, code: str, expected_code: Column, row_id: str) -> DataFrame:
    """Resolve keys with several rows by their codes.

    Per ``key``: a single row is kept whatever its code; several rows with exactly
    one distinct non-NULL code keep only the row with the smallest ``row_id``;
    otherwise every row whose code equals ``expected_code`` is kept, none when no
    row does.  The per-key figures come from a partially aggregated group-by
    ("exactly one distinct" is ``min = max``) joined back on the key, so a key
    holding a large share of the rows is reduced map-side and its join can be
    split, instead of sitting whole in one window partition.
    """
    stats = df.groupBy(F.col(q(key)).alias("__sk")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min(F.col(q(code))).alias("__lo"),
        F.max(F.col(q(code))).alias("__hi"),
        F.min(F.col(q(row_id))).alias("__first"),
    )
    joined = df.join(stats, F.col(q(key)).eqNullSafe(F.col("__sk")), "inner")
    one_code = F.col("__lo").isNotNull() & (F.col("__lo") == F.col("__hi"))
    keep = (
        (F.col("__n") == 1)
        | (one_code & (F.col(q(row_id)) == F.col("__first")))
        | (~one_code & (F.col(q(code)) == expected_code))
    )
    return joined.where(F.coalesce(keep, F.lit(False))).drop("__sk", "__n", "__lo", "__hi", "__first")
