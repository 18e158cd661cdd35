"""Set operations over frames and key columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlake.operators.schema import q


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping repeats; absent columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def stack_keys(df: DataFrame, columns: list[str], out: str) -> DataFrame:
    """Stack several key columns into one distinct non-NULL key set."""
    stacked = df.select(F.explode(F.array(*[F.col(q(c)) for c in columns])).alias(out))
    return stacked.where(F.col(q(out)).isNotNull()).distinct()


def replace_groups(df: DataFrame, key: str, corrected: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Remove every row of the listed keys and append their corrected rows.

    ``listed`` defaults to the keys of ``corrected``.  Rows of unlisted keys stay
    as they are, repeats included.
    """
    keys = (listed if listed is not None else corrected).select(F.col(q(key)).alias("__rk"))
    kept = df.join(keys, F.col(q(key)) == F.col("__rk"), "left_anti")
    return kept.unionByName(corrected, allowMissingColumns=True)
