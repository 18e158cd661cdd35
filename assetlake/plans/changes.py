"""What changed between two versions of a table, for consumers that keep a copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlake.operators.schema import q


def record_key(keys: list[str]) -> Column:
    """The key columns as one text, NULL as empty text."""
    return F.concat_ws("/", *[F.coalesce(F.col(q(k)).cast("string"), F.lit("")) for k in keys])


def _row_hash(columns: list[str]) -> Column:
    # Hashing passes over NULLs, so where they are is hashed too.
    return F.xxhash64(*[F.col(q(c)) for c in columns], *[F.col(q(c)).isNull() for c in columns])


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """``(record_key, change, *new columns)``: keys only in ``new`` ('insert'), only
    in ``old`` ('delete', the other columns NULL), or in both with any column
    different ('update').  NULL equals NULL.  A column that only one version has
    is NULL in the other.

    Versions are compared by key and row hash; full rows are fetched only for
    what changed.
    """
    kinds = dict(old.dtypes) | dict(new.dtypes)

    def hashed(rows: DataFrame, name: str) -> DataFrame:
        missing = {c: F.lit(None).cast(kind) for c, kind in kinds.items() if c not in rows.columns}
        rows = rows.withColumns(missing) if missing else rows
        return rows.select(record_key(keys).alias("record_key"), _row_hash(sorted(kinds)).alias(name))

    both = hashed(old, "__old").join(hashed(new, "__new"), "record_key", "full")
    change = F.when(F.col("__old").isNull(), "insert").when(F.col("__new").isNull(), "delete").when(F.col("__old") != F.col("__new"), "update")
    changed = both.select("record_key", change.alias("change")).where("change is not null")
    return changed.join(new.withColumn("record_key", record_key(keys)), "record_key", "left")


def apply_changes(old: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The new version: ``old`` with the changes taken over."""
    kept = old.withColumn("record_key", record_key(keys)).join(changes.select("record_key"), "record_key", "left_anti").drop("record_key")
    return kept.unionByName(changes.where("change <> 'delete'").drop("record_key", "change"), allowMissingColumns=True)
