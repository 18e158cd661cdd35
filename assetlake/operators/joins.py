"""Lookups, key-set restrictions and hierarchy joins.

Dimension sides are projected to the two columns a lookup needs before the
join, so Spark's size estimate (and adaptive execution's measured size) can turn
small dimensions into broadcast joins; large ones stay shuffle joins.  No join
here can multiply rows of its left side unless stated: dimensions are expected
unique by key, and ``unique_dimension`` makes them so when they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlake.operators.dedupe import first_per_key
from assetlake.operators.schema import q


#: NULL join keys are spread over so many values, none of which can match.
NULL_KEY_SPREAD = 1_024


def spread_null_keys(df: DataFrame, key: str) -> Column:
    """The text column ``key`` for an outer join: NULLs, which never match but
    would all hash to one partition, become one of many values that never
    match either.  The value follows from the row, so a repeated task repeats it."""
    spread = F.pmod(F.xxhash64(F.col(q(df.columns[0]))), F.lit(NULL_KEY_SPREAD)).cast("string")
    return F.coalesce(F.col(q(key)), F.concat(F.lit("\x00"), spread))


def restrict_to_keys(df: DataFrame, column: str, keys: DataFrame, key_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in the key set (a left semi join, so a
    key set never multiplies rows; NULL never matches)."""
    k = keys.select(F.col(q(key_column or keys.columns[0])).alias("__key"))
    return df.where(F.col(q(column)).isNotNull()).join(k, F.col(q(column)) == F.col("__key"), "left_semi")


def unique_dimension(dim: DataFrame, key: str, label: str, order: str | None = None) -> DataFrame:
    """(key, label) with one row per key: the label of the row with the smallest
    ``order`` value (default: the label itself), so the pick is repeatable."""
    order = order or label
    return dim.groupBy(F.col(q(key)).alias(key)).agg(
        F.min_by(F.col(q(label)), F.col(q(order))).alias(label)
    )


def lookup_name(
    df: DataFrame,
    fk: str,
    dim: DataFrame,
    out: str,
    default: object = None,
    dim_key: str = "Id",
    label: str = "Name",
) -> DataFrame:
    """Resolve foreign key ``fk`` to the dimension's label as ``out``.

    A NULL key, a key without a dimension row or a NULL label gives ``default``.
    The dimension must be unique by ``dim_key``.
    """
    d = dim.select(F.col(q(dim_key)).alias("__lk"), F.col(q(label)).alias("__lv"))
    joined = df.withColumn("__fk", spread_null_keys(df, fk)).join(d, F.col("__fk") == F.col("__lk"), "left")
    value = F.col("__lv") if default is None else F.coalesce(F.col("__lv"), F.lit(default))
    return joined.withColumn(out, value).drop("__fk", "__lk", "__lv")


def lookup_roles(
    df: DataFrame,
    dim: DataFrame,
    roles: dict[str, str],
    default: object = None,
    dim_key: str = "Id",
    label: str = "Name",
) -> DataFrame:
    """Resolve several foreign keys against one dimension, one output per role."""
    d = dim.select(F.col(q(dim_key)), F.col(q(label)))
    for fk, out in roles.items():
        df = lookup_name(df, fk, d, out, default, dim_key, label)
    return df


def lookup_first_of(
    df: DataFrame,
    fk: str,
    dims: list[DataFrame],
    out: str,
    default: object = None,
    dim_key: str = "Id",
    label: str = "Name",
) -> DataFrame:
    """Resolve a key that may point into any of several dimensions; the earliest
    dimension in ``dims`` that holds the key wins, even if its label is NULL."""
    stacked = None
    for priority, dim in enumerate(dims):
        part = dim.select(
            F.col(q(dim_key)).alias("__k"), F.col(q(label)).alias("__v"), F.lit(priority).alias("__p")
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    best = stacked.groupBy("__k").agg(F.min_by("__v", "__p").alias("__v"))
    return lookup_name(df, fk, best, out, default, dim_key="__k", label="__v")


def filter_by_label(df: DataFrame, fk: str, dim: DataFrame, out: str, value: str, dim_key: str = "Id", label: str = "Name") -> DataFrame:
    """Keep rows whose ``fk`` names a dimension row labelled exactly ``value`` and
    attach that label as ``out``.  The filter always applies."""
    keys = dim.where(F.col(q(label)) == F.lit(value)).select(F.col(q(dim_key)).alias("__fk"))
    return restrict_to_keys(df, fk, keys, "__fk").withColumn(out, F.lit(value))


def join_skipping_null_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left") -> DataFrame:
    """A left outer or left anti join on text keys in which rows with a NULL
    ``left_key``, which can never match, are spread over all partitions."""
    if how not in ("left", "left_outer", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    spread = left.withColumn("__spread", spread_null_keys(left, left_key))
    return spread.join(right, F.col("__spread") == F.col(q(right_key)), how).drop("__spread")


def join_parent(
    children: DataFrame,
    parents: DataFrame,
    parent_ref: str,
    columns: list[str],
    parent_key: str = "Id",
    prefix: str = "parent_",
) -> DataFrame:
    """Attach the parent row's ``columns`` (prefixed) one hop up.  Children without
    a parent keep NULLs; parents must be unique by ``parent_key``."""
    p = parents.select(
        F.col(q(parent_key)).alias("__pk"), *[F.col(q(c)).alias(prefix + c) for c in columns]
    )
    return join_skipping_null_keys(children, p, parent_ref, "__pk").drop("__pk")


def join_suffixed(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    how: str = "left",
    suffixes: tuple[str, str] = ("", "_right"),
) -> DataFrame:
    """Join and suffix the names both sides share (the join keys included when
    their names clash)."""
    clash = set(left.columns) & set(right.columns)
    lsuf, rsuf = suffixes
    l = left.select(*[F.col(q(c)).alias(c + lsuf if c in clash else c) for c in left.columns])
    r = right.select(*[F.col(q(c)).alias(c + rsuf if c in clash else c) for c in right.columns])
    lk = left_on + lsuf if left_on in clash else left_on
    rk = right_on + rsuf if right_on in clash else right_on
    return l.join(r, F.col(q(lk)) == F.col(q(rk)), how)


def attach_ancestors(children: DataFrame, parents: DataFrame, child_ref: str, parent_key: str, keys: list[str], how: str = "left") -> DataFrame:
    """Give each child its parent's key columns (every child kept with ``left``)."""
    p = parents.select(F.col(q(parent_key)).alias("__ak"), *[F.col(q(k)) for k in keys])
    return children.join(p, F.col(q(child_ref)) == F.col("__ak"), how).drop("__ak")


def join_bridge(
    bridge: DataFrame,
    bridge_target: str,
    target: DataFrame,
    detail: DataFrame,
    detail_ref: str,
    detail_order: list[Column],
    target_key: str = "Id",
    how: str = "left",
) -> DataFrame:
    """Walk bridge -> target -> one detail row per target, one output row per
    bridge row (repeated bridge rows stay repeated).

    The detail kept per target is its first row by ``detail_order``; it is
    attached to the target before the bridge join, so a bridge row whose target
    is absent (or filtered out) carries no detail either.
    """
    first = first_per_key(detail.where(F.col(q(detail_ref)).isNotNull()), [detail_ref], detail_order)
    first = first.withColumnRenamed(detail_ref, "__dk")
    enriched = target.join(first, F.col(q(target_key)) == F.col("__dk"), "left").drop("__dk")
    enriched = enriched.withColumnRenamed(target_key, "__tk")
    return bridge.join(enriched, F.col(q(bridge_target)) == F.col("__tk"), how).drop("__tk")


def join_latest_child(
    parents: DataFrame,
    parent_key: str,
    children: DataFrame,
    child_ref: str,
    order: list[Column],
    columns: dict[str, str],
) -> DataFrame:
    """Attach to each parent the ``columns`` ({child column: output name}) of its
    first child by ``order``; NULL without children.  Children with a NULL
    reference are dropped first: they never join and would all share one window
    partition."""
    from assetlake.operators.dedupe import latest_per_key

    linked = children.where(F.col(q(child_ref)).isNotNull())
    latest = latest_per_key(linked, [child_ref], order).select(
        F.col(q(child_ref)).alias("__ck"), *[F.col(q(c)).alias(o) for c, o in columns.items()]
    )
    return parents.join(latest, F.col(q(parent_key)) == F.col("__ck"), "left").drop("__ck")


def map_values(df: DataFrame, column: str, mapping: dict, out: str, value_type: str | None = None) -> DataFrame:
    """Map a column through a fixed literal table (a map literal evaluated inside
    the projection: no join, no shuffle).  No match, or NULL, gives NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    m = F.create_map(*pairs)
    value = F.try_element_at(m, F.col(q(column)))
    if value_type:
        value = value.cast(value_type)
    return df.withColumn(out, F.when(F.col(q(column)).isNotNull(), value))
