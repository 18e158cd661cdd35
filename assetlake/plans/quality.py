"""Quality reports over the layer tables.  Each returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.operators.joins import join_skipping_null_keys
from assetlake.operators.schema import q


def count_by(df: DataFrame, column: str, out: str) -> DataFrame:
    """Rows per value of ``column`` (NULL is a group), ordered by value, NULL first."""
    return df.groupBy(F.col(q(column)).alias(column)).agg(F.count(F.lit(1)).alias(out)).orderBy(
        F.col(q(column)).asc_nulls_first()
    )


def duplicate_keys(df: DataFrame, keys: list[str], out: str = "n") -> DataFrame:
    """Keys that occur more than once, with their row count."""
    return (
        df.groupBy(*[F.col(q(k)).alias(k) for k in keys])
        .agg(F.count(F.lit(1)).alias(out))
        .where(F.col(out) > 1)
    )


def null_count(df: DataFrame, column: str, out: str = "n") -> DataFrame:
    """One row: how many rows have a NULL ``column``."""
    return df.agg(F.count_if(F.col(q(column)).isNull()).alias(out))


def range_violations(df: DataFrame, predicate, columns: list[str]) -> DataFrame:
    """Rows breaking a range rule, e.g. negative durations."""
    return df.where(predicate).select(*[F.col(q(c)) for c in columns])


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, out: str = "n") -> DataFrame:
    """One row: child rows whose reference is NULL or names no parent row.

    NULL references are counted apart from the anti join, so they never pile
    up in the one shuffle partition that NULL keys hash to.
    """
    keys = parent.select(F.col(q(pk)).alias("__pk"))
    dangling = join_skipping_null_keys(child.select(fk), keys, fk, "__pk", "left_anti")
    return dangling.agg(F.count(F.lit(1)).alias(out))


def format_violations(df: DataFrame, column: str, pattern: str, columns: list[str]) -> DataFrame:
    """Rows whose non-NULL ``column`` does not match ``pattern``."""
    c = F.col(q(column))
    return df.where(c.isNotNull() & ~c.rlike(pattern)).select(*[F.col(q(x)) for x in columns])


def describe_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Column names and types of a stored table, from the catalog."""
    d = spark.sql(f"DESCRIBE TABLE {qualified_name}")
    return d.where(~F.col("col_name").startswith("#") & (F.col("col_name") != "")).select(
        F.col("col_name").alias("column_name"), "data_type"
    )


def describe_layer(lake, layer: str, names) -> DataFrame:
    """Column names and types of every existing table of a layer, one row per
    table and column; tables that do not exist are left out (and logged)."""
    parts = []
    for name in names:
        if lake.read(layer, name) is None:
            continue
        d = describe_table(lake.spark, lake.qualified(layer, name))
        parts.append(d.select(F.lit(name).alias("table_name"), "column_name", "data_type"))
    if not parts:
        return lake.spark.createDataFrame([], "table_name STRING, column_name STRING, data_type STRING")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: A phone that is a plain international number: optional '+', ASCII digits.
PLAIN_PHONE = r"^\+?[0-9]+$"


def open_by_holder(incidents: DataFrame, closed: tuple[str, ...], accuracy: int = 10000) -> DataFrame:
    """Open incidents (status not closed; NULL counts as open) per current
    holder, with the approximate median and the maximum days held.

    The median is a bounded-memory sketch (``percentile_approx``), so a holder
    with a very large share of incidents never gathers its values in one task.
    """
    is_closed = F.coalesce(F.col("Status").isin(*closed), F.lit(False))
    return (
        incidents.where(~is_closed)
        .groupBy("Task_Owner")
        .agg(
            F.count(F.lit(1)).alias("n_incidents"),
            F.percentile_approx("Days_Task_Owner", 0.5, accuracy).alias("median_days"),
            F.max("Days_Task_Owner").alias("max_days"),
        )
    )


def equipment_coverage(stations: DataFrame, controls: DataFrame, posts: DataFrame, plugs: DataFrame) -> DataFrame:
    """Per station: whether a technical control survived, and how many charging
    posts and plugs it has.  Posts and plugs are counted per station before the
    join (partial aggregation), so the join sees one row per station."""
    has_control = controls.select("asset_id").distinct().withColumn("has_control", F.lit(True))
    n_posts = posts.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_charging_posts"))
    n_plugs = plugs.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_plugs"))
    out = stations.select("asset_id")
    for part in (has_control, n_posts, n_plugs):
        out = out.join(part, "asset_id", "left")
    return out.select(
        "asset_id",
        F.coalesce(F.col("has_control"), F.lit(False)).alias("has_control"),
        F.coalesce(F.col("n_charging_posts"), F.lit(0)).cast("bigint").alias("n_charging_posts"),
        F.coalesce(F.col("n_plugs"), F.lit(0)).cast("bigint").alias("n_plugs"),
    )


def incidents_per_region_month(incidents: DataFrame, stations: DataFrame, closed: tuple[str, ...]) -> DataFrame:
    """Incidents per service region (Lote, NULL a group) and creation month,
    split into open and closed.

    Incidents are first counted per station and month (partial aggregation,
    so a station holding many incidents is reduced map-side); only those
    counts meet the station table, which is then rolled up to regions.
    """
    is_closed = F.coalesce(F.col("Status").isin(*closed), F.lit(False))
    per_station = incidents.groupBy(
        "asset_id", F.date_trunc("month", F.col("CreatedDate")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.count_if(~is_closed).alias("n_open"),
    )
    regions = stations.select(F.col("asset_id").alias("__station"), "Lote")
    joined = join_skipping_null_keys(per_station, regions, "asset_id", "__station")
    return joined.groupBy("Lote", "month").agg(
        F.sum("n_incidents").alias("n_incidents"),
        F.sum("n_open").alias("n_open"),
    ).select("Lote", "month", "n_incidents", "n_open", (F.col("n_incidents") - F.col("n_open")).alias("n_closed"))
