"""Reports on incidents and work orders over time, from the gold tables of the
full run and from every landed version of the cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlake.functions.text import classify_text
from assetlake.functions.time import parse_utc
from assetlake.jobs.common import AS_OF, exports, gold, scenario_lake
from assetlake.operators.schema import date_like, measure_like, parse_decimal, q, sanitize_names
from assetlake.plans import rules

#: First day of the backlog: the incident history reaches back so many days.
BACKLOG_START = AS_OF - dt.timedelta(days=3_000)
#: Exports whose text is typed on its way to silver.
TYPED_EXPORTS = (
    "lookup", "contact", "account", "asset", "case", "tech_control", "equipment", "plug", "asset_line", "construction", "operational_control",
)


def provider_workload(spark: SparkSession, export_dir: str) -> DataFrame:
    """Open work orders per maintenance provider and their age in days."""
    orders = gold(spark, export_dir, "pedidos_operacao")
    closed = F.coalesce(F.col("Status").isin(*rules.CLOSED_STATUSES), F.lit(False))
    age = F.datediff(F.lit(AS_OF), F.to_date("WO_CreatedDate"))
    return orders.where(~closed).groupBy("pse").agg(
        F.count("*").alias("open_work_orders"), F.avg(age).alias("mean_age_days"), F.max(age).cast("bigint").alias("max_age_days")
    )


def _with_region(incidents: DataFrame, spark: SparkSession, export_dir: str) -> DataFrame:
    return incidents.join(gold(spark, export_dir, "ativos").select("asset_id", "Lote"), "asset_id", "left")


def incident_resolution_days(spark: SparkSession, export_dir: str) -> DataFrame:
    """Days from creation to closing of closed incidents, per service region and
    symptom class: exact count, approximate median and 90th percentile."""
    days = F.datediff(F.to_date("ClosedDate"), F.to_date("CreatedDate"))
    symptom = classify_text(F.col("sintoma"), rules.SYMPTOM_RULES, rules.SYMPTOM_DEFAULT)
    closed = gold(spark, export_dir, "eventos").select("asset_id", symptom.alias("macro_symptom"), days.alias("days")).where("days is not null")
    quantiles = F.percentile_approx("days", [0.5, 0.9], 10_000)
    found = _with_region(closed, spark, export_dir).groupBy("Lote", "macro_symptom").agg(F.count("*").alias("closed_incidents"), quantiles.alias("at"))
    return found.select(
        "Lote", "macro_symptom", "closed_incidents", F.col("at")[0].cast("bigint").alias("median_days"), F.col("at")[1].cast("bigint").alias("p90_days")
    )


def station_outage_hours(spark: SparkSession, export_dir: str) -> DataFrame:
    """Hours per station and month with at least one open incident.

    Incidents are cut at month borders first, so the months of a station with
    very many incidents are merged side by side.
    """
    end_of_data = F.lit(AS_OF).cast("timestamp")
    incidents = gold(spark, export_dir, "eventos").select(
        "asset_id", F.col("CreatedDate").alias("start"), F.least(F.coalesce("ClosedDate", end_of_data), end_of_data).alias("end")
    )
    months = F.explode(F.expr("sequence(trunc(start, 'MM'), trunc(end, 'MM'), interval 1 month)"))
    cut = incidents.where("end > start").select("asset_id", "start", "end", months.alias("month"))
    cut = cut.select(
        "asset_id", "month",
        F.unix_micros(F.greatest("start", F.col("month").cast("timestamp"))).alias("start"),
        F.unix_micros(F.least("end", F.add_months("month", 1).cast("timestamp"))).alias("end"),
    ).where("end > start")
    earlier = Window.partitionBy("asset_id", "month").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier), F.col("start"))
    added = cut.withColumn("added", F.greatest(F.lit(0), F.col("end") - F.greatest("start", covered)))
    return added.groupBy("asset_id", "month").agg(F.count("*").alias("incidents"), (F.sum("added") / 3.6e9).alias("outage_hours"))


def daily_incident_backlog(spark: SparkSession, export_dir: str) -> DataFrame:
    """Incidents opened, closed and still open at the end of each day, per
    service region; days without incidents are there too."""
    incidents = _with_region(gold(spark, export_dir, "eventos"), spark, export_dir).select(
        "Lote", F.to_date("CreatedDate").alias("created"), F.to_date("ClosedDate").alias("closed")
    )
    first, last = F.lit(BACKLOG_START), F.lit(AS_OF)
    calendar = incidents.select("Lote").distinct().select("Lote", F.explode(F.sequence(first, last)).alias("day"), *[F.lit(0).alias(n) for n in "abc"])
    counted = incidents.where("created is not null")
    lasting = F.coalesce(F.col("closed") >= F.col("created"), F.lit(True)).cast("int")
    opened = counted.select("Lote", F.col("created").alias("day"), F.lit(1), F.lit(0), lasting)
    closed = counted.where("closed is not null").select("Lote", "closed", F.lit(0), F.lit(1), -lasting)
    daily = calendar.union(opened).union(closed).withColumn("early", F.col("day") < first).withColumn("day", F.greatest("day", first))
    sums = daily.groupBy("Lote", "day").agg(
        F.sum(F.when(F.col("early"), 0).otherwise(F.col("a"))).alias("opened"),
        F.sum(F.when(F.col("early"), 0).otherwise(F.col("b"))).alias("closed"),
        F.sum("c").alias("change"),
    )
    so_far = Window.partitionBy("Lote").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return sums.withColumn("open_at_end", F.sum("change").over(so_far)).where(F.col("day") <= last).drop("change")


def case_status_history(spark: SparkSession, export_dir: str) -> DataFrame:
    """The periods that each case spent in each status, from the snapshot and
    every landed change, in the order of modification."""
    ex = exports(spark, export_dir)
    versions = None
    for landed, rows in enumerate((ex.case, ex.case_landing)):
        part = rows.select(F.col("Id").alias("case_id"), parse_utc(F.col("LastModifiedDate")).alias("valid_from"), F.struct(F.lit(landed), "Status").alias("v"))
        versions = part if versions is None else versions.union(part)
    versions = versions.where("valid_from is not null").groupBy("case_id", "valid_from").agg(F.max("v").alias("v"))
    by_time = Window.partitionBy("case_id").orderBy("valid_from")
    status, before = F.col("v.Status"), F.lag("v").over(by_time)
    starts = versions.withColumn("starts", before.isNull() | ~before["Status"].eqNullSafe(status)).where("starts")
    return starts.select("case_id", status.alias("Status"), "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def silver_typing_rejects(spark: SparkSession, export_dir: str) -> DataFrame:
    """Text that silver typing turns into NULL, kept in a quarantine table."""
    ex, found = exports(spark, export_dir), None
    for name in TYPED_EXPORTS:
        rows, kinds = getattr(ex, name), []
        for (column, kind), stored in zip(rows.dtypes, sanitize_names(rows.columns)):
            if kind != "string" or not (date_like(stored) or measure_like(stored)):
                continue
            text, typed = F.col(q(column)), ("timestamp", parse_utc) if date_like(stored) else ("double", parse_decimal)
            rejected = text.isNotNull() & typed[1](text).isNull()
            kinds.append(F.when(rejected, F.struct(F.lit(column).alias("column_name"), text.alias("value"), F.lit(typed[0]).alias("target_type"))))
        if kinds:
            part = rows.select(F.lit(f"crm_{name}").alias("table_name"), F.col("Id").alias("record_id"), F.inline(F.array_compact(F.array(*kinds))))
            found = part if found is None else found.unionByName(part)
    lake = scenario_lake(spark, export_dir, "quarantine", fresh=True)
    lake.write_snapshot(found.distinct(), "silver", "typing_rejects", allow_empty=True)
    return lake.read("silver", "typing_rejects")
