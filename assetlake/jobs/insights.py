"""Questions that need more than one row at a time: repairs that did not last,
regions as they were, case hierarchies, distances, and changes between runs."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.functions.text import classify_text
from assetlake.functions.time import parse_utc
from assetlake.jobs.common import AS_OF, exports, gold, scenario_lake
from assetlake.jobs.runs import weekly_run
from assetlake.operators.filters import changed_since
from assetlake.operators.hierarchy import trace_roots
from assetlake.operators.intervals import shortly_before, value_at, value_periods
from assetlake.operators.nearby import nearest_place, valid_place
from assetlake.plans import marks, refresh, rules
from assetlake.plans.changes import table_changes
from assetlake.plans.tables import districts

#: An incident this soon after a closed one of its kind hints at a failed repair.
REPEAT_HOURS = 720


def repeated_incidents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Incidents created within 30 days after another one of the same station and
    symptom class was closed, with the one closed last."""
    symptom = classify_text(F.col("sintoma"), rules.SYMPTOM_RULES, rules.SYMPTOM_DEFAULT)
    incidents = gold(spark, export_dir, "eventos").select("case_id", "asset_id", symptom.alias("macro_symptom"), "CreatedDate", "ClosedDate")
    found = shortly_before(incidents, ["asset_id", "macro_symptom"], "case_id", "CreatedDate", "ClosedDate", REPEAT_HOURS)
    return found.select(
        "case_id", "asset_id", "macro_symptom", F.col("earlier").alias("earlier_incidents"),
        F.col("previous_id").alias("previous_case_id"), F.col("previous_end").alias("previous_closed"),
    )


def incidents_by_region_at_time(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each incident's service region when it was created, by the district its
    station was in then, and the station's region now."""
    ex = exports(spark, export_dir)
    moves = ex.asset_history.where(F.col("Field") == "District__c").withColumn("moved", parse_utc(F.col("CreatedDate")))
    moved = value_periods(moves, "AssetId", "moved", "Id", "OldValue", "NewValue")
    never = F.lit(None).cast("timestamp")
    stayed = ex.asset.join(moved.select("AssetId"), F.col("Id") == F.col("AssetId"), "left_anti")
    stayed = stayed.select(F.col("Id").alias("AssetId"), never.alias("valid_from"), never.alias("valid_to"), F.col("District__c").alias("value"))
    incidents = gold(spark, export_dir, "eventos").select("case_id", "asset_id", "CreatedDate")
    placed = value_at(incidents, "asset_id", "CreatedDate", moved.unionByName(stayed).withColumnRenamed("AssetId", "asset_id"), "district")
    regions = districts(ex.lookup).select(F.col("Id").alias("district"), "Lote")
    now = gold(spark, export_dir, "ativos").select("asset_id", F.col("Lote").alias("Lote_now"))
    return placed.join(regions, "district", "left").join(now, "asset_id", "left").select("case_id", "asset_id", "Lote", "Lote_now")


def incident_root(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every case's master case, how many parents lie between, and whether the
    parents run in a loop."""
    found = trace_roots(exports(spark, export_dir).case, "Id", "ParentId")
    sizes = found.groupBy("root").agg(F.count("*").alias("group_size"))
    return found.join(sizes, "root").select(F.col("Id").alias("case_id"), F.col("root").alias("root_case_id"), "depth", "has_loop", "group_size")


def nearest_working_station(spark: SparkSession, export_dir: str) -> DataFrame:
    """For each station with an open incident, the nearest one without."""
    end = F.col("ClosedDate")
    is_open = end.isNull() | (end > F.lit(AS_OF).cast("timestamp"))
    failing = gold(spark, export_dir, "eventos").where(is_open).select("asset_id").distinct()
    places = gold(spark, export_dir, "ct_me").where(valid_place(F.col("latitude"), F.col("longitude")))
    places = places.select(F.col("asset_id").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "asset_id")
    found = nearest_place(places.join(failing, "asset_id", "left_semi"), places.join(failing, "asset_id", "left_anti"))
    return found.select(F.col("id").alias("asset_id"), F.col("nearest_id").alias("nearest_asset_id"), "distance_km")


def maintenance_costs(spark: SparkSession, export_dir: str) -> DataFrame:
    """Work orders and their known costs per region, provider and year, with
    subtotals per provider and region and a total."""
    orders = gold(spark, export_dir, "pedidos_operacao").select("asset_id", "pse", F.year("WO_CreatedDate").alias("year"), F.col("Custo__c").alias("cost"))
    orders = orders.join(gold(spark, export_dir, "ativos").select("asset_id", "Lote"), "asset_id", "left")
    cost = F.nanvl("cost", F.lit(None).cast("double"))
    # Bits of the columns that a level does not group by.
    level = F.element_at(F.create_map(*[F.lit(x) for pair in ((0, "year"), (1, "provider"), (3, "region"), (7, "total")) for x in pair]), F.grouping_id().cast("int"))
    return orders.rollup("Lote", "pse", "year").agg(
        level.alias("level"), F.count("*").alias("work_orders"), F.count(cost).alias("with_cost"), F.sum(cost).alias("total_cost")
    ).where("work_orders > 0").select("level", "Lote", "pse", "year", "work_orders", "with_cost", "total_cost")


def gold_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Which gold rows the first weekly run inserted, updated and deleted.  The
    changes are stored beside each table, with the new values."""
    lake = scenario_lake(spark, export_dir, "changes", fresh=True)
    refresh.full_refresh(spark, export_dir, lake, AS_OF)
    weekly_run(spark, export_dir, lake, 1)
    stored = []
    for name in refresh.TABLE_ORDER:
        changes = table_changes(lake.previous("gold", name), lake.read("gold", name), rules.TABLE_KEYS[name])
        lake.write_snapshot(changes, "gold", f"{name}_changes", allow_empty=True)
        stored.append(lake.read("gold", f"{name}_changes").select(F.lit(name).alias("table_name"), "record_key", "change"))
    return functools.reduce(DataFrame.unionByName, stored)


def entered_scope_backfill(spark: SparkSession, export_dir: str) -> DataFrame:
    """Incidents after the first weekly run, with the older ones of stations that
    entered scope in it loaded as well."""
    ex = exports(spark, export_dir)
    lake = scenario_lake(spark, export_dir, "backfill", fresh=True)
    refresh.full_refresh(spark, export_dir, lake, AS_OF)
    landed = ex.case_landing.where(F.col("landing_no") == 1).select(*ex.case.columns)
    changes = changed_since(landed, "LastModifiedDate", marks.current_marks(lake).get("eventos"))
    weekly_run(spark, export_dir, lake, 1)
    cases = refresh.merged_cases(ex.case, refresh.latest_versions(changes))
    refresh.backfill(spark, ex.replacing(asset=ex.asset_later), cases, lake, AS_OF)
    before = lake.previous("gold", "eventos").select("case_id", F.lit(False).alias("before"))
    found = lake.read("gold", "eventos").join(before, "case_id", "left")
    return found.select("case_id", "asset_id", F.coalesce("before", F.lit(True)).alias("backfilled"), "Status", "Task_Owner", "Days_Task_Owner")
