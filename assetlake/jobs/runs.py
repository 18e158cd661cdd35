"""Jobs around the refresh runs: the runs themselves, merges, marks, the
change stream, layer maintenance and table inspection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.functions.time import parse_utc
from assetlake.jobs.common import AS_OF, exports, full_lake, incremental_lake, scenario_lake
from assetlake.jobs.operators import IN_SCOPE_PREDICATE, parsed_instant_sql
from assetlake.jobs.station_tables import (
    CHARGING_EQUIPMENT_SQL,
    COLUMNS,
    EQUIPMENT_PLUGS_SQL,
    PARENT_SYMPTOMS_SQL,
    STATION_ASSETS_SQL,
    STATION_COMPANIES_SQL,
    STATION_CONSTRUCTIONS_SQL,
    STATION_INCIDENTS_SQL,
    TECHNICAL_CONTROLS_SQL,
    WORK_ORDERS_SQL,
    incidents_sql,
    ownership_sql,
    parent_symptoms_sql,
    work_orders_sql,
)
from assetlake.operators.filters import changed_since
from assetlake.plans import marks, profiles, quality, refresh, rules
from assetlake.plans.layers import bronze, publish
from assetlake.sources.exports import export_path
from assetlake.sources.tables import Lake
from assetlake.streaming.bursts import BURSTS_TABLE, store_bursts
from assetlake.streaming.cases import apply_case_changes


def full_refresh_run(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rows stored per layer and table after the first full run (27 rows; none
    when no station is in scope)."""
    lake = full_lake(spark, export_dir)
    if marks.mark_history(lake).isEmpty():
        return spark.createDataFrame([], "layer STRING, table_name STRING, row_count BIGINT")
    return refresh.layer_counts(lake).select("layer", "table_name", "row_count")


def layer_row_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Row count and readability of every layer table after the full run."""
    return refresh.layer_counts(full_lake(spark, export_dir))


def _incidents_after_increment(lake) -> DataFrame:
    return lake.read("gold", "eventos").select("case_id", "Status", "LastModifiedDate", "Task_Owner", "Days_Task_Owner")


def incremental_refresh_run(spark: SparkSession, export_dir: str) -> DataFrame:
    """Gold incidents after merging the case change extract."""
    return _incidents_after_increment(incremental_lake(spark, export_dir))


class _RehearsedStop(RuntimeError):
    pass


def restart_after_stop(spark: SparkSession, export_dir: str) -> DataFrame:
    """Gold incidents after an incremental run that stopped once (after the
    work-order merge was published and the incident merge was written but not
    yet published) and was then started again from the beginning."""
    lake = scenario_lake(spark, export_dir, "restart", fresh=True)
    refresh.full_refresh(spark, export_dir, lake, AS_OF)

    def stop(event, layer, name):
        if (event, layer, name) == ("written", "bronze", "eventos") and lake.exists("bronze", "eventos"):
            raise _RehearsedStop("stopped before the incident merge was published")

    lake.on_event = stop
    try:
        refresh.incremental_refresh(spark, export_dir, lake, AS_OF)
    except _RehearsedStop:
        lake.on_event = None
    else:
        raise RuntimeError("the rehearsed stop did not happen")
    refresh.incremental_refresh(spark, export_dir, lake, AS_OF)
    return _incidents_after_increment(lake)


def weekly_run(spark: SparkSession, export_dir: str, lake: Lake, landing: int) -> None:
    """One weekly run: a landing of case changes with the later station export."""
    ex = exports(spark, export_dir)
    changes = ex.case_landing.where(F.col("landing_no") == landing).select(*ex.case.columns)
    refresh.incremental_refresh(spark, export_dir, lake, AS_OF, exports=ex.replacing(asset=ex.asset_later), changes=changes)


def consecutive_refresh_runs(spark: SparkSession, export_dir: str) -> DataFrame:
    """Gold incidents, with their station and parent symptom, after a full run
    and five weekly landings of changes with a later station export."""
    lake = scenario_lake(spark, export_dir, "weekly", fresh=True)
    refresh.full_refresh(spark, export_dir, lake, AS_OF)
    for landing in range(1, 6):
        weekly_run(spark, export_dir, lake, landing)
    stations = lake.read("gold", "ativos").select("asset_id", F.col("Name").alias("station_name"))
    symptoms = lake.read("gold", "sintomas_eventos_pai").select("case_id", "symptom_name", "macro_symptom")
    incidents = lake.read("gold", "eventos").join(stations, "asset_id", "left").join(symptoms, "case_id", "left")
    return incidents.select(
        "case_id", "station_name", "Status", "LastModifiedDate", "Task_Owner", "Days_Task_Owner", "symptom_name", "macro_symptom"
    )


def layer_profile_over_runs(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rows, NULLs and different values of every gold column after a full run and
    each of five weekly runs, and the different values it has held so far."""
    lake = scenario_lake(spark, export_dir, "profiles", fresh=True)
    refresh.full_refresh(spark, export_dir, lake, AS_OF)
    profiles.store_profiles(lake, 1, COLUMNS)
    for landing in range(1, 6):
        weekly_run(spark, export_dir, lake, landing)
        profiles.store_profiles(lake, landing + 1, COLUMNS)
    return profiles.profile_history(lake).drop("layer")


#: As-of date of the load that follows the loss of the marks.
RELOAD_AS_OF = dt.date(2027, 7, 5)


def full_reload_after_lost_mark(spark: SparkSession, export_dir: str) -> DataFrame:
    """Gold incidents after the marks were lost and everything was loaded again,
    half a year later, into the tables of the first run."""
    lake = scenario_lake(spark, export_dir, "reload", fresh=True)
    ex = exports(spark, export_dir)
    refresh.full_refresh(spark, export_dir, lake, AS_OF)
    marks.forget_marks(lake, rules.INCREMENTAL_TABLES)
    cases = refresh.merged_cases(ex.case, refresh.latest_versions(ex.case_delta))
    refresh.full_refresh(spark, export_dir, lake, RELOAD_AS_OF, exports=ex.replacing(asset=ex.asset_later, case=cases))
    return _incidents_after_increment(lake)


def live_incident_ownership(spark: SparkSession, export_dir: str) -> DataFrame:
    """Who holds each incident after streaming every landed case change over the
    full load, run twice from one checkpoint (the second run applies nothing)."""
    lake = scenario_lake(spark, export_dir, "live", fresh=True)
    report = refresh.full_refresh(spark, export_dir, lake, AS_OF)
    mark = marks.current_marks(lake).get("eventos")
    changes = export_path(export_dir, "crm_case_landing")
    for _ in range(2):
        apply_case_changes(
            spark, export_dir, changes, lake, AS_OF, mark, f"{lake.prefix}landings_run_{report.run}", changes_export="crm_case_landing"
        )
    return lake.read("bronze", "eventos").select(
        "case_id", "Status", parse_utc(F.col("LastModifiedDate")).alias("LastModifiedDate"),
        "Task_Owner", "Task_Owner_Attribution_Date", "Days_Task_Owner",
    )


#: Incidents of a region that follow each other this soon may have one cause.
BURST_HOURS = 12


def incident_bursts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Bursts of incidents per service region after streaming every landed case
    change over the full load, run twice from one checkpoint."""
    lake = scenario_lake(spark, export_dir, "bursts", fresh=True)
    report = refresh.full_refresh(spark, export_dir, lake, AS_OF)
    store_bursts(lake, BURST_HOURS)
    for _ in range(2):
        apply_case_changes(
            spark, export_dir, export_path(export_dir, "crm_case_landing"), lake, AS_OF, marks.current_marks(lake).get("eventos"),
            f"{lake.prefix}landings_run_{report.run}", changes_export="crm_case_landing", after_batch=lambda done: store_bursts(done, BURST_HOURS),
        )
    return lake.read("gold", BURSTS_TABLE)


def sync_mark(spark: SparkSession, export_dir: str) -> DataFrame:
    """Stored marks per run (1: full run, 2: incremental run) and table."""
    return marks.mark_history(incremental_lake(spark, export_dir)).select(
        F.col("run").cast("int").alias("run"), "table_name", "last_sync"
    )


def incident_upsert(spark: SparkSession, export_dir: str) -> DataFrame:
    """Bronze incidents after the change merge."""
    b = incremental_lake(spark, export_dir).read("bronze", "eventos")
    return b.select("case_id", parse_utc(F.col("LastModifiedDate")).alias("LastModifiedDate"), "Status")


def work_order_upsert(spark: SparkSession, export_dir: str) -> DataFrame:
    """Bronze work orders after the change merge."""
    b = incremental_lake(spark, export_dir).read("bronze", "pedidos_operacao")
    return b.select("case_id", parse_utc(F.col("LastModifiedDate")).alias("LastModifiedDate"), "Status", "PSE_O_M")


def parent_symptom_upsert(spark: SparkSession, export_dir: str) -> DataFrame:
    """Bronze parent symptoms after the change merge."""
    b = incremental_lake(spark, export_dir).read("bronze", "sintomas_eventos_pai")
    return b.select("case_id", "parent_case_id", "symptom_name", "macro_symptom")


def case_change_stream(spark: SparkSession, export_dir: str) -> DataFrame:
    """Bronze incidents after streaming the case change extract over the full
    load, run twice from one checkpoint (the second run applies nothing)."""
    lake = scenario_lake(spark, export_dir, "stream", fresh=True)
    report = refresh.full_refresh(spark, export_dir, lake, AS_OF)
    mark = marks.current_marks(lake).get("eventos")
    checkpoint = f"{lake.prefix}case_changes_run_{report.run}"
    for _ in range(2):
        apply_case_changes(spark, export_dir, export_path(export_dir, "crm_case_delta"), lake, AS_OF, mark, checkpoint)
    b = lake.read("bronze", "eventos")
    return b.select("case_id", parse_utc(F.col("LastModifiedDate")).alias("LastModifiedDate"), "Status")


def case_upsert(spark: SparkSession, export_dir: str) -> DataFrame:
    """The case snapshot merged with every change version (newest per Id wins
    within the extract; matched rows replaced whole, none deleted), applied
    twice to show the merge is idempotent."""
    ex = exports(spark, export_dir)
    lake = scenario_lake(spark, export_dir, "cases", fresh=True)
    lake.write_snapshot(ex.case.dropDuplicates(["Id"]), "bronze", "crm_case")
    changes = refresh.latest_versions(ex.case_delta)
    for _ in range(2):
        lake.upsert(changes, "bronze", "crm_case", ["Id"])
    return lake.read("bronze", "crm_case").select("Id", "LastModifiedDate", "Status")


def changed_since_mark(spark: SparkSession, export_dir: str) -> DataFrame:
    """Change rows modified at or after the mark of the case snapshot."""
    ex = exports(spark, export_dir)
    mark = marks.greatest_modification(ex.case).select(
        F.date_format("last_sync", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    ).first()[0]
    kept = changed_since(ex.case_delta, "LastModifiedDate", mark)
    return kept.select("Id", parse_utc(F.col("LastModifiedDate")).alias("LastModifiedDate"))


def bronze_snapshot(spark: SparkSession, export_dir: str) -> DataFrame:
    """The technical-control export written to bronze as a snapshot."""
    ex = exports(spark, export_dir)
    lake = scenario_lake(spark, export_dir, "snapshot", fresh=True)
    bronze(lake, "crm_tech_control", ex.tech_control, rules.SOURCE_SYSTEM, dt.datetime.now(dt.timezone.utc))
    return lake.read("bronze", "crm_tech_control").select("Id", "Localizacao__c", "_source_system", "_ingestion_timestamp")


def silver_refine(spark: SparkSession, export_dir: str) -> DataFrame:
    """Silver stations: typed by column names, one row per asset_id."""
    s = full_lake(spark, export_dir).read("silver", "ativos")
    return s.select("asset_id", "InstallDate", "LastModifiedDate", "Price", "Quantity", "Contract_Serv_Value__c")


def gold_publish(spark: SparkSession, export_dir: str) -> DataFrame:
    """Silver incidents published with a column list and renames; the wanted
    column that does not exist is reported and skipped."""
    src = full_lake(spark, export_dir).read("silver", "eventos")
    lake = scenario_lake(spark, export_dir, "publish", fresh=True)
    missing: list[str] = []
    out = publish(src, ["case_id", "Status", "Task_Owner", "Status", "no_such_column"], [("Task_Owner", "owner"), ("nothing", "x")], missing)
    lake.write_snapshot(out, "gold", "eventos", allow_empty=True)
    return lake.read("gold", "eventos")


def scan_layer_table(spark: SparkSession, export_dir: str) -> DataFrame:
    """Silver stations read through the skip-if-absent scan (a missing table
    yields None and a logged skip, not an error)."""
    lake = full_lake(spark, export_dir)
    if lake.read("silver", "no_such_table") is not None:
        raise RuntimeError("a table that was never written should read as absent")
    return lake.read("silver", "ativos").select("asset_id", "Lote")


def write_snapshot(spark: SparkSession, export_dir: str) -> DataFrame:
    """Snapshot semantics: a write replaces rows and schema, an empty write is
    skipped and reported."""
    ex = exports(spark, export_dir)
    lake = scenario_lake(spark, export_dir, "snapshots", fresh=True)
    lake.write_snapshot(ex.construction, "bronze", "construction")
    lake.write_snapshot(ex.construction.select("Id", "Name", "Stage__c"), "bronze", "construction")
    result = lake.write_snapshot(ex.construction.select("Id", "Name", "Stage__c").limit(0), "bronze", "construction")
    if not result.skipped:
        raise RuntimeError("an empty snapshot write should be skipped")
    return lake.read("bronze", "construction")


def describe_bronze_tables(spark: SparkSession, export_dir: str) -> DataFrame:
    """Columns and types of bronze ct_me."""
    lake = full_lake(spark, export_dir)
    lake.read("bronze", "ct_me")
    return quality.describe_table(spark, lake.qualified("bronze", "ct_me"))


def table_preview(spark: SparkSession, export_dir: str) -> DataFrame:
    """The first 25 gold stations by asset_id."""
    g = full_lake(spark, export_dir).read("gold", "ativos")
    return g.select("asset_id", "Name").orderBy("asset_id").limit(25)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the run-level jobs return, over the exports
# registered as views under their names.  Used by the test-suite.
# ---------------------------------------------------------------------------

MARK_OF_SNAPSHOT_SQL = "(SELECT max(TRY_CAST(LastModifiedDate AS TIMESTAMPTZ)) FROM crm_case)"

CHANGED_SINCE_MARK_SQL = f"""
SELECT Id, {parsed_instant_sql('LastModifiedDate')} AS LastModifiedDate FROM crm_case_delta
WHERE TRY_CAST(LastModifiedDate AS TIMESTAMPTZ) >= {MARK_OF_SNAPSHOT_SQL}
"""

#: Changes at or after the mark, newest version per case.
CHANGES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY TRY_CAST(LastModifiedDate AS TIMESTAMPTZ) DESC) AS rn
  FROM crm_case_delta WHERE TRY_CAST(LastModifiedDate AS TIMESTAMPTZ) >= {MARK_OF_SNAPSHOT_SQL}
) WHERE rn = 1
"""

#: Case snapshot with changed cases replaced and new ones added.
MERGED_CASES_SQL = f"""
SELECT * FROM crm_case WHERE Id NOT IN (SELECT Id FROM ({CHANGES_SQL}))
UNION ALL BY NAME
SELECT * FROM ({CHANGES_SQL})
"""


def merged_sql(full: str, changed: str) -> str:
    """Rows of ``full`` whose case_id has no row in ``changed``, plus ``changed``."""
    return f"""
    SELECT * FROM ({full}) WHERE case_id NOT IN (SELECT case_id FROM ({changed}))
    UNION ALL BY NAME
    SELECT * FROM ({changed})
    """


MERGED_INCIDENTS_SQL = merged_sql(incidents_sql("crm_case"), incidents_sql(f"({CHANGES_SQL})"))
MERGED_WORK_ORDERS_SQL = merged_sql(work_orders_sql("crm_case"), work_orders_sql(f"({CHANGES_SQL})"))

INCIDENT_UPSERT_SQL = f"""
SELECT case_id, {parsed_instant_sql('LastModifiedDate')} AS LastModifiedDate, Status FROM ({MERGED_INCIDENTS_SQL})
"""

CASE_CHANGE_STREAM_SQL = INCIDENT_UPSERT_SQL

WORK_ORDER_UPSERT_SQL = f"""
SELECT case_id, {parsed_instant_sql('LastModifiedDate')} AS LastModifiedDate, Status, PSE_O_M
FROM ({MERGED_WORK_ORDERS_SQL})
"""

PARENT_SYMPTOM_UPSERT_SQL = f"""
SELECT case_id, parent_case_id, symptom_name, macro_symptom
FROM ({parent_symptoms_sql(MERGED_INCIDENTS_SQL, f"({MERGED_CASES_SQL})")})
"""

INCREMENTAL_REFRESH_RUN_SQL = f"""
SELECT case_id, Status, {parsed_instant_sql('LastModifiedDate')} AS LastModifiedDate, Task_Owner, Days_Task_Owner
FROM ({ownership_sql(MERGED_INCIDENTS_SQL, MERGED_WORK_ORDERS_SQL)})
"""

RESTART_AFTER_STOP_SQL = INCREMENTAL_REFRESH_RUN_SQL

CASE_UPSERT_SQL = f"""
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY TRY_CAST(LastModifiedDate AS TIMESTAMPTZ) DESC NULLS LAST) AS rn
    FROM crm_case_delta
  ) WHERE rn = 1
)
SELECT Id, LastModifiedDate, Status FROM (SELECT DISTINCT Id, LastModifiedDate, Status FROM crm_case)
WHERE Id NOT IN (SELECT Id FROM d)
UNION ALL
SELECT Id, LastModifiedDate, Status FROM d
"""

_TABLE_COUNTS_SQL = f"""
SELECT 'ativos' AS table_name, (SELECT count(*) FROM ({STATION_ASSETS_SQL})) AS n, NULL AS bronze_n
UNION ALL SELECT 'eventos', (SELECT count(*) FROM ({STATION_INCIDENTS_SQL})), NULL
UNION ALL SELECT 'pedidos_operacao', (SELECT count(*) FROM ({WORK_ORDERS_SQL})), NULL
UNION ALL SELECT 'empresa', (SELECT count(*) FROM ({STATION_COMPANIES_SQL})), NULL
UNION ALL SELECT 'obra', (SELECT count(*) FROM ({STATION_CONSTRUCTIONS_SQL})),
  (SELECT count(*) FROM crm_asset_line WHERE Construction__c IS NOT NULL
     AND Ativo__c IN (SELECT Id FROM crm_asset WHERE {IN_SCOPE_PREDICATE}))
UNION ALL SELECT 'ct_me', (SELECT count(*) FROM ({TECHNICAL_CONTROLS_SQL})), NULL
UNION ALL SELECT 'equipamentos_me', (SELECT count(*) FROM ({CHARGING_EQUIPMENT_SQL})), NULL
UNION ALL SELECT 'tomadas_me', (SELECT count(*) FROM ({EQUIPMENT_PLUGS_SQL})), NULL
UNION ALL SELECT 'sintomas_eventos_pai', (SELECT count(*) FROM ({PARENT_SYMPTOMS_SQL})), NULL
"""

LAYER_ROW_COUNTS_SQL = f"""
SELECT l.layer, t.table_name,
       CAST(CASE WHEN l.layer = 'bronze' AND t.bronze_n IS NOT NULL THEN t.bronze_n ELSE t.n END AS BIGINT) AS row_count,
       'ok' AS status
FROM (VALUES ('bronze'), ('silver'), ('gold')) AS l(layer), ({_TABLE_COUNTS_SQL}) AS t
"""

FULL_REFRESH_RUN_SQL = f"SELECT layer, table_name, row_count FROM ({LAYER_ROW_COUNTS_SQL})"

SYNC_MARK_SQL = f"""
WITH first AS (SELECT max(TRY_CAST(LastModifiedDate AS TIMESTAMPTZ)) AS m FROM crm_case),
second AS (SELECT max(TRY_CAST(LastModifiedDate AS TIMESTAMPTZ)) AS m FROM crm_case_delta)
SELECT run, table_name, CAST(CASE run WHEN 1 THEN (SELECT m FROM first)
  ELSE greatest((SELECT m FROM first), (SELECT m FROM second)) END AS TIMESTAMP) AS last_sync
FROM (VALUES (1), (2)) AS r(run), (VALUES ('eventos'), ('pedidos_operacao'), ('sintomas_eventos_pai')) AS t(table_name)
"""

TABLE_PREVIEW_SQL = f"SELECT Id AS asset_id, Name FROM crm_asset WHERE {IN_SCOPE_PREDICATE} AND Id IS NOT NULL ORDER BY Id LIMIT 25"

SILVER_REFINE_SQL = f"""
SELECT Id AS asset_id, {parsed_instant_sql('InstallDate')} AS InstallDate,
       {parsed_instant_sql('LastModifiedDate')} AS LastModifiedDate, TRY_CAST(Price AS DOUBLE) AS Price, Quantity,
       Contract_Serv_Value__c
FROM crm_asset WHERE {IN_SCOPE_PREDICATE} AND Id IS NOT NULL
"""

SCAN_LAYER_TABLE_SQL = f"SELECT asset_id, Lote FROM ({STATION_ASSETS_SQL})"

GOLD_PUBLISH_SQL = f"""
SELECT case_id, Status, Task_Owner AS owner
FROM ({ownership_sql(incidents_sql('crm_case'), work_orders_sql('crm_case'))})
"""

WRITE_SNAPSHOT_SQL = "SELECT Id, Name, Stage__c FROM crm_construction"

