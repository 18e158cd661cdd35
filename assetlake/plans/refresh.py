"""The refresh runs: full and incremental loads of the nine station tables
through bronze, silver and gold.

Tables that feed other tables are written first and read back from bronze by
their consumers (work orders before incidents' ownership, incidents before
parent symptoms, controls before equipment before plugs), so each expensive
plan runs once and the written table cuts its lineage.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlake.functions.time import parse_utc
from assetlake.operators.dedupe import dedupe_by_key, dedupe_repeated
from assetlake.operators.filters import changed_since
from assetlake.operators.sets import replace_groups
from assetlake.plans import marks, rules
from assetlake.plans import tables as T
from assetlake.plans.layers import bronze, bronze_upsert, gold, silver
from assetlake.plans.quality import duplicate_keys
from assetlake.session import configure_session
from assetlake.sources.exports import Exports
from assetlake.sources.tables import LAYERS, SENT_KEYS, Lake

log = logging.getLogger(__name__)

#: Upper bound of table jobs submitted at the same time by one run.
MAX_CONCURRENT_JOBS = 4

#: Tables in the order the full run writes them.
TABLE_ORDER = (
    "ativos",
    "empresa",
    "obra",
    "ct_me",
    "equipamentos_me",
    "tomadas_me",
    "pedidos_operacao",
    "eventos",
    "sintomas_eventos_pai",
)


#: Bronze table of every case in its newest version, with what parents are asked for.
STORED_CASES = "casos"
STORED_CASE_COLUMNS = ("Id", "LastModifiedDate", "Symptom__c", "Incident_Reason__c")


@dataclass
class RunReport:
    run: int | None
    tables: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)

    @property
    def wrote_nothing(self) -> bool:
        return not self.tables


def latest_versions(changes: DataFrame) -> DataFrame:
    """One row per Id: the version with the greatest parsed LastModifiedDate
    (versions of one Id have distinct times; identical repeats collapse)."""
    order = [parse_utc(F.col("LastModifiedDate")).desc_nulls_last(), F.col("LastModifiedDate").desc()]
    w = Window.partitionBy("Id").orderBy(*order)
    return changes.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def repeated_ids(cases: DataFrame) -> DataFrame | None:
    """The Ids of several rows, kept in memory; None if they are too many to be sent
    to every executor.  Only Ids are shuffled for this, not whole rows."""
    found = duplicate_keys(cases, ["Id"]).select("Id").persist()
    if found.count() <= SENT_KEYS:
        return found
    found.unpersist()
    return None


def merged_cases(cases: DataFrame, changes: DataFrame) -> DataFrame:
    """The case snapshot, one row per Id, with each changed Id replaced whole by
    its change and new Ids added; nothing is deleted.  ``changes`` has one row per
    Id; unless they are many, their Ids go to where the snapshot is read."""
    repeated = repeated_ids(cases)
    cases = dedupe_by_key(cases, ["Id"]) if repeated is None else dedupe_repeated(cases, "Id", repeated)
    ids = changes.select("Id")
    return replace_groups(cases, "Id", changes, F.broadcast(ids) if ids.count() <= SENT_KEYS else ids)


def concurrently(*tasks) -> list:
    """Run independent table jobs at the same time and wait for all of them.

    Spark schedules jobs from several driver threads side by side, so small
    tables do not leave executors idle while one of them finishes.  The first
    failure is raised after every task has ended.
    """
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=min(len(tasks), MAX_CONCURRENT_JOBS)) as pool:
        futures = [pool.submit(t) for t in tasks]
        wait(futures)
    return [f.result() for f in futures]


def refine_and_publish(lake: Lake, names) -> None:
    """Silver then gold for each table; tables proceed concurrently."""

    def one(name: str):
        return lambda: (silver(lake, name, rules.TABLE_KEYS[name]), gold(lake, name))

    concurrently(*[one(n) for n in names])


def full_refresh(
    spark: SparkSession,
    export_dir: str,
    lake: Lake,
    as_of: dt.date,
    source_system: str = rules.SOURCE_SYSTEM,
    ingested_at: dt.datetime | None = None,
    exports: Exports | None = None,
) -> RunReport:
    """Load all nine tables from the landed exports.

    Incidents, work orders and parent symptoms are merged into tables that
    already exist, so a repeated full load loses no older incident.  Writes
    nothing when no station is in scope.  ``exports`` may replace the exports
    read from ``export_dir``.
    """
    ex = exports or Exports(spark, export_dir)
    return _refresh(spark, ex, ex.case, lake, as_of, source_system, ingested_at)


def incremental_refresh(
    spark: SparkSession,
    export_dir: str,
    lake: Lake,
    as_of: dt.date,
    changes_export: str = "crm_case_delta",
    source_system: str = rules.SOURCE_SYSTEM,
    ingested_at: dt.datetime | None = None,
    exports: Exports | None = None,
    changes: DataFrame | None = None,
) -> RunReport:
    """Bring all nine tables up to date with the case changes since the last run.

    Only changes at or after the stored mark are read; without a mark, the
    newest version of every case across the snapshot and the changes.
    ``changes`` may replace the rows of ``changes_export``.
    """
    ex = exports or Exports(spark, export_dir)
    delta = ex.table(changes_export) if changes is None else changes
    stored = marks.current_marks(lake)
    mark = min(stored.values()) if set(stored) == set(rules.INCREMENTAL_TABLES) else None
    read = ex.case.unionByName(delta) if mark is None else changed_since(delta, "LastModifiedDate", mark)
    return _refresh(spark, ex, latest_versions(read), lake, as_of, source_system, ingested_at)


def _refresh(
    spark: SparkSession, ex: Exports, cases: DataFrame, lake: Lake, as_of: dt.date, source_system: str, ingested_at: dt.datetime | None
) -> RunReport:
    """One run over the case rows it takes in.

    Snapshot tables are replaced; incidents and work orders selected from
    ``cases`` replace stored rows of the same case_id or are added.  What later
    runs need of every case is kept in a bronze table of its own, so parents
    are always looked up in their newest version.  Ownership and parent
    symptoms are recomputed for every merged incident, changed or not.  Silver
    and gold are rebuilt and the marks advance last; a run that stops before
    can be started again.
    """
    configure_session(spark)
    scope = T.scope_keys(ex.asset)
    if scope.isEmpty():
        log.warning("no station in scope: nothing written")
        return RunReport(None)
    ingested_at = ingested_at or dt.datetime.now(dt.timezone.utc)
    previous = marks.current_marks(lake)
    repeated = repeated_ids(cases)
    report = RunReport(marks.next_run(lake))
    for layer in LAYERS:
        lake.ensure_database(layer)

    def note(name: str, result) -> None:
        (report.skipped if result.skipped else report.tables).append(name)

    def land(name: str, build):
        return lambda: note(name, bronze(lake, name, build(), source_system, ingested_at))

    def merge(name: str, build, key: str = "case_id", transform=None, in_parts: bool = False):
        return lambda: note(name, bronze_upsert(lake, name, build(), [key], source_system, ingested_at, transform, in_parts))

    # Three waves: each table is written after the tables it reads back.
    concurrently(
        land("ativos", lambda: T.assets(ex.asset, ex.lookup, ex.account)),
        land("empresa", lambda: T.companies(ex.asset, ex.account, ex.lookup)),
        land("obra", lambda: T.constructions(ex.asset_line, scope, ex.construction, ex.operational_control, ex.lookup)),
        land("ct_me", lambda: T.technical_controls(ex.tech_control, scope)),
        merge("pedidos_operacao", lambda: T.work_orders(cases, scope, ex.lookup, ex.account, ex.contact, repeated), in_parts=True),
        merge(STORED_CASES, lambda: latest_versions(cases.select(*STORED_CASE_COLUMNS)), "Id", in_parts=True),
    )
    concurrently(
        land("equipamentos_me", lambda: T.equipment(ex.equipment, lake.read("bronze", "ct_me"), ex.asset)),
        merge(
            "eventos",
            lambda: T.incidents(cases, scope, ex.lookup, ex.account, as_of, repeated),
            transform=lambda merged: T.ownership(merged, lake.read("bronze", "pedidos_operacao"), as_of),
        ),
    )
    concurrently(
        land("tomadas_me", lambda: T.plugs(ex.plug, lake.read("bronze", "equipamentos_me"))),
        merge(
            "sintomas_eventos_pai",
            lambda: T.parent_symptoms(lake.read("bronze", "eventos"), lake.read("bronze", STORED_CASES), ex.lookup),
        ),
    )
    refine_and_publish(lake, TABLE_ORDER)
    marks.store_marks(lake, report.run, dict.fromkeys(rules.INCREMENTAL_TABLES, cases), previous)
    return report


def backfill(
    spark: SparkSession, ex: Exports, cases: DataFrame, lake: Lake, as_of: dt.date, source_system: str = rules.SOURCE_SYSTEM
) -> None:
    """Add the incidents and work orders of ``cases`` that the tables lack, such as
    the older ones of stations that entered scope after their last change.

    ``cases`` has every case in its newest version.  Stored rows stay as they
    are, but holders and parent symptoms are worked out anew for every
    incident.  The marks do not move, and a second backfill adds nothing.
    """
    configure_session(spark)
    scope, now = T.scope_keys(ex.asset), dt.datetime.now(dt.timezone.utc)

    repeated, found = repeated_ids(cases), []

    def lacking(rows: DataFrame, name: str) -> DataFrame:
        """The rows whose case_id the table lacks; few do, so their ids are looked for
        first and whole rows stay where they are read."""
        ids = rows.select("case_id").join(lake.read("bronze", name).select("case_id"), "case_id", "left_anti")
        found.append(ids.select(F.col("case_id").alias("__lacking")).persist())
        few = found[-1].count() <= SENT_KEYS
        return rows.join(F.broadcast(found[-1]) if few else found[-1], F.col("case_id").eqNullSafe(F.col("__lacking")), "left_semi")

    orders = lacking(T.work_orders(cases, scope, ex.lookup, ex.account, ex.contact, repeated), "pedidos_operacao")
    bronze_upsert(lake, "pedidos_operacao", orders, ["case_id"], source_system, now, in_parts=True)
    incidents = lacking(T.incidents(cases, scope, ex.lookup, ex.account, as_of, repeated), "eventos")
    bronze_upsert(
        lake, "eventos", incidents, ["case_id"], source_system, now, lambda merged: T.ownership(merged, lake.read("bronze", "pedidos_operacao"), as_of)
    )
    for ids in found:
        ids.unpersist()
    symptoms = T.parent_symptoms(lake.read("bronze", "eventos"), lake.read("bronze", STORED_CASES), ex.lookup)
    bronze_upsert(lake, "sintomas_eventos_pai", symptoms, ["case_id"], source_system, now)
    refine_and_publish(lake, rules.INCREMENTAL_TABLES)


def layer_counts(lake: Lake, names=TABLE_ORDER, layers=LAYERS) -> DataFrame:
    """Row count of every table in every layer.

    A missing or unreadable table is reported with a NULL count and status
    'unreadable' instead of failing the report.
    """

    def count(layer: str, name: str):
        def counted() -> tuple:
            try:
                rows = lake.row_count(layer, name)
            except Exception as exc:
                log.warning("cannot read %s.%s: %s", lake.database(layer), name, exc)
                rows = None
            return layer, name, rows, "unreadable" if rows is None else "ok"

        return counted

    rows = concurrently(*[count(layer, name) for layer in layers for name in names])
    return lake.spark.createDataFrame(rows, "layer STRING, table_name STRING, row_count BIGINT, status STRING")
