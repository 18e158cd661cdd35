"""Quality reports over the gold tables of the full run, and the entry report
of stations per service region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.jobs.common import exports, full_lake
from assetlake.jobs.operators import IN_SCOPE_PREDICATE, parsed_instant_sql
from assetlake.jobs.station_tables import (
    CHARGING_EQUIPMENT_SQL,
    EQUIPMENT_PLUGS_SQL,
    INCIDENT_OWNERSHIP_SQL,
    TECHNICAL_CONTROLS_SQL,
    STATION_ASSETS_SQL,
    STATION_COMPANIES_SQL,
    STATION_INCIDENTS_SQL,
    WORK_ORDERS_SQL,
    incidents_sql,
)
from assetlake.plans import quality, rules
from assetlake.plans import tables as T


def _gold(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    return full_lake(spark, export_dir).read("gold", name)


def stations_per_service_region(spark: SparkSession, export_dir: str) -> DataFrame:
    """In-scope stations per service region (Lote), NULL first.  Runs straight
    from the exports: district lookup, place normalisation, region map, count."""
    ex = exports(spark, export_dir)
    stations = T.with_districts(T.in_scope(ex.asset), ex.lookup)
    return quality.count_by(stations, "Lote", "n_stations")


def stations_by_country(spark: SparkSession, export_dir: str) -> DataFrame:
    return quality.count_by(_gold(spark, export_dir, "ativos"), "Country__c", "n_stations")


def work_orders_by_status(spark: SparkSession, export_dir: str) -> DataFrame:
    return quality.count_by(_gold(spark, export_dir, "pedidos_operacao"), "Status", "n_work_orders")


def duplicate_station_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    return quality.duplicate_keys(_gold(spark, export_dir, "ativos"), ["asset_id"])


def duplicate_work_order_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    return quality.duplicate_keys(_gold(spark, export_dir, "pedidos_operacao"), ["case_id"])


def incidents_without_station(spark: SparkSession, export_dir: str) -> DataFrame:
    return quality.null_count(_gold(spark, export_dir, "eventos"), "asset_id")


def companies_without_name(spark: SparkSession, export_dir: str) -> DataFrame:
    return quality.null_count(_gold(spark, export_dir, "empresa"), "nome_empresa")


def negative_days_held(spark: SparkSession, export_dir: str) -> DataFrame:
    return quality.range_violations(
        _gold(spark, export_dir, "eventos"), F.col("Days_Task_Owner") < 0, ["case_id", "Days_Task_Owner"]
    )


def orphan_incidents(spark: SparkSession, export_dir: str) -> DataFrame:
    return quality.orphans(_gold(spark, export_dir, "eventos"), "asset_id", _gold(spark, export_dir, "ativos"), "asset_id")


def orphan_work_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    return quality.orphans(
        _gold(spark, export_dir, "pedidos_operacao"), "ParentId", _gold(spark, export_dir, "eventos"), "case_id"
    )


def bad_company_phones(spark: SparkSession, export_dir: str) -> DataFrame:
    return quality.format_violations(_gold(spark, export_dir, "empresa"), "Phone", quality.PLAIN_PHONE, ["asset_id", "Phone"])



def open_incidents_by_holder(spark: SparkSession, export_dir: str) -> DataFrame:
    """Open gold incidents per current holder with median and maximum days held."""
    return quality.open_by_holder(_gold(spark, export_dir, "eventos"), rules.CLOSED_STATUSES)


def station_equipment_coverage(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per gold station: surviving control, charging posts and plugs."""
    return quality.equipment_coverage(
        _gold(spark, export_dir, "ativos"),
        _gold(spark, export_dir, "ct_me"),
        _gold(spark, export_dir, "equipamentos_me"),
        _gold(spark, export_dir, "tomadas_me"),
    )



def incidents_per_region_month(spark: SparkSession, export_dir: str) -> DataFrame:
    """Gold incidents per service region and creation month, open and closed."""
    return quality.incidents_per_region_month(
        _gold(spark, export_dir, "eventos"), _gold(spark, export_dir, "ativos"), rules.CLOSED_STATUSES
    )



def plugs_per_station(spark: SparkSession, export_dir: str) -> DataFrame:
    """Gold plugs per station and connector type (NULL a group).  The plug table
    already carries its station key, so this is one partially aggregated group-by."""
    plugs = _gold(spark, export_dir, "tomadas_me")
    return plugs.groupBy("asset_id", "Connector_Type__c").agg(F.count(F.lit(1)).alias("n_plugs"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the reports return, over the exports registered as
# views under their names.  Used by the test-suite as independent checks.
# ---------------------------------------------------------------------------

STATIONS_PER_SERVICE_REGION_SQL = f"""
SELECT Lote, count(*) AS n_stations FROM ({STATION_ASSETS_SQL}) GROUP BY Lote ORDER BY Lote NULLS FIRST
"""

STATIONS_BY_COUNTRY_SQL = f"""
SELECT Country__c, count(*) AS n_stations FROM crm_asset WHERE {IN_SCOPE_PREDICATE} AND Id IS NOT NULL GROUP BY Country__c
"""

WORK_ORDERS_BY_STATUS_SQL = f"SELECT Status, count(*) AS n_work_orders FROM ({WORK_ORDERS_SQL}) GROUP BY Status"

DUPLICATE_STATION_KEYS_SQL = f"""
SELECT asset_id, count(*) AS n FROM ({STATION_ASSETS_SQL}) GROUP BY asset_id HAVING count(*) > 1
"""

DUPLICATE_WORK_ORDER_KEYS_SQL = f"""
SELECT case_id, count(*) AS n FROM ({WORK_ORDERS_SQL}) GROUP BY case_id HAVING count(*) > 1
"""

INCIDENTS_WITHOUT_STATION_SQL = f"SELECT count(*) FILTER (WHERE asset_id IS NULL) AS n FROM ({STATION_INCIDENTS_SQL})"

COMPANIES_WITHOUT_NAME_SQL = f"SELECT count(*) FILTER (WHERE nome_empresa IS NULL) AS n FROM ({STATION_COMPANIES_SQL})"

NEGATIVE_DAYS_HELD_SQL = f"SELECT case_id, Days_Task_Owner FROM ({INCIDENT_OWNERSHIP_SQL}) WHERE Days_Task_Owner < 0"

ORPHAN_INCIDENTS_SQL = f"""
SELECT count(*) AS n FROM ({STATION_INCIDENTS_SQL}) i
WHERE i.asset_id IS NULL OR i.asset_id NOT IN (SELECT asset_id FROM ({STATION_ASSETS_SQL}))
"""

ORPHAN_WORK_ORDERS_SQL = f"""
SELECT count(*) AS n FROM ({WORK_ORDERS_SQL}) w
WHERE w.ParentId IS NULL OR w.ParentId NOT IN (SELECT case_id FROM ({STATION_INCIDENTS_SQL}))
"""

BAD_COMPANY_PHONES_SQL = f"""
SELECT asset_id, Phone FROM ({STATION_COMPANIES_SQL})
WHERE Phone IS NOT NULL AND NOT regexp_matches(Phone, '^\\+?[0-9]+$')
"""

STATION_EQUIPMENT_COVERAGE_SQL = f"""
SELECT s.asset_id,
       s.asset_id IN (SELECT asset_id FROM ({TECHNICAL_CONTROLS_SQL})) AS has_control,
       (SELECT count(*) FROM ({CHARGING_EQUIPMENT_SQL}) e WHERE e.asset_id = s.asset_id) AS n_charging_posts,
       (SELECT count(*) FROM ({EQUIPMENT_PLUGS_SQL}) p WHERE p.asset_id = s.asset_id) AS n_plugs
FROM ({STATION_ASSETS_SQL}) s
"""

INCIDENTS_PER_REGION_MONTH_SQL = f"""
SELECT s.Lote, date_trunc('month', {parsed_instant_sql('i.CreatedDate')}) AS month, count(*) AS n_incidents,
       count(*) FILTER (WHERE NOT coalesce(i.Status IN ('FECHADO', 'RESOLVIDO', 'CANCELADO'), false)) AS n_open,
       count(*) FILTER (WHERE coalesce(i.Status IN ('FECHADO', 'RESOLVIDO', 'CANCELADO'), false)) AS n_closed
FROM ({incidents_sql('crm_case')}) i
LEFT JOIN ({STATION_ASSETS_SQL}) s ON s.asset_id = i.asset_id
GROUP BY 1, 2
"""

PLUGS_PER_STATION_SQL = f"""
SELECT e.asset_id, p.Connector_Type__c, count(*) AS n_plugs
FROM ({EQUIPMENT_PLUGS_SQL}) e JOIN crm_plug p ON p.Id = e.componente_eq_id
GROUP BY 1, 2
"""
