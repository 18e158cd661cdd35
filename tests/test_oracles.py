"""Every job with a SQL statement of its result must agree with DuckDB."""

from __future__ import annotations

import os

import pytest

from assetlake.jobs import operators as ops
from assetlake.jobs import reports, runs, station_tables
from tests.compare import assert_same, duck

CASES = [
    ("stations_in_scope", ops.stations_in_scope, ops.STATIONS_IN_SCOPE_SQL),
    ("restrict_to_stations", ops.restrict_to_stations, ops.RESTRICT_TO_STATIONS_SQL),
    ("filter_channel_status", ops.filter_channel_status, ops.FILTER_CHANNEL_STATUS_SQL),
    ("incident_period", ops.incident_period, ops.INCIDENT_PERIOD_SQL),
    ("scan_object_where", ops.scan_object_where, ops.SCAN_OBJECT_WHERE_SQL),
    ("available_fields", ops.available_fields, ops.AVAILABLE_FIELDS_SQL),
    ("rename_columns", ops.rename_columns, ops.RENAME_COLUMNS_SQL),
    ("fill_defaults", ops.fill_defaults, ops.FILL_DEFAULTS_SQL),
    ("district_lookup", ops.district_lookup, ops.DISTRICT_LOOKUP_SQL),
    ("provider_roles", ops.provider_roles, ops.PROVIDER_ROLES_SQL),
    ("case_owner_names", ops.case_owner_names, ops.CASE_OWNER_NAMES_SQL),
    ("incident_record_type", ops.incident_record_type, ops.INCIDENT_RECORD_TYPE_SQL),
    ("parent_case_attributes", ops.parent_case_attributes, ops.PARENT_CASE_ATTRIBUTES_SQL),
    ("asset_account_join", ops.asset_account_join, ops.ASSET_ACCOUNT_JOIN_SQL),
    ("plug_ancestors", ops.plug_ancestors, ops.PLUG_ANCESTORS_SQL),
    ("first_operational_control", ops.first_operational_control, ops.FIRST_OPERATIONAL_CONTROL_SQL),
    ("construction_bridge", ops.construction_bridge, ops.CONSTRUCTION_BRIDGE_SQL),
    ("latest_work_order", ops.latest_work_order, ops.LATEST_WORK_ORDER_SQL),
    ("dedupe_by_key", ops.dedupe_by_key, ops.DEDUPE_BY_KEY_SQL),
    ("union_batches", ops.union_batches, ops.UNION_BATCHES_SQL),
    ("provider_key_set", ops.provider_key_set, ops.PROVIDER_KEY_SET_SQL),
    ("replace_groups", ops.replace_groups, ops.REPLACE_GROUPS_SQL),
    ("clean_phone", ops.clean_phones, ops.CLEAN_PHONE_SQL),
    ("resolve_plug_code", ops.resolve_plug_code, ops.RESOLVE_PLUG_CODE_SQL),
    ("resolve_coordinates", ops.resolve_coordinates, ops.RESOLVE_COORDINATES_SQL),
    ("flatten_location", ops.flatten_location, ops.FLATTEN_LOCATION_SQL),
    ("row_null_count", ops.row_null_counts, ops.ROW_NULL_COUNT_SQL),
    ("control_survivor", ops.control_survivor, ops.CONTROL_SURVIVOR_SQL),
    ("most_complete_row", ops.most_complete_row, ops.MOST_COMPLETE_ROW_SQL),
    ("days_held", ops.days_held, ops.DAYS_HELD_SQL),
    ("parse_utc", ops.parse_utc, ops.PARSE_UTC_SQL),
    ("cast_numbers_by_name", ops.cast_numbers_by_name, ops.CAST_NUMBERS_BY_NAME_SQL),
    ("cast_dates_by_name", ops.cast_dates_by_name, ops.CAST_DATES_BY_NAME_SQL),
    ("classify_symptom", ops.classify_symptom, ops.CLASSIFY_SYMPTOM_SQL),
    ("station_assets", station_tables.station_assets, station_tables.STATION_ASSETS_SQL),
    ("station_incidents", station_tables.station_incidents, station_tables.STATION_INCIDENTS_SQL),
    ("work_orders", station_tables.work_orders, station_tables.WORK_ORDERS_SQL),
    ("incident_ownership", station_tables.incident_ownership, station_tables.INCIDENT_OWNERSHIP_SQL),
    ("parent_symptoms", station_tables.parent_symptoms, station_tables.PARENT_SYMPTOMS_SQL),
    ("station_companies", station_tables.station_companies, station_tables.STATION_COMPANIES_SQL),
    ("technical_controls", station_tables.technical_controls, station_tables.TECHNICAL_CONTROLS_SQL),
    ("charging_equipment", station_tables.charging_equipment, station_tables.CHARGING_EQUIPMENT_SQL),
    ("equipment_plugs", station_tables.equipment_plugs, station_tables.EQUIPMENT_PLUGS_SQL),
    ("station_constructions", station_tables.station_constructions, station_tables.STATION_CONSTRUCTIONS_SQL),
    ("stations_per_service_region", reports.stations_per_service_region, reports.STATIONS_PER_SERVICE_REGION_SQL),
    ("stations_by_country", reports.stations_by_country, reports.STATIONS_BY_COUNTRY_SQL),
    ("work_orders_by_status", reports.work_orders_by_status, reports.WORK_ORDERS_BY_STATUS_SQL),
    ("duplicate_station_keys", reports.duplicate_station_keys, reports.DUPLICATE_STATION_KEYS_SQL),
    ("duplicate_work_order_keys", reports.duplicate_work_order_keys, reports.DUPLICATE_WORK_ORDER_KEYS_SQL),
    ("incidents_without_station", reports.incidents_without_station, reports.INCIDENTS_WITHOUT_STATION_SQL),
    ("companies_without_name", reports.companies_without_name, reports.COMPANIES_WITHOUT_NAME_SQL),
    ("negative_days_held", reports.negative_days_held, reports.NEGATIVE_DAYS_HELD_SQL),
    ("orphan_incidents", reports.orphan_incidents, reports.ORPHAN_INCIDENTS_SQL),
    ("orphan_work_orders", reports.orphan_work_orders, reports.ORPHAN_WORK_ORDERS_SQL),
    ("bad_company_phones", reports.bad_company_phones, reports.BAD_COMPANY_PHONES_SQL),
    ("station_equipment_coverage", reports.station_equipment_coverage, reports.STATION_EQUIPMENT_COVERAGE_SQL),
    ("incidents_per_region_month", reports.incidents_per_region_month, reports.INCIDENTS_PER_REGION_MONTH_SQL),
    ("plugs_per_station", reports.plugs_per_station, reports.PLUGS_PER_STATION_SQL),
    ("changed_since_mark", runs.changed_since_mark, runs.CHANGED_SINCE_MARK_SQL),
    ("case_upsert", runs.case_upsert, runs.CASE_UPSERT_SQL),
    ("incident_upsert", runs.incident_upsert, runs.INCIDENT_UPSERT_SQL),
    ("work_order_upsert", runs.work_order_upsert, runs.WORK_ORDER_UPSERT_SQL),
    ("parent_symptom_upsert", runs.parent_symptom_upsert, runs.PARENT_SYMPTOM_UPSERT_SQL),
    ("incremental_refresh_run", runs.incremental_refresh_run, runs.INCREMENTAL_REFRESH_RUN_SQL),
    ("restart_after_stop", runs.restart_after_stop, runs.RESTART_AFTER_STOP_SQL),
    ("case_change_stream", runs.case_change_stream, runs.CASE_CHANGE_STREAM_SQL),
    ("sync_mark", runs.sync_mark, runs.SYNC_MARK_SQL),
    ("full_refresh_run", runs.full_refresh_run, runs.FULL_REFRESH_RUN_SQL),
    ("layer_row_counts", runs.layer_row_counts, runs.LAYER_ROW_COUNTS_SQL),
    ("table_preview", runs.table_preview, runs.TABLE_PREVIEW_SQL),
    ("silver_refine", runs.silver_refine, runs.SILVER_REFINE_SQL),
    ("scan_layer_table", runs.scan_layer_table, runs.SCAN_LAYER_TABLE_SQL),
    ("gold_publish", runs.gold_publish, runs.GOLD_PUBLISH_SQL),
    ("write_snapshot", runs.write_snapshot, runs.WRITE_SNAPSHOT_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, job, sql):
    export_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(export_dir):
        export_dir = os.path.join(os.path.dirname(data_dir), folder)
    if not os.path.isdir(export_dir):
        pytest.skip(f"no {folder} folder")
    assert_same(job(spark, export_dir), duck(export_dir), sql)
