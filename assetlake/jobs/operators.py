"""Jobs that apply one operator to a landed export, for inspection and as
building-block checks.  Each runs over the whole export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.functions.rows import first_agreeing_code, row_null_count
from assetlake.functions.text import classify_text, clean_phone, normalize_place
from assetlake.functions.time import days_held as days_between
from assetlake.functions.time import parse_utc as parse_instant
from assetlake.jobs.common import AS_OF, exports
from assetlake.operators import dedupe, filters, joins, schema, sets
from assetlake.plans import refresh, rules
from assetlake.plans import tables as T
from assetlake.sources.exports import export_fields, export_path, scan_object


def stations_in_scope(spark: SparkSession, export_dir: str) -> DataFrame:
    return T.stations_in_scope(exports(spark, export_dir).asset)


def restrict_to_stations(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    return joins.restrict_to_keys(ex.case, "AssetId", T.scope_keys(ex.asset)).select("Id", "AssetId")


def filter_channel_status(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    kept = filters.filter_optional_in(ex.case, {"Origin": ["Telefone", "Email"], "Status": []})
    return kept.select("Id", "Origin", "Status")


def incident_period(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    start, end = rules.incident_period(AS_OF)
    return filters.filter_period(ex.case, "Create_Date__c", start, end).select("Id", "Create_Date__c")


def scan_object_where(spark: SparkSession, export_dir: str) -> DataFrame:
    exports(spark, export_dir)
    rows = scan_object(spark, export_path(export_dir, "crm_asset"), where=F.col("Country__c") == "es_ES")
    return rows.select("Id", "Country__c", "Tipo__c")


def available_fields(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    return schema.select_available(ex.asset, ["Id", "Name", "Tipo__c", "Country__c", "Name", "Legacy_Code__c", "District__c"])


def rename_columns(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    renamed = schema.rename_columns(
        ex.construction,
        [
            ("Id", "obra_id"),
            ("Name", "nome_obra"),
            ("Stage__c", "fase_obra"),
            ("Construction_Current_Status__c", "estado_obra"),
            ("Project_Manager_Team__c", "gestor_obra_id"),
            ("Product2__c", "produto_id"),
            ("Missing__c", "x"),
        ],
    )
    return renamed.select("obra_id", "nome_obra", "fase_obra", "estado_obra", "gestor_obra_id", "produto_id", "Country__c", "LastModifiedDate")


def fill_defaults(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    filled = schema.fill_defaults(ex.asset, {"District__c": "NA", "OM_PSE__c": "NA", "Legacy_Region__c": ""})
    return filled.select("Id", "District__c", "OM_PSE__c", "Legacy_Region__c")


def add_lineage(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    stamped = schema.add_lineage(schema.sanitize_columns(ex.plug), rules.SOURCE_SYSTEM, dt.datetime.now(dt.timezone.utc))
    return stamped.select("Id", "_source_system", "_ingestion_timestamp")


def drop_lineage(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    stamped = schema.add_lineage(ex.plug, rules.SOURCE_SYSTEM, dt.datetime.now(dt.timezone.utc))
    return schema.drop_lineage(stamped, keep_ingestion_timestamp=False).select("Id", "Name", "Plug_ID__c")


def district_lookup(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    out = joins.lookup_name(ex.asset, "District__c", T.dimension(ex.lookup, "Distrito__c"), "District_Name", rules.MISSING_LABEL)
    return out.select("Id", "District__c", "District_Name")


def provider_roles(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    out = joins.lookup_roles(
        ex.asset, ex.account, {"Installator_PSE__c": "Installator_PSE_Name", "OM_PSE__c": "OM_PSE_Name"}, rules.MISSING_LABEL
    )
    return out.select("Id", "Installator_PSE_Name", "OM_PSE_Name")


def case_owner_names(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    cases = dedupe.dedupe_by_key(ex.case.select("Id", "OwnerId"), ["Id"])
    out = T.owner_name(cases, ex.lookup, "Case_Owner")
    return out.select(F.col("Id").alias("case_id"), "OwnerId", "Case_Owner")


def incident_record_type(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    kept = joins.filter_by_label(
        ex.case.select("Id", "RecordTypeId"),
        "RecordTypeId",
        T.dimension(ex.lookup, "RecordType"),
        "tipo_solicitacao",
        rules.INCIDENT_RECORD_TYPE,
    )
    return dedupe.dedupe_by_key(kept, ["Id"]).select(F.col("Id").alias("case_id"), "RecordTypeId", "tipo_solicitacao")


def parent_case_attributes(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    cases = dedupe.dedupe_by_key(ex.case.select("Id", "ParentId", "Status", "AssetId", "Symptom__c"), ["Id"])
    out = joins.join_parent(cases.select("Id", "ParentId"), cases, "ParentId", ["Status", "AssetId", "Symptom__c"])
    return out.select(F.col("Id").alias("case_id"), "ParentId", "parent_Status", "parent_AssetId", "parent_Symptom__c")


def asset_account_join(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    left = ex.asset.select("Id", "Name", "AccountId", "LastModifiedDate")
    out = joins.join_suffixed(left, ex.account, "AccountId", "Id", "left", ("", "_account"))
    return out.select("Id", "Name", "AccountId", "Id_account", "Name_account", "LastModifiedDate_account")


def plug_ancestors(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    plugs = ex.plug.select(F.col("Id").alias("componente_eq_id"), F.col("Equipment__c").alias("eq_id"))
    eq = ex.equipment.select(F.col("Id").alias("__eq"), F.col("Controlo_Tecnico__c").alias("ct_id"))
    ct = ex.tech_control.select(F.col("Id").alias("__ct"), F.col("Asset__c").alias("asset_id"))
    out = joins.attach_ancestors(plugs, eq, "eq_id", "__eq", ["ct_id"])
    return joins.attach_ancestors(out, ct, "ct_id", "__ct", ["asset_id"])


def construction_bridge(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    bridge = ex.asset_line.where(F.col("Construction__c").isNotNull()).select(
        F.col("Id").alias("line_id"), F.col("Ativo__c").alias("asset_id"), F.col("Construction__c").alias("obra_id")
    )
    out = joins.join_bridge(
        bridge,
        "obra_id",
        T.construction_attributes(ex.construction, ex.lookup),
        T.handover_dates(ex.operational_control),
        "Construction__c",
        [F.col("__oc").asc()],
    )
    return out.select("line_id", "asset_id", "obra_id", "nome_obra", "fase_obra", "data_passagem_GA")


def latest_work_order(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    parents = joins.filter_by_label(
        ex.case.select("Id", "RecordTypeId"), "RecordTypeId", T.dimension(ex.lookup, "RecordType"), "__type", rules.INCIDENT_RECORD_TYPE
    )
    parents = parents.select(F.col("Id").alias("case_id")).distinct()
    children = ex.case.where(F.col("Type") == rules.WORK_ORDER_TYPE).select(
        "Id", "ParentId", parse_instant(F.col("CreatedDate")).alias("created")
    )
    children = dedupe.dedupe_by_key(children, ["Id"])
    return joins.join_latest_child(
        parents,
        "case_id",
        children,
        "ParentId",
        [F.col("created").desc_nulls_last(), F.col("Id").asc()],
        {"Id": "latest_wo_id", "created": "latest_wo_created"},
    )


def service_region(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    d = T.dimension(ex.lookup, "Distrito__c").withColumn("District_Normalizado", normalize_place(F.col("Name")))
    return joins.map_values(d, "District_Normalizado", rules.region_map(), "Lote", "bigint")


def dedupe_by_key(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    order = [parse_instant(F.col("LastModifiedDate")).desc_nulls_last(), F.col("LastModifiedDate").desc()]
    out = dedupe.dedupe_by_key(ex.case_delta, ["Id", "Missing_Key"], order)
    return out.select("Id", "LastModifiedDate", "Status")


def first_operational_control(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    out = dedupe.first_per_key(ex.operational_control, ["Construction__c"], [F.col("Id").asc()])
    return out.select("Construction__c", "Id", "Changeover_Date_Asset_Management__c")


def equipment_multiplicity(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    controls = T.technical_controls(ex.tech_control, T.scope_keys(ex.asset))
    return dedupe.key_multiplicity(T.charging_posts(ex.equipment, controls), "asset_id", "ID_Mobi_E__c")


def _control_null_score(controls: DataFrame):
    return (
        row_null_count(controls)
        + F.col("Source__c").isNull().cast("long")
        + F.col("Number_of_Charging_Stations__c").isNull().cast("long")
    )


def control_survivor(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    c = ex.tech_control.withColumn("null_score", _control_null_score(ex.tech_control))
    order = [
        F.col("Source__c").eqNullSafe(rules.PREFERRED_CONTROL_SOURCE).desc(),
        F.col("null_score").asc(),
        F.col("Number_of_Charging_Stations__c").desc_nulls_last(),
        F.col("Id").asc(),
    ]
    return dedupe.pick_survivor(c, "Asset__c", order).select("Asset__c", F.col("Id").alias("ct_id"), "null_score")


def most_complete_row(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    c = ex.tech_control.withColumn("null_cells", row_null_count(ex.tech_control))
    return dedupe.most_complete(c, "Asset__c", F.col("null_cells"), "Id").select("Asset__c", "Id", "null_cells")


def equipment_reconciliation(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    controls = ex.tech_control.where(F.col("Asset__c").isNotNull()).select(
        F.col("Id").alias("ct_id"), F.col("Asset__c").alias("asset_id")
    )
    posts = T.charging_posts(ex.equipment, controls)
    codes = ex.asset.select(F.col("Id").alias("__aid"), T.station_code(F.col("Name")).alias("__code"))
    posts = posts.join(codes, F.col("asset_id") == F.col("__aid"), "left")
    kept = dedupe.reconcile_by_code(posts, "asset_id", "ID_Mobi_E__c", F.col("__code"), "Id")
    return kept.select("eq_id", "asset_id", "ID_Mobi_E__c")


def union_batches(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    out = sets.union_batches(
        [ex.case.select("Id", "Status", "Subject"), ex.case_delta.select("Id", "LastModifiedDate", "Status")]
    )
    return out.select("Id", "Status", "Subject", "LastModifiedDate")


def provider_key_set(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    return sets.stack_keys(ex.asset, ["Installator_PSE__c", "OM_PSE__c"], "provider_id")


def replace_groups(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    corrected = refresh.latest_versions(ex.case_delta)
    return sets.replace_groups(ex.case, "Id", corrected).select("Id", "LastModifiedDate")


def normalize_place_names(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    return ex.account.select("Id", "Distrito__c", normalize_place(F.col("Distrito__c")).alias("Distrito_Normalizado"))


def clean_phones(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    return ex.account.select("Id", "Phone", clean_phone(F.col("Phone")).alias("Phone_clean"))


def extract_station_code(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    return ex.asset.select("Id", "Name", T.station_code(F.col("Name")).alias("station_code"))


def classify_symptom(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    d = T.dimension(ex.lookup, "Symptom_Catalog__c")
    return d.withColumn("macro_symptom", classify_text(F.col("Name"), rules.SYMPTOM_RULES, rules.SYMPTOM_DEFAULT))


def resolve_plug_code(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    return ex.plug.select("Id", first_agreeing_code(F.col("Plug_ID__c"), F.col("Point_ID__c"), F.col("Name")).alias("tomada"))


def responsible_party(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    w = T.work_orders(ex.case, None, ex.lookup, ex.account, ex.contact)
    return w.select("case_id", "Status", "Technical_Contact_PSE_Name", "PO_Owner", "PSE_O_M")


def row_null_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    return ex.tech_control.select("Id", row_null_count(ex.tech_control).alias("null_cells"))


def task_owner_choice(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    incidents = T.incidents(ex.case, None, ex.lookup, ex.account, None)
    work = T.work_orders(ex.case, None, ex.lookup, ex.account, ex.contact)
    owned = T.ownership(incidents, work, AS_OF)
    return owned.select("case_id", "Status", "Task_Owner", "Task_Owner_Attribution_Date")


def days_held(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    cases = dedupe.dedupe_by_key(ex.case.select("Id", "CreatedDate", "ClosedDate"), ["Id"])
    days = days_between(parse_instant(F.col("CreatedDate")), parse_instant(F.col("ClosedDate")), AS_OF)
    return cases.select(F.col("Id").alias("case_id"), days.cast("bigint").alias("days"))


def parse_utc(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    cases = dedupe.dedupe_by_key(ex.case.select("Id", "Create_Date__c"), ["Id"])
    return cases.select(F.col("Id").alias("case_id"), "Create_Date__c", parse_instant(F.col("Create_Date__c")).alias("created_at"))


def cast_dates_by_name(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    typed = schema.cast_dates_by_name(ex.case)
    cast = [f.name for f in typed.schema.fields if f.dataType.typeName() == "timestamp"]
    return typed.select("Id", *cast)


def cast_numbers_by_name(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    typed = schema.cast_numbers_by_name(ex.equipment)
    return typed.select("Id", "Potencia_kW__c", "Number_of_Points__c", "Power_kW_matrix__c", "Warranty_years__c")


def flatten_location(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    return schema.flatten_struct(ex.tech_control, "Localizacao__c").select("Id", "latitude", "longitude")


def resolve_coordinates(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    return T.charging_posts_coordinates(ex.equipment).select("Id", "latitude", "longitude")


def nested_to_json(spark: SparkSession, export_dir: str) -> DataFrame:
    ex = exports(spark, export_dir)
    return schema.nested_to_json(ex.equipment, ["Location__c"]).select("Id", "Location__c")


def stringify_mixed(spark: SparkSession, export_dir: str) -> DataFrame:
    """Change rows with their free-typed value fields as text: the cost (a
    double), the text value field and the case-owner flag (a boolean), with
    textual missing markers as NULL."""
    ex = exports(spark, export_dir)
    out = schema.stringify_mixed(ex.case_delta, ["Custo__c", "Valor__c", "Is_Case_Owner__c"])
    return out.select("Id", "LastModifiedDate", "Custo__c", "Valor__c", "Is_Case_Owner__c")


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return, over the exports registered
# as views under their names.  Used by the test-suite as independent checks.
# ---------------------------------------------------------------------------

IN_SCOPE_PREDICATE = (
    "Tipo__c = 'Posto de carregamento' AND ProductFamily = 'Mobilidade Inteligente' "
    "AND Country__c IN ('pt_PT', 'es_ES')"
)


def parsed_instant_sql(column: str) -> str:
    """DuckDB: ISO text with offset, or date-only text, to a UTC timestamp."""
    return f"CAST(TRY_CAST({column} AS TIMESTAMPTZ) AS TIMESTAMP)"


def utc_day_sql(column: str) -> str:
    return f"CAST(TRY_CAST({column} AS TIMESTAMPTZ) AS DATE)"


def null_cells_sql(table: str) -> str:
    """DuckDB: the number of NULL (or NaN) cells of a row of an export."""
    terms = []
    for name, kind in export_fields(table):
        test = f"({name} IS NULL OR isnan({name}))" if kind == "DOUBLE" else f"{name} IS NULL"
        terms.append(f"CAST({test} AS BIGINT)")
    return " + ".join(terms)


STATIONS_IN_SCOPE_SQL = f"SELECT DISTINCT Id AS asset_id FROM crm_asset WHERE {IN_SCOPE_PREDICATE} AND Id IS NOT NULL"

RESTRICT_TO_STATIONS_SQL = f"""
SELECT Id, AssetId FROM crm_case
WHERE AssetId IN (SELECT Id FROM crm_asset WHERE {IN_SCOPE_PREDICATE})
"""

FILTER_CHANNEL_STATUS_SQL = "SELECT Id, Origin, Status FROM crm_case WHERE Origin IN ('Telefone', 'Email')"

INCIDENT_PERIOD_SQL = f"""
SELECT Id, Create_Date__c FROM crm_case
WHERE {utc_day_sql('Create_Date__c')} BETWEEN DATE '2018-10-19' AND DATE '2027-01-05'
"""

SCAN_OBJECT_WHERE_SQL = "SELECT Id, Country__c, Tipo__c FROM crm_asset WHERE Country__c = 'es_ES'"

AVAILABLE_FIELDS_SQL = "SELECT Id, Name, Tipo__c, Country__c, District__c FROM crm_asset"

RENAME_COLUMNS_SQL = """
SELECT Id AS obra_id, Name AS nome_obra, Stage__c AS fase_obra, Construction_Current_Status__c AS estado_obra,
       Project_Manager_Team__c AS gestor_obra_id, Product2__c AS produto_id, Country__c, LastModifiedDate
FROM crm_construction
"""

FILL_DEFAULTS_SQL = """
SELECT Id, coalesce(District__c, 'NA') AS District__c, coalesce(OM_PSE__c, 'NA') AS OM_PSE__c, '' AS Legacy_Region__c
FROM crm_asset
"""

DISTRICT_LOOKUP_SQL = """
SELECT a.Id, a.District__c, coalesce(l.Name, 'NA') AS District_Name
FROM crm_asset a LEFT JOIN crm_lookup l ON l.object_type = 'Distrito__c' AND l.Id = a.District__c
"""

PROVIDER_ROLES_SQL = """
SELECT a.Id, coalesce(i.Name, 'NA') AS Installator_PSE_Name, coalesce(o.Name, 'NA') AS OM_PSE_Name
FROM crm_asset a
LEFT JOIN crm_account i ON i.Id = a.Installator_PSE__c
LEFT JOIN crm_account o ON o.Id = a.OM_PSE__c
"""


def owner_label_sql(owner_column: str, alias_user: str, alias_group: str) -> str:
    return (
        f"CASE WHEN {alias_user}.Id IS NOT NULL THEN coalesce({alias_user}.Name, 'NA') "
        f"WHEN {alias_group}.Id IS NOT NULL THEN coalesce({alias_group}.Name, 'NA') ELSE 'NA' END"
    )


def owner_joins_sql(owner_column: str, alias_user: str, alias_group: str) -> str:
    return (
        f"LEFT JOIN crm_lookup {alias_user} ON {alias_user}.object_type = 'User' AND {alias_user}.Id = {owner_column} "
        f"LEFT JOIN crm_lookup {alias_group} ON {alias_group}.object_type = 'Group' AND {alias_group}.Id = {owner_column}"
    )


CASE_OWNER_NAMES_SQL = f"""
WITH c AS (SELECT DISTINCT Id, OwnerId FROM crm_case)
SELECT c.Id AS case_id, c.OwnerId, {owner_label_sql('c.OwnerId', 'u', 'g')} AS Case_Owner
FROM c {owner_joins_sql('c.OwnerId', 'u', 'g')}
"""

INCIDENT_RECORD_TYPE_SQL = """
SELECT DISTINCT c.Id AS case_id, c.RecordTypeId, 'Evento' AS tipo_solicitacao
FROM crm_case c JOIN crm_lookup r ON r.object_type = 'RecordType' AND r.Name = 'Evento' AND r.Id = c.RecordTypeId
"""

PARENT_CASE_ATTRIBUTES_SQL = """
WITH c AS (SELECT DISTINCT Id, ParentId, Status, AssetId, Symptom__c FROM crm_case)
SELECT c.Id AS case_id, c.ParentId, p.Status AS parent_Status, p.AssetId AS parent_AssetId,
       p.Symptom__c AS parent_Symptom__c
FROM c LEFT JOIN c p ON p.Id = c.ParentId
"""

ASSET_ACCOUNT_JOIN_SQL = """
SELECT a.Id, a.Name, a.AccountId, c.Id AS Id_account, c.Name AS Name_account, c.LastModifiedDate AS LastModifiedDate_account
FROM crm_asset a LEFT JOIN crm_account c ON c.Id = a.AccountId
"""

PLUG_ANCESTORS_SQL = """
SELECT p.Id AS componente_eq_id, p.Equipment__c AS eq_id, e.Controlo_Tecnico__c AS ct_id, t.Asset__c AS asset_id
FROM crm_plug p
LEFT JOIN crm_equipment e ON e.Id = p.Equipment__c
LEFT JOIN crm_tech_control t ON t.Id = e.Controlo_Tecnico__c
"""

FIRST_OPERATIONAL_CONTROL_SQL = """
SELECT Construction__c, Id, Changeover_Date_Asset_Management__c FROM (
  SELECT *, row_number() OVER (PARTITION BY Construction__c ORDER BY Id) AS rn FROM crm_operational_control
) WHERE rn = 1
"""

CONSTRUCTION_BRIDGE_SQL = f"""
WITH oc AS (
  SELECT Construction__c, Changeover_Date_Asset_Management__c AS d FROM (
    SELECT *, row_number() OVER (PARTITION BY Construction__c ORDER BY Id) AS rn
    FROM crm_operational_control WHERE Construction__c IS NOT NULL
  ) WHERE rn = 1
),
t AS (
  SELECT c.Id, c.Name, c.Stage__c, {parsed_instant_sql('oc.d')} AS dp
  FROM crm_construction c LEFT JOIN oc ON oc.Construction__c = c.Id
  WHERE c.Country__c = 'pt_PT'
)
SELECT b.Id AS line_id, b.Ativo__c AS asset_id, b.Construction__c AS obra_id, t.Name AS nome_obra,
       t.Stage__c AS fase_obra, t.dp AS data_passagem_GA
FROM crm_asset_line b LEFT JOIN t ON t.Id = b.Construction__c
WHERE b.Construction__c IS NOT NULL
"""

LATEST_WORK_ORDER_SQL = f"""
WITH p AS (
  SELECT DISTINCT c.Id FROM crm_case c
  JOIN crm_lookup r ON r.object_type = 'RecordType' AND r.Name = 'Evento' AND r.Id = c.RecordTypeId
),
w AS (
  SELECT DISTINCT Id, ParentId, {parsed_instant_sql('CreatedDate')} AS created
  FROM crm_case WHERE Type = 'PEDIDO_OPERACAO' AND ParentId IS NOT NULL
),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ParentId ORDER BY created DESC NULLS LAST, Id) AS rn FROM w
  ) WHERE rn = 1
)
SELECT p.Id AS case_id, l.Id AS latest_wo_id, l.created AS latest_wo_created FROM p LEFT JOIN l ON l.ParentId = p.Id
"""

LATEST_CHANGE_PER_CASE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Id ORDER BY {parsed_instant_sql('LastModifiedDate')} DESC NULLS LAST, LastModifiedDate DESC
  ) AS rn FROM crm_case_delta
) WHERE rn = 1
"""

DEDUPE_BY_KEY_SQL = f"SELECT Id, LastModifiedDate, Status FROM ({LATEST_CHANGE_PER_CASE_SQL})"

UNION_BATCHES_SQL = """
SELECT Id, Status, Subject, CAST(NULL AS VARCHAR) AS LastModifiedDate FROM crm_case
UNION ALL
SELECT Id, Status, CAST(NULL AS VARCHAR) AS Subject, LastModifiedDate FROM crm_case_delta
"""

PROVIDER_KEY_SET_SQL = """
SELECT DISTINCT provider_id FROM (
  SELECT Installator_PSE__c AS provider_id FROM crm_asset UNION ALL SELECT OM_PSE__c FROM crm_asset
) WHERE provider_id IS NOT NULL
"""

REPLACE_GROUPS_SQL = f"""
WITH d AS ({LATEST_CHANGE_PER_CASE_SQL})
SELECT Id, LastModifiedDate FROM crm_case WHERE Id NOT IN (SELECT Id FROM d)
UNION ALL
SELECT Id, LastModifiedDate FROM d
"""

CLEAN_PHONE_SQL = """
SELECT Id, Phone, CASE WHEN x IN ('nan', 'None') THEN NULL ELSE x END AS Phone_clean
FROM (SELECT Id, Phone, regexp_replace(Phone, '[ ()-]', '', 'g') AS x FROM crm_account)
"""

RESOLVE_PLUG_CODE_SQL = """
SELECT Id,
  CASE WHEN Plug_ID__c = Point_ID__c THEN Plug_ID__c
       WHEN Plug_ID__c = Name THEN Plug_ID__c
       WHEN Name = Point_ID__c THEN Point_ID__c
       ELSE coalesce(Point_ID__c, Plug_ID__c, Name) END AS tomada
FROM crm_plug
"""

RESOLVE_COORDINATES_SQL = """
SELECT Id, coalesce(Location__Latitude__s, Location__c.latitude) AS latitude,
       coalesce(Location__Longitude__s, Location__c.longitude) AS longitude
FROM crm_equipment
"""

FLATTEN_LOCATION_SQL = "SELECT Id, Localizacao__c.latitude AS latitude, Localizacao__c.longitude AS longitude FROM crm_tech_control"

ROW_NULL_COUNT_SQL = f"SELECT Id, {null_cells_sql('crm_tech_control')} AS null_cells FROM crm_tech_control"

CONTROL_SURVIVOR_SQL = f"""
WITH c AS (
  SELECT *, {null_cells_sql('crm_tech_control')}
         + CAST(Source__c IS NULL AS BIGINT) + CAST(Number_of_Charging_Stations__c IS NULL AS BIGINT) AS null_score
  FROM crm_tech_control WHERE Asset__c IS NOT NULL
)
SELECT Asset__c, Id AS ct_id, null_score FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Asset__c
    ORDER BY (Source__c IS NOT DISTINCT FROM 'GA') DESC, null_score, Number_of_Charging_Stations__c DESC NULLS LAST, Id
  ) AS rn FROM c
) WHERE rn = 1
"""

MOST_COMPLETE_ROW_SQL = f"""
WITH c AS (SELECT *, {null_cells_sql('crm_tech_control')} AS null_cells FROM crm_tech_control WHERE Asset__c IS NOT NULL)
SELECT Asset__c, Id, null_cells FROM (
  SELECT *, row_number() OVER (PARTITION BY Asset__c ORDER BY null_cells, Id) AS rn FROM c
) WHERE rn = 1
"""

DAYS_HELD_SQL = f"""
SELECT Id AS case_id,
  coalesce(date_diff('day', {utc_day_sql('CreatedDate')},
                     coalesce({utc_day_sql('ClosedDate')}, DATE '2027-01-05')), 0) AS days
FROM (SELECT DISTINCT Id, CreatedDate, ClosedDate FROM crm_case)
"""

PARSE_UTC_SQL = f"""
SELECT DISTINCT Id AS case_id, Create_Date__c, {parsed_instant_sql('Create_Date__c')} AS created_at FROM crm_case
"""

CAST_NUMBERS_BY_NAME_SQL = """
SELECT Id, TRY_CAST(Potencia_kW__c AS DOUBLE) AS Potencia_kW__c, Number_of_Points__c, Power_kW_matrix__c, Warranty_years__c
FROM crm_equipment
"""

STRING_DATE_COLUMNS_OF_CASES = (
    "Create_Date__c", "CreatedDate", "Closed_Date__c", "ClosedDate", "LastModifiedDate", "Data_de_Intervencao__c",
    "Opened_Date__c", "Data_de_Inicio_da_Analise__c", "Data_de_Inicio_da_Resolucao__c",
    "Data_de_Inicio_de_Espera_por_Feedback__c", "Resolution_Date__c", "Data_de_Agendamento__c",
    "Data_Modificacao_Estado__c",
)

CAST_DATES_BY_NAME_SQL = (
    "SELECT Id, "
    + ", ".join(f"{parsed_instant_sql(c)} AS {c}" for c in STRING_DATE_COLUMNS_OF_CASES)
    + " FROM crm_case"
)

CLASSIFY_SYMPTOM_SQL = """
SELECT Id, Name,
  CASE WHEN contains(t, 'cabo preso') THEN 'cabo preso'
       WHEN contains(t, 'danificad') THEN 'equipamento danificado'
       WHEN contains(t, 'desligado') OR contains(t, 'fora de serviço') OR regexp_matches(t, 'out\\D?of\\D?order')
         THEN 'fora de serviço'
       WHEN contains(t, 'não inicia') OR contains(t, 'carregamento') THEN 'problema no carregamento'
       WHEN contains(t, 'não rearma') THEN 'disjuntor não rearma'
       WHEN contains(t, 'offline') OR contains(t, 'sem comunica') THEN 'offline'
       ELSE 'outro' END AS macro_symptom
FROM (SELECT Id, Name, lower(coalesce(Name, '')) AS t FROM crm_lookup WHERE object_type = 'Symptom_Catalog__c')
"""
