"""Jobs that return the nine station tables as published in gold.

Each builds (once per application) the full lake of the export folder:
bronze, silver and gold of all nine tables, then reads its table from gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetlake.jobs.common import full_lake
from assetlake.jobs.operators import (
    IN_SCOPE_PREDICATE,
    null_cells_sql,
    owner_joins_sql,
    owner_label_sql,
    parsed_instant_sql,
    utc_day_sql,
)
from assetlake.plans.rules import region_map


INCIDENT_COLUMNS = ["case_id", "asset_id", "tipo_solicitacao", "pse", "sintoma", "Case_Owner", "Status"]
HOLDER_COLUMNS = ["case_id", "Status", "Task_Owner", "Task_Owner_Attribution_Date", "Days_Task_Owner", "PSE_O_M", "WO_CreatedDate"]

#: What readers of each gold table rely on; the tables hold more columns.
COLUMNS = {
    "ativos": ["asset_id", "District_Name", "District_Normalizado", "Lote", "Installator_PSE_Name", "OM_PSE_Name", "Asset_Manager_Name"],
    "eventos": list(dict.fromkeys(INCIDENT_COLUMNS + HOLDER_COLUMNS)),
    "pedidos_operacao": ["case_id", "asset_id", "ParentId", "Status", "WO_CreatedDate", "pse", "PO_Owner", "Technical_Contact_PSE_Name", "PSE_O_M"],
    "sintomas_eventos_pai": [
        "case_id", "parent_case_id", "Symptom__c", "Incident_Reason__c",
        "symptom_name", "incident_reason_name", "macro_symptom",
    ],
    "empresa": ["asset_id", "empresa_id", "nome_empresa", "cae_id", "cae", "Phone"],
    "ct_me": ["ct_id", "asset_id", "origem", "numero_postos_carregamento", "latitude", "longitude"],
    "equipamentos_me": ["eq_id", "ct_id", "asset_id", "ID_Mobi_E__c", "latitude", "longitude"],
    "tomadas_me": ["componente_eq_id", "eq_id", "ct_id", "asset_id", "tomada"],
    "obra": [
        "asset_id", "obra_id", "nome_obra", "fase_obra", "estado_obra",
        "gestor_obra_id", "data_passagem_GA", "data_ligacao_instalacao", "produto",
    ],
}


def _gold(spark: SparkSession, export_dir: str, name: str, columns: list[str]) -> DataFrame:
    return full_lake(spark, export_dir).read("gold", name).select(*columns)


def station_assets(spark: SparkSession, export_dir: str) -> DataFrame:
    """In-scope stations with district, service region and provider/manager names."""
    return _gold(spark, export_dir, "ativos", COLUMNS["ativos"])


def station_incidents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Incidents of in-scope stations within the incident history."""
    return _gold(spark, export_dir, "eventos", INCIDENT_COLUMNS)


def work_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    """Work orders of in-scope stations with their responsible party."""
    return _gold(spark, export_dir, "pedidos_operacao", COLUMNS["pedidos_operacao"])


def incident_ownership(spark: SparkSession, export_dir: str) -> DataFrame:
    """Who holds each incident, since when and for how many days."""
    return _gold(spark, export_dir, "eventos", HOLDER_COLUMNS)


def parent_symptoms(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each incident's parent symptom, reason and macro symptom class."""
    return _gold(spark, export_dir, "sintomas_eventos_pai", COLUMNS["sintomas_eventos_pai"])


def station_companies(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each in-scope station's customer with activity code and cleaned phone."""
    return _gold(spark, export_dir, "empresa", COLUMNS["empresa"])


def technical_controls(spark: SparkSession, export_dir: str) -> DataFrame:
    """One surviving technical control per in-scope station."""
    return _gold(spark, export_dir, "ct_me", COLUMNS["ct_me"])


def charging_equipment(spark: SparkSession, export_dir: str) -> DataFrame:
    """Reconciled charging posts of the surviving controls."""
    return _gold(spark, export_dir, "equipamentos_me", COLUMNS["equipamentos_me"])


def equipment_plugs(spark: SparkSession, export_dir: str) -> DataFrame:
    """Plugs of the kept charging posts with resolved codes and ancestor keys."""
    return _gold(spark, export_dir, "tomadas_me", COLUMNS["tomadas_me"])


def station_constructions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Construction jobs per in-scope station with handover dates and product."""
    return _gold(spark, export_dir, "obra", COLUMNS["obra"])


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the tables above hold, over the exports registered
# as views under their names.  Used by the test-suite as independent checks.
# ---------------------------------------------------------------------------

REGIONS_VALUES = ", ".join(f"('{k}', {v})" for k, v in region_map().items())

STATION_ASSETS_SQL = f"""
WITH d AS (SELECT Id, coalesce(Name, 'NA') AS District_Name FROM crm_lookup WHERE object_type = 'Distrito__c'),
dn AS (
  SELECT Id, District_Name,
         trim(regexp_replace(lower(strip_accents(replace(regexp_replace(District_Name, '^.*/', ''), chr(160), ' '))),
                             '\\s+', ' ', 'g')) AS District_Normalizado
  FROM d
),
regions(k, lote) AS (VALUES {REGIONS_VALUES}),
a AS (SELECT * FROM crm_asset WHERE {IN_SCOPE_PREDICATE} AND Id IS NOT NULL)
SELECT a.Id AS asset_id, coalesce(dn.District_Name, 'NA') AS District_Name,
       coalesce(dn.District_Normalizado, 'na') AS District_Normalizado, CAST(r.lote AS BIGINT) AS Lote,
       coalesce(i.Name, 'NA') AS Installator_PSE_Name, coalesce(o.Name, 'NA') AS OM_PSE_Name,
       coalesce(u.Name, 'NA') AS Asset_Manager_Name
FROM a
LEFT JOIN dn ON dn.Id = a.District__c
LEFT JOIN regions r ON r.k = coalesce(dn.District_Normalizado, 'na')
LEFT JOIN crm_account i ON i.Id = a.Installator_PSE__c
LEFT JOIN crm_account o ON o.Id = a.OM_PSE__c
LEFT JOIN crm_lookup u ON u.object_type = 'User' AND u.Id = a.Asset_Manager__c
"""


def incidents_sql(cases: str) -> str:
    """Incidents of in-scope stations, selected from the relation ``cases``."""
    return f"""
    SELECT c.*, c.Id AS case_id, c.AssetId AS asset_id, 'Evento' AS tipo_solicitacao,
           coalesce(p.Name, 'NA') AS pse, coalesce(s.Name, '') AS sintoma,
           {owner_label_sql('c.OwnerId', 'u', 'g')} AS Case_Owner
    FROM (
      SELECT DISTINCT * FROM {cases}
      WHERE AssetId IN (SELECT Id FROM crm_asset WHERE {IN_SCOPE_PREDICATE})
        AND RecordTypeId IN (SELECT Id FROM crm_lookup WHERE object_type = 'RecordType' AND Name = 'Evento')
        AND {utc_day_sql('Create_Date__c')} BETWEEN DATE '2018-10-19' AND DATE '2027-01-05'
    ) c
    LEFT JOIN crm_account p ON p.Id = c.External_Service_Provider__c
    LEFT JOIN crm_lookup s ON s.object_type = 'Symptom_Catalog__c' AND s.Id = c.Symptom__c
    {owner_joins_sql('c.OwnerId', 'u', 'g')}
    """


def work_orders_sql(cases: str) -> str:
    """Work orders of in-scope stations, selected from the relation ``cases``."""
    return f"""
    SELECT *, CASE WHEN NOT coalesce(Status IN ('FECHADO', 'RESOLVIDO', 'CANCELADO'), false)
                        AND Technical_Contact_PSE_Name <> 'NA'
                   THEN Technical_Contact_PSE_Name ELSE PO_Owner END AS PSE_O_M
    FROM (
      SELECT w.*, w.Id AS case_id, w.AssetId AS asset_id, {parsed_instant_sql('w.CreatedDate')} AS WO_CreatedDate,
             coalesce(p.Name, 'NA') AS pse, {owner_label_sql('w.OwnerId', 'u', 'g')} AS PO_Owner,
             coalesce(tc.v, 'NA') AS Technical_Contact_PSE_Name
      FROM (
        SELECT DISTINCT * FROM {cases}
        WHERE Type = 'PEDIDO_OPERACAO' AND AssetId IN (SELECT Id FROM crm_asset WHERE {IN_SCOPE_PREDICATE})
      ) w
      LEFT JOIN crm_account p ON p.Id = w.External_Service_Provider__c
      {owner_joins_sql('w.OwnerId', 'u', 'g')}
      LEFT JOIN (
        SELECT Integration_ID__c AS k, Aux_Integration_Name__c AS v FROM (
          SELECT *, row_number() OVER (PARTITION BY Integration_ID__c ORDER BY Id) AS rn
          FROM crm_contact WHERE Integration_ID__c IS NOT NULL
        ) WHERE rn = 1
      ) tc ON tc.k = w.Technical_Contact_PSE__c
    )
    """


def ownership_sql(incidents: str, work_orders: str) -> str:
    """Ownership columns of each incident of ``incidents`` given ``work_orders``."""
    open_statuses = "('POR_INICIAR', 'EM_ANALISE', 'AGUARDA_FEEDBACK', 'FECHADO', 'CANCELADO')"
    return f"""
    SELECT *, CAST(coalesce(date_diff('day', CAST(Task_Owner_Attribution_Date AS DATE),
                                      coalesce({utc_day_sql('ClosedDate')}, DATE '2027-01-05')), 0) AS DOUBLE)
              AS Days_Task_Owner
    FROM (
      SELECT i.*, l.PSE_O_M, l.WO_CreatedDate,
             CASE WHEN i.Status IN {open_statuses} THEN i.Case_Owner ELSE l.PSE_O_M END AS Task_Owner,
             CASE WHEN i.Status IN {open_statuses} THEN {parsed_instant_sql('i.CreatedDate')}
                  ELSE l.WO_CreatedDate END AS Task_Owner_Attribution_Date
      FROM ({incidents}) i
      LEFT JOIN (
        SELECT * FROM (
          SELECT ParentId, PSE_O_M, WO_CreatedDate,
                 row_number() OVER (PARTITION BY ParentId ORDER BY WO_CreatedDate DESC NULLS LAST, case_id) AS rn
          FROM ({work_orders}) WHERE ParentId IS NOT NULL
        ) WHERE rn = 1
      ) l ON l.ParentId = i.case_id
    )
    """


STATION_INCIDENTS_SQL = f"""
SELECT case_id, asset_id, tipo_solicitacao, pse, sintoma, Case_Owner, Status FROM ({incidents_sql('crm_case')})
"""

WORK_ORDERS_SQL = f"""
SELECT case_id, asset_id, ParentId, Status, WO_CreatedDate, pse, PO_Owner, Technical_Contact_PSE_Name, PSE_O_M
FROM ({work_orders_sql('crm_case')})
"""

INCIDENT_OWNERSHIP_SQL = f"""
SELECT case_id, Status, Task_Owner, Task_Owner_Attribution_Date, Days_Task_Owner, PSE_O_M, WO_CreatedDate
FROM ({ownership_sql(incidents_sql('crm_case'), work_orders_sql('crm_case'))})
"""

SYMPTOM_CLASS_SQL = """
CASE WHEN contains(lower(symptom_name), 'cabo preso') THEN 'cabo preso'
     WHEN contains(lower(symptom_name), 'danificad') THEN 'equipamento danificado'
     WHEN contains(lower(symptom_name), 'desligado') OR contains(lower(symptom_name), 'fora de serviço')
          OR regexp_matches(lower(symptom_name), 'out\\D?of\\D?order') THEN 'fora de serviço'
     WHEN contains(lower(symptom_name), 'não inicia') OR contains(lower(symptom_name), 'carregamento')
          THEN 'problema no carregamento'
     WHEN contains(lower(symptom_name), 'não rearma') THEN 'disjuntor não rearma'
     WHEN contains(lower(symptom_name), 'offline') OR contains(lower(symptom_name), 'sem comunica') THEN 'offline'
     ELSE 'outro' END
"""


def parent_symptoms_sql(incidents: str, cases: str) -> str:
    return f"""
    SELECT *, {SYMPTOM_CLASS_SQL} AS macro_symptom FROM (
      SELECT i.case_id, i.ParentId AS parent_case_id, pc.Symptom__c, pc.Incident_Reason__c,
             coalesce(s.Name, '') AS symptom_name, r.Name AS incident_reason_name
      FROM ({incidents}) i
      LEFT JOIN (SELECT DISTINCT Id, Symptom__c, Incident_Reason__c FROM {cases}) pc ON pc.Id = i.ParentId
      LEFT JOIN crm_lookup s ON s.object_type = 'Symptom_Catalog__c' AND s.Id = pc.Symptom__c
      LEFT JOIN crm_lookup r ON r.object_type = 'Incident_Catalog__c' AND r.Id = pc.Incident_Reason__c
    )
    """


PARENT_SYMPTOMS_SQL = parent_symptoms_sql(incidents_sql("crm_case"), "crm_case")

STATION_COMPANIES_SQL = f"""
SELECT a.Id AS asset_id, a.AccountId AS empresa_id, c.Name AS nome_empresa, c.CAE__c AS cae_id,
       coalesce(k.Name, '') AS cae,
       CASE WHEN regexp_replace(c.Phone, '[ ()-]', '', 'g') IN ('nan', 'None') THEN NULL
            ELSE regexp_replace(c.Phone, '[ ()-]', '', 'g') END AS Phone
FROM (SELECT * FROM crm_asset WHERE {IN_SCOPE_PREDICATE} AND Id IS NOT NULL) a
LEFT JOIN crm_account c ON c.Id = a.AccountId
LEFT JOIN crm_lookup k ON k.object_type = 'CAE__c' AND k.Id = c.CAE__c
"""

CONTROL_SURVIVORS_SQL = f"""
SELECT * EXCLUDE (rn, score) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Asset__c
    ORDER BY (Source__c IS NOT DISTINCT FROM 'GA') DESC, score, Number_of_Charging_Stations__c DESC NULLS LAST, Id
  ) AS rn
  FROM (
    SELECT *, {null_cells_sql('crm_tech_control')}
              + CAST(Source__c IS NULL AS BIGINT) + CAST(Number_of_Charging_Stations__c IS NULL AS BIGINT) AS score
    FROM crm_tech_control
    WHERE Asset__c IN (SELECT Id FROM crm_asset WHERE {IN_SCOPE_PREDICATE})
  )
) WHERE rn = 1
"""

TECHNICAL_CONTROLS_SQL = f"""
SELECT Id AS ct_id, Asset__c AS asset_id, Source__c AS origem, Number_of_Charging_Stations__c AS numero_postos_carregamento,
       Localizacao__c.latitude AS latitude, Localizacao__c.longitude AS longitude
FROM ({CONTROL_SURVIVORS_SQL})
"""

STATION_CODE_SQL = (
    "coalesce(nullif(regexp_extract({0}, '[\\p{{L}}\\p{{N}}_]{{4}}-[\\p{{L}}\\p{{N}}_]{{3}}-\\p{{Nd}}{{5}}'), ''), "
    "nullif(regexp_extract({0}, 'ES\\*VLT[\\p{{L}}\\p{{N}}_]\\p{{Nd}}{{5}}(\\*\\p{{Nd}})?'), ''))"
)

RECONCILED_EQUIPMENT_SQL = f"""
WITH e AS (
  SELECT e.Id AS eq_id, e.Id, ct.Id AS ct_id, ct.Asset__c AS asset_id, e.ID_Mobi_E__c,
         coalesce(e.Location__Latitude__s, e.Location__c.latitude) AS latitude,
         coalesce(e.Location__Longitude__s, e.Location__c.longitude) AS longitude
  FROM crm_equipment e JOIN ({CONTROL_SURVIVORS_SQL}) ct ON ct.Id = e.Controlo_Tecnico__c
  WHERE e.Equipment_Type__c = 'Charging_Post'
),
g AS (
  SELECT *, count(*) OVER (PARTITION BY asset_id) AS n,
         min(ID_Mobi_E__c) OVER (PARTITION BY asset_id) AS lo, max(ID_Mobi_E__c) OVER (PARTITION BY asset_id) AS hi,
         row_number() OVER (PARTITION BY asset_id ORDER BY Id) AS rn
  FROM e
),
code AS (SELECT Id, {STATION_CODE_SQL.format('Name')} AS c FROM crm_asset)
SELECT g.eq_id, g.ct_id, g.asset_id, g.ID_Mobi_E__c, g.latitude, g.longitude
FROM g LEFT JOIN code ON code.Id = g.asset_id
WHERE g.n = 1
   OR (g.lo IS NOT NULL AND g.lo = g.hi AND g.rn = 1)
   OR (NOT (g.lo IS NOT NULL AND g.lo = g.hi) AND g.ID_Mobi_E__c = code.c)
"""

CHARGING_EQUIPMENT_SQL = RECONCILED_EQUIPMENT_SQL

EQUIPMENT_PLUGS_SQL = f"""
SELECT p.Id AS componente_eq_id, e.eq_id, e.ct_id, e.asset_id,
  CASE WHEN p.Plug_ID__c = p.Point_ID__c THEN p.Plug_ID__c
       WHEN p.Plug_ID__c = p.Name THEN p.Plug_ID__c
       WHEN p.Name = p.Point_ID__c THEN p.Point_ID__c
       ELSE coalesce(p.Point_ID__c, p.Plug_ID__c, p.Name) END AS tomada
FROM crm_plug p JOIN ({RECONCILED_EQUIPMENT_SQL}) e ON e.eq_id = p.Equipment__c
"""

STATION_CONSTRUCTIONS_SQL = f"""
WITH b AS (
  SELECT DISTINCT Ativo__c AS asset_id, Construction__c AS obra_id FROM crm_asset_line
  WHERE Construction__c IS NOT NULL AND Ativo__c IN (SELECT Id FROM crm_asset WHERE {IN_SCOPE_PREDICATE})
),
oc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Construction__c ORDER BY Id) AS rn
    FROM crm_operational_control WHERE Construction__c IS NOT NULL
  ) WHERE rn = 1
),
t AS (
  SELECT c.Id, c.Name AS nome_obra, c.Stage__c AS fase_obra, c.Construction_Current_Status__c AS estado_obra,
         c.Project_Manager_Team__c AS gestor_obra_id,
         {parsed_instant_sql('oc.Changeover_Date_Asset_Management__c')} AS data_passagem_GA,
         {parsed_instant_sql('oc.Installation_Power_Date__c')} AS data_ligacao_instalacao, pr.Name AS produto
  FROM crm_construction c
  LEFT JOIN oc ON oc.Construction__c = c.Id
  LEFT JOIN crm_lookup pr ON pr.object_type = 'Product2' AND pr.Id = c.Product2__c
  WHERE c.Country__c = 'pt_PT'
)
SELECT b.asset_id, b.obra_id, t.nome_obra, t.fase_obra, t.estado_obra, t.gestor_obra_id, t.data_passagem_GA,
       t.data_ligacao_instalacao, t.produto
FROM b LEFT JOIN t ON t.Id = b.obra_id
"""
