"""The nine station tables, each a lazy plan over the landed exports.

Every builder takes DataFrames, not paths, so the same rules run over a full
export (first load) and over a change extract (incremental load).  The
in-scope station key set is passed in and applied as a left semi join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlake.functions.rows import by_status, first_agreeing_code, party_while_open, row_null_count
from assetlake.functions.text import classify_text, clean_phone, first_match, normalize_place, normalize_place_value
from assetlake.functions.time import days_held, parse_utc
from assetlake.operators.dedupe import dedupe_by_key, dedupe_repeated, distinct_keys, pick_survivor, reconcile_by_code
from assetlake.operators.filters import filter_period, filter_scope
from assetlake.operators.joins import (
    attach_ancestors,
    filter_by_label,
    join_bridge,
    join_latest_child,
    join_skipping_null_keys,
    join_suffixed,
    lookup_first_of,
    lookup_name,
    lookup_roles,
    map_values,
    restrict_to_keys,
    unique_dimension,
)
from assetlake.operators.schema import copy_columns, flatten_struct
from assetlake.plans import rules

#: Columns the ownership step adds to incidents (sanitised names).
OWNERSHIP_COLUMNS = ("PSE_O_M", "WO_CreatedDate", "Task_Owner", "Task_Owner_Attribution_Date", "Days_Task_Owner")


def dimension(lookup: DataFrame, object_type: str) -> DataFrame:
    """(Id, Name) rows of one object type of the shared name export."""
    return lookup.where(F.col("object_type") == object_type).select("Id", "Name")


def in_scope(assets: DataFrame) -> DataFrame:
    """Asset rows of the stations in scope (exact comparisons; NULL never passes)."""
    return filter_scope(assets, rules.STATION_SCOPE).where(F.col("Id").isNotNull())


def stations_in_scope(assets: DataFrame) -> DataFrame:
    """Distinct ids of the stations in scope, as ``asset_id``: the key set that
    scopes every other table."""
    return distinct_keys(in_scope(assets), "Id", "asset_id")


def scope_keys(assets: DataFrame) -> DataFrame:
    """The scope as a semi-join key set (no distinct needed: a semi join never
    multiplies rows)."""
    return in_scope(assets).select(F.col("Id").alias("asset_id"))


def districts(lookup: DataFrame) -> DataFrame:
    """District dimension with label, normalised name and service region.

    Normalisation runs on the (small) dimension, once per district, not once
    per asset.
    """
    d = dimension(lookup, "Distrito__c").select(
        "Id", F.coalesce(F.col("Name"), F.lit(rules.MISSING_LABEL)).alias("District_Name")
    )
    d = d.withColumn("District_Normalizado", normalize_place(F.col("District_Name")))
    return map_values(d, "District_Normalizado", rules.region_map(), "Lote", "bigint")


def with_districts(a: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add district name, normalised name and service region to assets."""
    d = districts(lookup).withColumnRenamed("Id", "__district")
    a = a.join(d, F.col("District__c") == F.col("__district"), "left").drop("__district")
    return a.withColumns(
        {
            "District_Name": F.coalesce(F.col("District_Name"), F.lit(rules.MISSING_LABEL)),
            "District_Normalizado": F.coalesce(
                F.col("District_Normalizado"), F.lit(normalize_place_value(rules.MISSING_LABEL))
            ),
        }
    )


def assets(assets_df: DataFrame, lookup: DataFrame, accounts: DataFrame) -> DataFrame:
    """Stations in scope with district, region, installer, maintenance provider
    and manager names; every asset column is kept."""
    a = with_districts(copy_columns(in_scope(assets_df), {"Id": "asset_id"}), lookup)
    a = lookup_roles(
        a,
        accounts,
        {"Installator_PSE__c": "Installator_PSE_Name", "OM_PSE__c": "OM_PSE_Name"},
        rules.MISSING_LABEL,
    )
    return lookup_name(a, "Asset_Manager__c", dimension(lookup, "User"), "Asset_Manager_Name", rules.MISSING_LABEL)


def owner_name(df: DataFrame, lookup: DataFrame, out: str) -> DataFrame:
    """Owner label: the User row of OwnerId, else its Group row, else 'NA'."""
    return lookup_first_of(
        df, "OwnerId", [dimension(lookup, "User"), dimension(lookup, "Group")], out, rules.MISSING_LABEL
    )


def incidents(
    cases: DataFrame, scope: DataFrame | None, lookup: DataFrame, accounts: DataFrame, as_of: dt.date | None, repeated: DataFrame | None = None
) -> DataFrame:
    """'Evento' cases of in-scope stations created within the incident history,
    one row per case Id, with provider, symptom and owner names.  Of several
    versions of a case the newest selected one counts.

    ``scope=None`` keeps cases of every station; ``as_of=None`` applies no
    creation period.  ``repeated`` may list the Ids of several rows, so that
    only these rows are shuffled to find the newest.
    """
    c = cases if scope is None else restrict_to_keys(cases, "AssetId", scope)
    if as_of is not None:
        c = filter_period(c, "Create_Date__c", *rules.incident_period(as_of))
    c = filter_by_label(
        c, "RecordTypeId", dimension(lookup, "RecordType"), "tipo_solicitacao", rules.INCIDENT_RECORD_TYPE
    )
    c = copy_columns(newest_per_case(c, repeated), {"Id": "case_id", "AssetId": "asset_id"})
    c = lookup_name(c, "External_Service_Provider__c", accounts, "pse", rules.MISSING_LABEL)
    c = lookup_name(c, "Symptom__c", dimension(lookup, "Symptom_Catalog__c"), "sintoma", "")
    return owner_name(c, lookup, "Case_Owner")


def newest_per_case(cases: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per case Id, the version modified last."""
    order = [parse_utc(F.col("LastModifiedDate")).desc_nulls_last(), F.col("LastModifiedDate").desc()]
    return dedupe_by_key(cases, ["Id"], order) if repeated is None else dedupe_repeated(cases, "Id", repeated, order)


def technical_contacts(contacts: DataFrame) -> DataFrame:
    """Contact label per integration id, the smallest contact Id winning."""
    return unique_dimension(
        contacts.where(F.col("Integration_ID__c").isNotNull()),
        "Integration_ID__c",
        "Aux_Integration_Name__c",
        order="Id",
    )


def work_orders(
    cases: DataFrame, scope: DataFrame | None, lookup: DataFrame, accounts: DataFrame, contacts: DataFrame, repeated: DataFrame | None = None
) -> DataFrame:
    """Work-order cases of in-scope stations (every station with ``scope=None``),
    one row per case Id (its newest selected version), with provider, owner,
    technical contact and responsible party.  ``repeated`` is that of
    :func:`incidents`."""
    w = cases.where(F.col("Type") == rules.WORK_ORDER_TYPE)
    if scope is not None:
        w = restrict_to_keys(w, "AssetId", scope)
    w = copy_columns(newest_per_case(w, repeated), {"Id": "case_id", "AssetId": "asset_id"})
    w = w.withColumn("WO_CreatedDate", parse_utc(F.col("CreatedDate"))).drop("CreatedDate")
    w = lookup_name(w, "External_Service_Provider__c", accounts, "pse", rules.MISSING_LABEL)
    w = owner_name(w, lookup, "PO_Owner")
    w = lookup_name(
        w,
        "Technical_Contact_PSE__c",
        technical_contacts(contacts),
        "Technical_Contact_PSE_Name",
        rules.MISSING_LABEL,
        dim_key="Integration_ID__c",
        label="Aux_Integration_Name__c",
    )
    return w.withColumn(
        "PSE_O_M",
        party_while_open(
            F.col("Status"),
            F.col("Technical_Contact_PSE_Name"),
            F.col("PO_Owner"),
            rules.CLOSED_STATUSES,
            rules.MISSING_LABEL,
        ),
    )


def ownership(incident_rows: DataFrame, work_order_rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Add who holds each incident, since when and for how many days.

    The latest work order of an incident (greatest WO_CreatedDate, NULL last,
    ties to the smaller case_id) supplies the party for statuses the incident's
    own owner does not hold.
    """
    inc = incident_rows.drop(*OWNERSHIP_COLUMNS)
    wo = work_order_rows.select("ParentId", F.col("case_id").alias("__wo"), "WO_CreatedDate", "PSE_O_M")
    inc = join_latest_child(
        inc,
        "case_id",
        wo,
        "ParentId",
        [F.col("WO_CreatedDate").desc_nulls_last(), F.col("__wo").asc()],
        {"PSE_O_M": "PSE_O_M", "WO_CreatedDate": "WO_CreatedDate"},
    )
    status = F.col("Status")
    owner = by_status(status, rules.CASE_OWNER_STATUSES, F.col("Case_Owner"), F.col("PSE_O_M"))
    since = by_status(status, rules.CASE_OWNER_STATUSES, parse_utc(F.col("CreatedDate")), F.col("WO_CreatedDate"))
    inc = inc.withColumns({"Task_Owner": owner, "Task_Owner_Attribution_Date": since})
    days = days_held(F.col("Task_Owner_Attribution_Date"), parse_utc(F.col("ClosedDate")), as_of)
    return inc.withColumn("Days_Task_Owner", days.cast("double"))


def parent_symptoms(incident_rows: DataFrame, cases: DataFrame, lookup: DataFrame) -> DataFrame:
    """For each incident, its parent case's symptom and reason names (one hop,
    parent in scope or not) and the macro class of the parent's symptom."""
    parents = dedupe_by_key(cases.select("Id", "Symptom__c", "Incident_Reason__c"), ["Id"])
    p = incident_rows.select("case_id", F.col("ParentId").alias("parent_case_id"))
    p = join_skipping_null_keys(p, parents.withColumnRenamed("Id", "__parent"), "parent_case_id", "__parent").drop(
        "__parent"
    )
    p = lookup_name(p, "Symptom__c", dimension(lookup, "Symptom_Catalog__c"), "symptom_name", "")
    p = lookup_name(p, "Incident_Reason__c", dimension(lookup, "Incident_Catalog__c"), "incident_reason_name")
    return p.withColumn(
        "macro_symptom", classify_text(F.col("symptom_name"), rules.SYMPTOM_RULES, rules.SYMPTOM_DEFAULT)
    )


def companies(assets_df: DataFrame, accounts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each in-scope station's customer account (also when it has none), with
    activity code and cleaned phone; the account's Id becomes Id_account."""
    a = in_scope(assets_df).select("Id", "AccountId")
    a = copy_columns(a, {"Id": "asset_id", "AccountId": "empresa_id"})
    c = join_suffixed(a, accounts, "AccountId", "Id", "left", ("", "_account"))
    c = c.withColumns({"nome_empresa": F.col("Name"), "cae_id": F.col("CAE__c"), "Phone": clean_phone(F.col("Phone"))})
    return lookup_name(c, "cae_id", dimension(lookup, "CAE__c"), "cae", "")


def technical_controls(controls: DataFrame, scope: DataFrame) -> DataFrame:
    """One surviving technical control per in-scope station, location flattened.

    Order: source exactly 'GA' first (NULL ranks with other sources), then fewer
    NULL cells (a NULL source or station count counting twice, the location
    struct once), then more charging stations (NULL last), then smaller Id.
    """
    score = (
        row_null_count(controls)
        + F.col("Source__c").isNull().cast("long")
        + F.col("Number_of_Charging_Stations__c").isNull().cast("long")
    )
    c = restrict_to_keys(controls, "Asset__c", scope).withColumn("__score", score)
    order = [
        F.col("Source__c").eqNullSafe(rules.PREFERRED_CONTROL_SOURCE).desc(),
        F.col("__score").asc(),
        F.col("Number_of_Charging_Stations__c").desc_nulls_last(),
        F.col("Id").asc(),
    ]
    s = pick_survivor(c, "Asset__c", order).drop("__score")
    s = copy_columns(
        s,
        {
            "Id": "ct_id",
            "Asset__c": "asset_id",
            "Source__c": "origem",
            "Number_of_Charging_Stations__c": "numero_postos_carregamento",
        },
    )
    return flatten_struct(s, "Localizacao__c")


def station_code(name) -> F.Column:
    """The station code planted in an asset name: Portuguese form, else Spanish."""
    return first_match(name, rules.STATION_CODE_PATTERNS)


def charging_posts_coordinates(equipment: DataFrame) -> DataFrame:
    """Equipment with ``latitude``/``longitude``: the scalar field if not NULL,
    else the location struct's field, decided per axis."""
    return equipment.withColumns(
        {
            "latitude": F.coalesce(F.col("Location__Latitude__s"), F.col("Location__c.latitude")),
            "longitude": F.coalesce(F.col("Location__Longitude__s"), F.col("Location__c.longitude")),
        }
    )


def charging_posts(equipment: DataFrame, control_rows: DataFrame) -> DataFrame:
    """Charging posts of the given controls, with their control and station keys
    and coordinates."""
    e = charging_posts_coordinates(equipment.where(F.col("Equipment_Type__c") == rules.CHARGING_POST))
    e = e.withColumn("eq_id", F.col("Id"))
    return attach_ancestors(e, control_rows.select(F.col("ct_id").alias("__ct"), "ct_id", "asset_id"), "Controlo_Tecnico__c", "__ct", ["ct_id", "asset_id"], how="inner")


def equipment(equipment_df: DataFrame, control_rows: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Charging posts of the surviving controls, reconciled per station against
    the station code in the asset's name."""
    e = charging_posts(equipment_df, control_rows)
    codes = assets_df.select(F.col("Id").alias("__aid"), station_code(F.col("Name")).alias("__code"))
    e = e.join(codes, F.col("asset_id") == F.col("__aid"), "left")
    return reconcile_by_code(e, "asset_id", "ID_Mobi_E__c", F.col("__code"), "Id").drop("__aid", "__code")


def plugs(plug_df: DataFrame, equipment_rows: DataFrame) -> DataFrame:
    """Plugs of the kept charging posts with a resolved code and their equipment,
    control and station keys; plugs of dropped equipment are absent."""
    keys = equipment_rows.select(F.col("eq_id").alias("__eq"), "eq_id", "ct_id", "asset_id")
    p = attach_ancestors(plug_df, keys, "Equipment__c", "__eq", ["eq_id", "ct_id", "asset_id"], how="inner")
    return p.withColumns(
        {
            "componente_eq_id": F.col("Id"),
            "tomada": first_agreeing_code(F.col("Plug_ID__c"), F.col("Point_ID__c"), F.col("Name")),
        }
    )


def construction_attributes(constructions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attributes of the constructions whose country carries them onto stations."""
    t = constructions.where(F.col("Country__c") == rules.CONSTRUCTION_COUNTRY).select(
        "Id",
        F.col("Name").alias("nome_obra"),
        F.col("Stage__c").alias("fase_obra"),
        F.col("Construction_Current_Status__c").alias("estado_obra"),
        F.col("Project_Manager_Team__c").alias("gestor_obra_id"),
        "Product2__c",
    )
    return lookup_name(t, "Product2__c", dimension(lookup, "Product2"), "produto").drop("Product2__c")


def handover_dates(operational_controls: DataFrame) -> DataFrame:
    return operational_controls.select(
        "Construction__c",
        F.col("Id").alias("__oc"),
        parse_utc(F.col("Changeover_Date_Asset_Management__c")).alias("data_passagem_GA"),
        parse_utc(F.col("Installation_Power_Date__c")).alias("data_ligacao_instalacao"),
    )


def constructions(
    bridge: DataFrame,
    scope: DataFrame,
    constructions_df: DataFrame,
    operational_controls: DataFrame,
    lookup: DataFrame,
) -> DataFrame:
    """Construction jobs of each in-scope station, one row per bridge row, with
    stage, status, handover dates (first operational control by Id) and product."""
    b = restrict_to_keys(bridge.where(F.col("Construction__c").isNotNull()), "Ativo__c", scope)
    b = b.select(F.col("Ativo__c").alias("asset_id"), F.col("Construction__c").alias("obra_id"))
    rows = join_bridge(
        b,
        "obra_id",
        construction_attributes(constructions_df, lookup),
        handover_dates(operational_controls),
        "Construction__c",
        [F.col("__oc").asc()],
    )
    return rows.drop("__oc")
