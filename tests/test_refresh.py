"""Several refresh runs in a row over changes that the tests make up."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from assetlake.jobs import incident_reports, runs
from assetlake.jobs.common import AS_OF
from assetlake.plans import refresh
from assetlake.sources.exports import Exports
from assetlake.sources.tables import Lake


@pytest.fixture(scope="module")
def export_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def lake(spark, export_dir):
    tag = uuid.uuid4().hex[:8]
    lake = Lake(spark, root=f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/runs_{tag}", prefix=f"r{tag}_")
    refresh.full_refresh(spark, export_dir, lake, AS_OF)
    return lake


def test_increments_in_a_row(spark, export_dir, lake):
    ex = Exports(spark, export_dir)
    incidents = lake.read("gold", "eventos")
    held = incidents.where("Status = 'EM_RESOLUCAO' and ParentId is not null").orderBy("case_id").first()
    later = lambda n: F.lit(f"2027-0{n}-01T00:00:00.000+0000")

    # 1: only a new work order for an incident, and stations get other names
    order = ex.case.where("Type = 'PEDIDO_OPERACAO'").limit(1).withColumns(
        {
            "Id": F.lit("500NEWORDER"), "ParentId": F.lit(held["case_id"]), "AssetId": F.lit(held["asset_id"]), "Status": F.lit("FECHADO"),
            "RecordTypeId": F.lit(None).cast("string"), "CreatedDate": later(1), "LastModifiedDate": later(1),
        }
    )
    renamed = ex.replacing(asset=ex.asset.withColumn("Name", F.concat("Name", F.lit(" renamed"))))
    refresh.incremental_refresh(spark, export_dir, lake, AS_OF, exports=renamed, changes=order)
    after = lake.read("gold", "eventos").where(F.col("case_id") == held["case_id"]).first()
    assert after["WO_CreatedDate"] == dt.datetime(2027, 1, 1) and after["Task_Owner_Attribution_Date"] == dt.datetime(2027, 1, 1)
    assert lake.read("gold", "ativos").where("Name not like '% renamed'").count() == 0

    # 2: the incident's parent gets another symptom
    symptom = ex.lookup.where("object_type = 'Symptom_Catalog__c' and Name is not null").orderBy(F.desc("Name")).first()
    parent = ex.case.limit(1).withColumns(
        {"Id": F.lit(held["ParentId"]), "Symptom__c": F.lit(symptom["Id"]), "AssetId": F.lit(None).cast("string"), "LastModifiedDate": later(2)}
    )
    refresh.incremental_refresh(spark, export_dir, lake, AS_OF, exports=renamed, changes=parent)
    # 3: nothing changes; the symptom must not go back
    refresh.incremental_refresh(spark, export_dir, lake, AS_OF, exports=renamed, changes=parent.limit(0))
    kept = lake.read("gold", "sintomas_eventos_pai").where(F.col("case_id") == held["case_id"]).first()
    assert kept["symptom_name"] == symptom["Name"]


def test_reload_keeps_incidents_that_left_the_period(spark, export_dir, lake):
    before = {r["case_id"] for r in lake.read("gold", "eventos").select("case_id").collect()}
    refresh.full_refresh(spark, export_dir, lake, dt.date(2034, 1, 1))
    assert {r["case_id"] for r in lake.read("gold", "eventos").select("case_id").collect()} == before


def test_restart_equals_an_uninterrupted_run(spark, export_dir):
    restarted = runs.restart_after_stop(spark, export_dir)
    assert sorted(map(str, restarted.collect())) == sorted(map(str, runs.incremental_refresh_run(spark, export_dir).collect()))


def test_status_periods_follow_each_other(spark, export_dir):
    periods = incident_reports.case_status_history(spark, export_dir).orderBy("case_id", "valid_from").collect()
    for one, two in zip(periods, periods[1:]):
        if one["case_id"] == two["case_id"]:
            assert one["valid_to"] == two["valid_from"] and one["Status"] != two["Status"]
        else:
            assert one["valid_to"] is None


def test_backlog_adds_up(spark, export_dir):
    incidents = incident_reports.gold(spark, export_dir, "eventos").where("CreatedDate is not null").collect()
    days = {}
    for row in incident_reports.daily_incident_backlog(spark, export_dir).collect():
        total = days.setdefault(row["day"], [0, 0, 0])
        for k, name in enumerate(("opened", "closed", "open_at_end")):
            total[k] += row[name]
    assert min(days) == dt.date(2018, 10, 19) and max(days) == AS_OF and len(days) == 3_001
    for day in (dt.date(2019, 6, 1), dt.date(2023, 3, 7), AS_OF):
        dates = [(r["CreatedDate"].date(), r["ClosedDate"] and r["ClosedDate"].date()) for r in incidents]
        assert days[day] == [
            sum(c == day for c, _ in dates), sum(e == day for _, e in dates), sum(c <= day and (e is None or e > day) for c, e in dates)
        ]


def test_outage_counts_overlaps_once(spark, export_dir):
    end_of_data = dt.datetime(2027, 1, 5)
    spans = {}
    for r in incident_reports.gold(spark, export_dir, "eventos").where("CreatedDate is not null").collect():
        spans.setdefault(r["asset_id"], []).append((r["CreatedDate"], min(r["ClosedDate"] or end_of_data, end_of_data)))
    found = {r["asset_id"]: r["hours"] for r in incident_reports.station_outage_hours(spark, export_dir).groupBy("asset_id").agg(F.sum("outage_hours").alias("hours")).collect()}
    for station, own in spans.items():
        total, reached = 0.0, dt.datetime.min
        for start, end in sorted(own):
            total += max(0.0, (end - max(start, reached)).total_seconds())
            reached = max(reached, end)
        assert abs(found.get(station, 0.0) - total / 3600) < 1e-4


def test_typing_rejects_name_what_silver_drops(spark, export_dir):
    rejects = incident_reports.silver_typing_rejects(spark, export_dir).collect()
    assert {(r["column_name"], r["target_type"]) for r in rejects if r["table_name"] == "crm_asset"} <= {("Price", "double")}
    assert all(r["value"] is not None for r in rejects) and len(rejects) == len({(r["table_name"], r["record_id"], r["column_name"]) for r in rejects})
