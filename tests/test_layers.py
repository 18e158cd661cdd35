"""Snapshots, upserts, layers and marks on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from assetlake.plans import marks
from assetlake.plans.layers import bronze, gold, prepare_bronze, silver
from assetlake.sources.tables import Lake, read_if_written


@pytest.fixture
def lake(spark):
    tag = uuid.uuid4().hex[:8]
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return Lake(spark, root=f"{root}/test_{tag}", prefix=f"t{tag}_")


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_snapshot_replaces_rows_and_schema_and_skips_empty(spark, lake):
    lake.write_snapshot(spark.createDataFrame([("1", "a", 1)], "Id string, Name string, n int"), "bronze", "t")
    lake.write_snapshot(spark.createDataFrame([("2", "b")], "Id string, Name string"), "bronze", "t")
    assert lake.read("bronze", "t").columns == ["Id", "Name"]
    result = lake.write_snapshot(spark.createDataFrame([], "Id string, Name string"), "bronze", "t")
    assert result.skipped and rows(lake.read("bronze", "t"), "Id", "Name") == [("2", "b")]
    lake.write_snapshot(spark.createDataFrame([], "Id string, Name string"), "bronze", "t", allow_empty=True)
    assert lake.read("bronze", "t").count() == 0


def test_missing_table_reads_as_none(lake):
    assert lake.read("silver", "never_written") is None


def test_upsert_replaces_inserts_and_keeps(spark, lake):
    lake.write_snapshot(spark.createDataFrame([("1", "a"), ("2", "b"), (None, "n")], "k string, v string"), "bronze", "u")
    src = spark.createDataFrame([("2", "c", "extra"), ("3", "d", "extra"), (None, "m", "extra")], "k string, v string, x string")
    lake.upsert(src, "bronze", "u", ["k"])
    merged = lake.read("bronze", "u")
    assert merged.columns == ["k", "v"]
    expected = sorted([("1", "a"), ("2", "c"), ("3", "d"), (None, "n"), (None, "m")], key=str)
    assert sorted(merged.collect(), key=str) == expected
    lake.upsert(src.where("k IS NOT NULL"), "bronze", "u", ["k"])
    assert sorted(lake.read("bronze", "u").collect(), key=str) == expected


def test_upsert_creates_absent_table_and_skips_empty_source(spark, lake):
    lake.upsert(spark.createDataFrame([("1", "a")], "k string, v string"), "bronze", "new", ["k"])
    assert rows(lake.read("bronze", "new"), "k", "v") == [("1", "a")]
    result = lake.upsert(spark.createDataFrame([], "k string, v string"), "bronze", "new", ["k"])
    assert result.skipped


def test_stop_before_publication_keeps_old_version(spark, lake):
    lake.write_snapshot(spark.createDataFrame([("1", "a")], "k string, v string"), "bronze", "r")
    change = spark.createDataFrame([("1", "b"), ("2", "c")], "k string, v string")

    def stop(event, layer, name):
        if event == "written":
            raise RuntimeError("stop")

    lake.on_event = stop
    with pytest.raises(RuntimeError):
        lake.upsert(change, "bronze", "r", ["k"])
    restarted = Lake(spark, root=lake.root, prefix=lake.prefix)
    assert rows(restarted.read("bronze", "r"), "k", "v") == [("1", "a")]
    restarted.upsert(change, "bronze", "r", ["k"])
    assert rows(restarted.read("bronze", "r"), "k", "v") == [("1", "b"), ("2", "c")]


def test_stop_after_publication_is_seen_by_the_next_session(spark, lake):
    lake.write_snapshot(spark.createDataFrame([("1", "a")], "k string, v string"), "bronze", "p")

    def stop(event, layer, name):
        if event == "published":
            raise RuntimeError("stop")

    lake.on_event = stop
    with pytest.raises(RuntimeError):
        lake.upsert(spark.createDataFrame([("2", "c")], "k string, v string"), "bronze", "p", ["k"])
    restarted = Lake(spark, root=lake.root, prefix=lake.prefix)
    assert rows(restarted.read("bronze", "p"), "k", "v") == [("1", "a"), ("2", "c")]


def test_layers_round_trip(spark, lake):
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up station rows for the test.
    df = spark.createDataFrame(
        [("s1", "7.4", "2024-01-02", (1.0, 2.0)), ("s1", "7.4", "2024-01-02", (1.0, 2.0)), ("s2", "1,5", "junk", None)],
        "asset_id string, Price string, InstallDate string, loc struct<latitude:double,longitude:double>",
    ).withColumnRenamed("loc", "Loc (x)")
    bronze(lake, "ativos", df, "crm", ts)
    b = lake.read("bronze", "ativos")
    assert b.columns == ["asset_id", "Price", "InstallDate", "Loc__x", "_ingestion_timestamp", "_source_system"]
    assert dict(b.dtypes)["Loc__x"] == "string"
    silver(lake, "ativos", ["asset_id"])
    gold(lake, "ativos", columns=["asset_id", "Price", "nope"], renames={"Price": "price"})
    g = lake.read("gold", "ativos")
    assert g.columns == ["asset_id", "price"]
    assert sorted(g.collect()) == [("s1", 7.4), ("s2", None)]


def test_marks_advance_from_data(spark, lake):
    rows_in = spark.createDataFrame([("2026-11-30T23:59:59.999+0000",), ("2026-01-01",)], "LastModifiedDate string")
    marks.store_marks(lake, 1, {"eventos": rows_in}, {})
    assert marks.current_marks(lake)["eventos"].startswith("2026-11-30T23:59:59.999")
    older = spark.createDataFrame([("2025-01-01T00:00:00.000+0000",)], "LastModifiedDate string")
    marks.store_marks(lake, 2, {"eventos": older}, marks.current_marks(lake))
    assert marks.current_marks(lake)["eventos"].startswith("2026-11-30T23:59:59.999")
    assert marks.next_run(lake) == 3


def test_prepare_bronze_lineage_is_constant(spark):
    ts = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
    out = prepare_bronze(spark.range(5).withColumnRenamed("id", "Task Owner"), "crm", ts)
    assert out.columns == ["Task_Owner", "_ingestion_timestamp", "_source_system"]
    assert {tuple(r) for r in out.select("_ingestion_timestamp", "_source_system").collect()} == {
        (dt.datetime(2026, 5, 1, 12), "crm")
    }


def test_incremental_run_without_a_full_run_loads_everything(spark, data_dir, lake):
    import datetime as dt

    from assetlake.jobs.operators import parsed_instant_sql
    from assetlake.jobs.station_tables import incidents_sql
    from assetlake.plans import refresh
    from tests.compare import assert_same, duck

    export_dir = f"{data_dir}/sf0.001"
    refresh.incremental_refresh(spark, export_dir, lake, dt.date(2027, 1, 5))
    newest = """
      SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY TRY_CAST(LastModifiedDate AS TIMESTAMPTZ) DESC) AS rn
        FROM (SELECT * FROM crm_case UNION ALL BY NAME SELECT * FROM crm_case_delta)
      ) WHERE rn = 1
    """
    expected = f"SELECT case_id, {parsed_instant_sql('LastModifiedDate')} AS m, Status FROM ({incidents_sql(f'({newest})')})"
    got = lake.read("bronze", "eventos").select(
        "case_id", F.try_to_timestamp(F.col("LastModifiedDate")).alias("m"), "Status"
    )
    assert_same(got, duck(export_dir), expected)


def test_describe_layer(spark, lake):
    from assetlake.plans.quality import describe_layer

    lake.write_snapshot(spark.createDataFrame([("1", 2.0)], "Id string, n double"), "bronze", "one")
    lake.write_snapshot(spark.createDataFrame([(True,)], "flag boolean"), "bronze", "two")
    got = sorted(tuple(r) for r in describe_layer(lake, "bronze", ["one", "two", "missing"]).collect())
    assert got == [("one", "Id", "string"), ("one", "n", "double"), ("two", "flag", "boolean")]


def test_a_read_error_is_not_taken_for_an_empty_lake(spark, lake):
    lake.write_snapshot(spark.createDataFrame([("1",)], "Id string"), "bronze", "t")
    with pytest.raises(Exception, match="UNABLE|DATATYPE|CANNOT|FAILED|Parquet"):
        read_if_written(spark, "slot INT", f"{lake.control_location('publications')}/*/*").collect()
    assert read_if_written(spark, "slot STRING", f"{lake.root}/nothing") is None


def test_unreadable_tables_are_reported(spark, lake):
    from pathlib import Path

    from assetlake.plans.refresh import layer_counts

    for name in ("whole", "damaged"):
        lake.write_snapshot(spark.createDataFrame([("1",), ("2",)], "Id string"), "gold", name)
    # damage every file of the second table on purpose
    for file in Path(lake.location("gold", "damaged", "a").removeprefix("file:")).glob("*.parquet"):
        file.write_bytes(b"no table")
    got = {tuple(r) for r in layer_counts(lake, ["whole", "damaged", "missing"], ["gold"]).collect()}
    assert got == {("gold", "whole", 2, "ok"), ("gold", "damaged", None, "unreadable"), ("gold", "missing", None, "unreadable")}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("in_parts", [False, True])
def test_merges_leave_unchanged_rows_where_they_are(spark, lake, monkeypatch, in_parts):
    frame = type(spark.range(1))
    plans, written = [], frame.write.fget
    monkeypatch.setattr(frame, "write", property(lambda df: plans.append(_plan(df)) or written(df)))
    merge = lake.merge_parts if in_parts else lake.upsert
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merge(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "Id string, n int"), "bronze", "t", ["Id"])
        merge(spark.createDataFrame([("b", 2), ("c", 2), (None, 2)], "Id string, n int"), "bronze", "t", ["Id"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(map(str, map(tuple, lake.read("bronze", "t").collect()))) == ["('a', 1)", "('b', 2)", "('c', 2)", "(None, 1)", "(None, 2)"]
    assert any("BroadcastHashJoin" in p for p in plans) and not any("SortMergeJoin" in p for p in plans)


def test_silver_shuffles_whole_rows_only_when_a_key_repeats(spark, lake, monkeypatch):
    lake.write_snapshot(spark.createDataFrame([("a", "x"), ("b", "y"), (None, "z")], "Id string, t string"), "bronze", "single")
    lake.write_snapshot(spark.createDataFrame([("a", "x"), ("a", "x"), (None, "z"), (None, "z")], "Id string, t string"), "bronze", "repeated")
    plans, write = {}, lake.write_snapshot
    monkeypatch.setattr(lake, "write_snapshot", lambda df, layer, name, **rest: plans.update({name: _plan(df)}) or write(df, layer, name, **rest))
    for name in ("single", "repeated"):
        silver(lake, name, ["Id"])
    assert "Exchange" not in plans["single"] and "Exchange" in plans["repeated"]
    assert lake.read("silver", "single").count() == 3 and lake.read("silver", "repeated").count() == 2
