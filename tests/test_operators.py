"""DataFrame operators on small hand-built rows, ties and NULLs included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assetlake.operators import dedupe, filters, joins, schema, sets
from assetlake.plans import refresh, rules
from assetlake.plans import tables as T


def test_sanitize_names():
    names = ["PSE_O&M", "Task Owner", "(x)", "a b", "a;b", "A_B", "x", "a_b_1"]
    assert schema.sanitize_names(names) == ["PSE_O_M", "Task_Owner", "x", "a_b", "a_b_1", "A_B_2", "x_1", "a_b_1_1"]


def test_select_available_reports_missing(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    missing = []
    out = schema.select_available(df, ["c", "a", "zz", "c"], missing)
    assert out.columns == ["c", "a"] and missing == ["zz"]


def test_rename_and_fill(spark):
    df = spark.createDataFrame([("1", None), ("2", "")], "Id string, d string")
    out = schema.fill_defaults(schema.rename_columns(df, [("Id", "k"), ("nope", "x"), ("k", "key")]), {"d": "NA", "e": ""})
    assert out.columns == ["key", "d", "e"]
    assert sorted(out.collect()) == [("1", "NA", ""), ("2", "", "")]


def test_conform_to_schema_strict(spark):
    target = spark.createDataFrame([], "id string, n int, extra_t double").schema
    src = spark.createDataFrame([("a", "5", "x")], "id string, n string, junk string")
    out = schema.conform_to_schema(src, target)
    assert out.columns == ["id", "n", "extra_t"] and out.collect() == [("a", 5, None)]
    bad = spark.createDataFrame([("a", "five")], "id string, n string")
    with pytest.raises(PySparkException):
        schema.conform_to_schema(bad, target).collect()


def test_cast_by_name(spark):
    df = spark.createDataFrame(
        [("1,5", "9", "2024-01-02", "x", "7.4", True)],
        "Price string, Contract_Serv_Value__c string, InstallDate string, updated_by string, Days_Task_Owner string, IsDeleted boolean",
    )
    out = schema.cast_numbers_by_name(schema.cast_dates_by_name(df))
    types = dict(out.dtypes)
    assert types["Price"] == "double" and types["Contract_Serv_Value__c"] == "string"
    assert types["InstallDate"] == "timestamp" and types["updated_by"] == "timestamp"
    assert types["IsDeleted"] == "boolean"
    row = out.collect()[0]
    assert row.Price is None and row.Days_Task_Owner == 7.4 and row.updated_by is None


def test_dedupe_by_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5), ("b", 5)], "k string, v int")
    latest = dedupe.dedupe_by_key(df, ["k", "missing"], [F.col("v").desc()])
    assert sorted(latest.collect(), key=str) == sorted([("a", 2), (None, 4), ("b", 5)], key=str)
    assert dedupe.dedupe_by_key(df, ["missing"]).count() == 5


def test_pick_survivor_rules(spark):
    controls = spark.createDataFrame(
        [
            ("c1", "A1", "GA", None, None),
            ("c2", "A1", "Obra", 4.0, "q"),
            ("c3", "A2", None, 2.0, "q"),
            ("c4", "A2", "Manual", 2.0, None),
            ("c5", "A3", "Obra", 2.0, "q"),
            ("c6", "A3", "Obra", 4.0, "q"),
            ("c7", None, "GA", 1.0, "q"),
        ],
        "Id string, Asset__c string, Source__c string, Number_of_Charging_Stations__c double, Quote__c string",
    )
    scope = spark.createDataFrame([("A1",), ("A2",), ("A3",)], "asset_id string")
    out = {r.asset_id: r.ct_id for r in T.technical_controls(controls.withColumn("Localizacao__c", F.lit(None).cast("struct<latitude:double,longitude:double>")), scope).collect()}
    assert out == {"A1": "c1", "A2": "c4", "A3": "c6"}


def test_reconcile_by_code(spark):
    rows = [
        ("e1", "S1", None), ("e2", "S1", "X"),
        ("e3", "S2", "X"), ("e4", "S2", "Y"), ("e5", "S2", "Y"),
        ("e6", "S3", "X"), ("e7", "S3", "Y"),
        ("e8", "S4", None), ("e9", "S4", None),
        ("e10", "S5", None),
    ]
    df = spark.createDataFrame(rows, "Id string, asset_id string, code string")
    expected = F.when(F.col("asset_id") == "S2", F.lit("Y"))
    kept = sorted(r.Id for r in dedupe.reconcile_by_code(df, "asset_id", "code", expected, "Id").collect())
    assert kept == ["e1", "e10", "e4", "e5"]


def test_owner_lookup_priority(spark):
    lookup = spark.createDataFrame(
        [("u1", "User", "Ann"), ("g1", "Group", "Queue"), ("u2", "User", None)], "Id string, object_type string, Name string"
    )
    cases = spark.createDataFrame([("1", "u1"), ("2", "g1"), ("3", "zz"), ("4", None), ("5", "u2")], "Id string, OwnerId string")
    got = {r.Id: r.owner for r in T.owner_name(cases, lookup, "owner").collect()}
    assert got == {"1": "Ann", "2": "Queue", "3": "NA", "4": "NA", "5": "NA"}


def test_lookup_never_changes_row_count(spark):
    df = spark.createDataFrame([(str(i % 7) if i % 3 else None,) for i in range(50)], "fk string")
    dim = spark.createDataFrame([(str(i), f"n{i}") for i in range(5)], "Id string, Name string")
    assert joins.lookup_name(df, "fk", dim, "name", "NA").count() == 50


def test_join_latest_child(spark):
    parents = spark.createDataFrame([("p1",), ("p2",), ("p3",)], "case_id string")
    children = spark.createDataFrame(
        [("w1", "p1", dt.datetime(2024, 3, 2)), ("w2", "p1", dt.datetime(2024, 3, 5)), ("w3", "p1", None),
         ("w4", "p2", None), ("w5", "p2", None), ("w6", None, dt.datetime(2030, 1, 1))],
        "Id string, ParentId string, ts timestamp",
    )
    out = joins.join_latest_child(parents, "case_id", children, "ParentId",
                                  [F.col("ts").desc_nulls_last(), F.col("Id").asc()], {"Id": "latest"})
    assert {r.case_id: r.latest for r in out.collect()} == {"p1": "w2", "p2": "w4", "p3": None}


def test_filters(spark):
    df = spark.createDataFrame(
        [("1", "2018-10-19", "Telefone"), ("2", "2027-01-05T23:59:59.000+0000", "telefone"), ("3", "2027-01-06", None), ("4", "junk", "Email")],
        "Id string, Create_Date__c string, Origin string",
    )
    start, end = rules.incident_period(dt.date(2027, 1, 5))
    assert sorted(r.Id for r in filters.filter_period(df, "Create_Date__c", start, end).collect()) == ["1", "2"]
    assert sorted(r.Id for r in filters.filter_optional_in(df, {"Origin": ["Telefone", "Email"], "Status": []}).collect()) == ["1", "4"]
    marked = filters.changed_since(df.withColumnRenamed("Create_Date__c", "LastModifiedDate"), "LastModifiedDate", "2018-10-19T00:00:00+00:00")
    assert sorted(r.Id for r in marked.collect()) == ["1", "2", "3"]


def test_sets(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x"), ("2", "y")], "Id string, s string")
    b = spark.createDataFrame([("3", "z")], "Id string, t string")
    u = sets.union_batches([a, b])
    assert u.columns == ["Id", "s", "t"] and u.count() == 4
    fixed = sets.replace_groups(a, "Id", spark.createDataFrame([("1", "new")], "Id string, s string"))
    assert sorted(fixed.collect()) == [("1", "new"), ("2", "y")]
    keys = sets.stack_keys(spark.createDataFrame([("a", "b"), ("b", None), (None, None)], "x string, y string"), ["x", "y"], "k")
    assert sorted(r.k for r in keys.collect()) == ["a", "b"]


def test_join_suffixed(spark):
    left = spark.createDataFrame([("a1", "n", "acc")], "Id string, Name string, AccountId string")
    right = spark.createDataFrame([("acc", "Acme")], "Id string, Name string")
    out = joins.join_suffixed(left, right, "AccountId", "Id", "left", ("", "_account"))
    assert out.columns == ["Id", "Name", "AccountId", "Id_account", "Name_account"]
    assert out.collect() == [("a1", "n", "acc", "acc", "Acme")]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from assetlake.sources.exports import Exports

    ex = Exports(spark, f"{data_dir}/sf0.001")
    scope = T.scope_keys(ex.asset)
    base = sorted(T.technical_controls(ex.tech_control, scope).select("ct_id").collect())
    shuffled = sorted(T.technical_controls(ex.tech_control.repartition(7), scope).select("ct_id").collect())
    assert base == shuffled


def test_open_by_holder_against_brute_force(spark):
    from assetlake.plans import quality

    # Made-up incidents for the test: holders, statuses and days held.
    rows = [("ann", "EM_ANALISE", 3.0), ("ann", None, 5.0), ("ann", "FECHADO", 99.0), ("bob", "AGUARDA_PECA", -2.0),
            (None, "EM_RESOLUCAO", 0.0), ("ann", "EM_RESOLUCAO", 4.0)]
    df = spark.createDataFrame(rows, "Task_Owner string, Status string, Days_Task_Owner double")
    got = {r.Task_Owner: (r.n_incidents, r.median_days, r.max_days) for r in quality.open_by_holder(df, rules.CLOSED_STATUSES).collect()}
    assert got == {"ann": (3, 4.0, 5.0), "bob": (1, -2.0, -2.0), None: (1, 0.0, 0.0)}


def test_null_keys_are_spread_over_partitions(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    rows = spark.range(4_000).select(F.col("id"), F.when(F.col("id") < 40, F.col("id").cast("string")).alias("fk"))
    names = spark.range(40).select(F.col("id").cast("string").alias("Id"), F.concat(F.lit("n"), "id").alias("Name"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = joins.lookup_name(rows, "fk", names, "name", "NA").withColumn("part", F.spark_partition_id())
        sizes = [r["count"] for r in found.groupBy("part").count().collect()]
        assert found.where("name <> 'NA'").count() == 40 and found.count() == 4_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) > 4 and max(sizes) < 1_000


def test_join_skipping_null_keys(spark):
    left = spark.createDataFrame([("a",), (None,), ("z",), (None,)], "k string")
    right = spark.createDataFrame([("a", 1)], "rk string, v int")
    outer = joins.join_skipping_null_keys(left, right, "k", "rk", "left")
    assert sorted(outer.select("k", "v").collect(), key=str) == sorted([("a", 1), ("z", None), (None, None), (None, None)], key=str)
    anti = joins.join_skipping_null_keys(left, right, "k", "rk", "left_anti")
    assert sorted((r.k for r in anti.collect()), key=str) == sorted(["z", None, None], key=str)


def test_stringify_mixed(spark):
    rows = [(1.5, "None", True), (float("nan"), " nan", False), (None, "NaN", None), (2.0, "", True), (0.0, "nan", True)]
    text = schema.stringify_mixed(spark.createDataFrame(rows, "n double, t string, b boolean"), ["n", "t", "b"])
    assert [tuple(r) for r in text.collect()] == [
        ("1.5", None, "true"), (None, " nan", "false"), (None, "NaN", None), ("2.0", "", "true"), ("0.0", None, "true")
    ]


def test_nested_values_as_json(spark):
    rows = [((1.5, None), ["a", None], "x"), (None, None, None)]
    found = schema.nested_to_json(spark.createDataFrame(rows, "loc struct<lat:double,lon:double>, tags array<string>, t string"))
    assert [tuple(r) for r in found.collect()] == [('{"lat":1.5,"lon":null}', '["a",null]', "x"), (None, None, None)]


def test_key_multiplicity(spark):
    rows = [("s1", "A"), ("s1", "B"), ("s1", "B"), ("s2", None), ("s3", "C"), ("s3", None)]
    found = dedupe.key_multiplicity(spark.createDataFrame(rows, "station string, code string"), "station", "code")
    assert sorted(tuple(r) for r in found.collect()) == [("s1", 3, 2, True), ("s2", 1, 0, False), ("s3", 2, 1, True)]


def test_lineage_columns_come_and_go(spark):
    lined = schema.add_lineage(spark.createDataFrame([("1",)], "Id string"), "crm", dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc))
    assert lined.columns == ["Id", "_ingestion_timestamp", "_source_system"]
    assert schema.drop_lineage(lined).columns == ["Id"]
    assert schema.drop_lineage(lined, keep_ingestion_timestamp=True).columns == ["Id", "_ingestion_timestamp"]


def test_only_rows_of_repeated_keys_are_compared(spark):
    rows = [("a", 1), ("b", 1), ("b", 2), (None, 1), (None, 3), ("c", 5)]
    df = spark.createDataFrame(rows, "Id string, n int")
    repeated = refresh.repeated_ids(df)
    assert {r["Id"] for r in repeated.collect()} == {"b", None}
    found = dedupe.dedupe_repeated(df, "Id", repeated, [F.desc("n")])
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("a", 1), ("b", 2), (None, 3), ("c", 5)], key=str)


def test_merging_cases_leaves_unchanged_ones_where_they_are_read(spark):
    cases = spark.createDataFrame([("a", "old"), ("b", "old"), ("b", "old"), ("c", "old")], "Id string, s string")
    changes = spark.createDataFrame([("a", "new"), ("d", "new")], "Id string, s string")
    merged = refresh.merged_cases(cases, changes)
    assert sorted(map(tuple, merged.collect())) == [("a", "new"), ("b", "old"), ("c", "old"), ("d", "new")]
    assert "SortMergeJoin" not in merged._jdf.queryExecution().executedPlan().toString()
