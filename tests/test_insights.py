"""Joins over time, hierarchies, distances and table changes against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from assetlake.functions.time import parse_utc
from assetlake.jobs import insights
from assetlake.jobs.common import full_lake
from assetlake.operators.hierarchy import trace_roots
from assetlake.operators.intervals import shortly_before, value_at, value_periods
from assetlake.operators import nearby
from assetlake.operators.nearby import nearest_place
from assetlake.plans import rules
from assetlake.plans.changes import apply_changes, table_changes
from assetlake.plans.tables import incidents, scope_keys

START = dt.datetime(2024, 1, 1)


def hour(n: int | None) -> dt.datetime | None:
    return None if n is None else START + dt.timedelta(hours=n)


def plain_before(rows: list[tuple], hours: int) -> dict:
    found = {}
    for number, key, start, _ in rows:
        if key is None or start is None:
            continue
        earlier = [(e, i) for i, k, _, e in rows if i != number and k == key and e is not None and dt.timedelta(0) <= start - e <= dt.timedelta(hours=hours)]
        if earlier:
            end = max(e for e, _ in earlier)
            found[number] = (len(earlier), min(i for e, i in earlier if e == end), end)
    return found


def test_shortly_before_equals_comparing_all_rows(spark):
    pick = random.Random(1)
    rows = []
    for k in range(300):  # some rows end before they start, many at equal times
        start = pick.choice([None, *[pick.randrange(200)] * 9])
        end = pick.choice([None, start, (start or 0) + pick.randrange(-9, 30), pick.randrange(200)])
        rows.append((f"r{k:03}", pick.choice(["a", "a", "b", None]), hour(start), hour(end)))
    df = spark.createDataFrame(rows, "id string, key string, start timestamp, end timestamp")
    for hours in (10, 48):
        found = {r["id"]: (r["earlier"], r["previous_id"], r["previous_end"]) for r in shortly_before(df, ["key"], "id", "start", "end", hours).collect()}
        assert found == plain_before(rows, hours)


def test_value_at_follows_the_log_of_changes(spark):
    log = [("1", "s", hour(10), "x", "y"), ("3", "s", hour(20), "y", "w"), ("2", "s", hour(20), "y", "z"), ("4", "s", None, "?", "?"), ("5", "t", hour(5), None, "q")]
    periods = value_periods(spark.createDataFrame(log, "id string, key string, at timestamp, old string, new string"), "key", "at", "id", "old", "new")
    asked = [("s", hour(9)), ("s", hour(10)), ("s", hour(19)), ("s", hour(20)), ("s", None), ("t", hour(4)), ("t", hour(5)), ("u", hour(5)), (None, hour(5))]
    rows = value_at(spark.createDataFrame(asked, "key string, at timestamp"), "key", "at", periods, "value").collect()
    assert {(r["key"], r["at"]): r["value"] for r in rows} == dict(zip(asked, ["x", "y", "y", "w", None, None, "q", None, None]))
    assert len(rows) == len(asked)


def plain_root(parents: dict, node: str) -> tuple:
    path = [node]
    while (above := parents.get(path[-1])) in parents and above not in path:
        path.append(above)
    if above not in parents:
        return path[-1], len(path) - 1, False
    return min(path[path.index(above) :]), None, True


def test_roots_equal_a_plain_walk(spark):
    pick = random.Random(2)
    parents = {f"n{k}": pick.choice([None, "gone", f"n{pick.randrange(60)}"]) for k in range(60)}
    parents |= {f"c{k}": f"c{k + 1}" for k in range(40)} | {"c40": None, "self": "self"}  # a long chain
    parents |= {f"l{k}": f"l{(k + 1) % 11}" for k in range(11)} | {f"t{k}": f"t{k + 1}" for k in range(9)} | {"t9": "l3"}  # a tail into a loop
    rows = [(k, p) for k, p in parents.items()] + [("c3", "c4"), (None, "c1")]
    found = trace_roots(spark.createDataFrame(rows, "k string, p string"), "k", "p").collect()
    assert {r["k"]: (r["root"], r["depth"], r["has_loop"]) for r in found} == {k: plain_root(parents, k) for k in parents}
    assert len(found) == len(parents)
    assert trace_roots(spark.createDataFrame([], "k string, p string"), "k", "p").count() == 0


def km(a: tuple, b: tuple) -> float:
    (p, x), (q, y) = ([math.radians(v) for v in place] for place in (a, b))
    return 2 * 6_371 * math.asin(math.sqrt(min(1, math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2)))


def test_nearest_place_across_cells_date_line_and_poles(spark):
    pick = random.Random(3)
    targets = [(f"t{k}", 40 + pick.random(), -8 + pick.random()) for k in range(60)] + [("d", 10.0, 179.99), ("p", 89.9, 10.0), ("e1", 0.0, 0.0), ("e0", 0.0, 0.0)]
    places = [(f"p{k}", 40 + pick.random(), -8 + pick.random()) for k in range(60)] + [("far", -60.0, 100.0), ("west", 10.0, -179.99), ("pole", 89.9, -170.0), ("zero", 0.0, 0.1)]
    schema = "id string, lat double, lon double"
    found = {r["id"]: r for r in nearest_place(spark.createDataFrame(places, schema), spark.createDataFrame(targets, schema)).collect()}
    assert len(found) == len(places)
    for name, *place in places:
        nearest = min(targets, key=lambda t: (round(km(place, t[1:]), 9), t[0]))
        assert found[name]["nearest_id"] == nearest[0]
        assert found[name]["distance_km"] == pytest.approx(km(place, nearest[1:]), abs=1e-6)
    alone = nearest_place(spark.createDataFrame(places[:2], schema), spark.createDataFrame([], schema)).collect()
    assert [(r["nearest_id"], r["distance_km"]) for r in alone] == [(None, None)] * 2


def test_places_that_share_a_spot_are_searched_for_once(spark, monkeypatch):
    searched, cells = [], nearby._cells
    monkeypatch.setattr(nearby, "_cells", lambda places, *rest: searched.append(places.count()) or cells(places, *rest))
    schema = "id string, lat double, lon double"
    places = spark.createDataFrame([(f"p{k:03}", 40.0, -8.0 - k % 2) for k in range(200)], schema)
    targets = spark.createDataFrame([(f"t{k:03}", 40.001, -8.0 - k % 2) for k in range(200)], schema)
    found = {r["id"]: r["nearest_id"] for r in nearest_place(places, targets).collect()}
    assert found == {f"p{k:03}": f"t{k % 2:03}" for k in range(200)}
    assert max(searched) == 2


def test_cells_get_finer_with_more_spots_and_find_the_same(spark, monkeypatch):
    assert [nearby.first_edge(n) * 2**11 for n in (0, 10_000, 160_000, 2_560_000)] == [1, 1, 1 / 4, 1 / 16]
    monkeypatch.setattr(nearby, "FIRST_SPOTS", 4)
    pick = random.Random(5)
    places, targets = ([(f"{name}{k}", 40 + pick.random() / 10, -8 + pick.random() / 10) for k in range(50)] for name in "pt")
    schema = "id string, lat double, lon double"
    found = {r["id"]: r["nearest_id"] for r in nearest_place(spark.createDataFrame(places, schema), spark.createDataFrame(targets, schema)).collect()}
    assert found == {name: min(targets, key=lambda t: km(place, t[1:]))[0] for name, *place in places}


def test_changes_applied_to_the_old_version_give_the_new_one(spark):
    old = spark.createDataFrame([(1, None, "a", 1.0), (2, "x", None, 2.0), (3, "x", "c", None), (4, "y", "d", 0.0)], "a int, b string, c string, d double")
    new = spark.createDataFrame([(1, None, "a", 1.0), (2, "x", "", 2.0), (3, "x", None, None), (5, None, None, None)], "a int, b string, c string, d double")
    changes = table_changes(old, new, ["a", "b"])
    assert {(r["record_key"], r["change"]) for r in changes.collect()} == {("2/x", "update"), ("3/x", "update"), ("4/y", "delete"), ("5/", "insert")}
    assert sorted(apply_changes(old, changes, ["a", "b"]).collect(), key=str) == sorted(new.collect(), key=str)


def test_gold_changes_list_what_the_weekly_run_changed(spark, data_dir, monkeypatch):
    lakes = []
    scenario = insights.scenario_lake
    monkeypatch.setattr(insights, "scenario_lake", lambda *a, **b: lakes.append(scenario(*a, **b)) or lakes[-1])
    found = defaultdict(dict)
    for row in insights.gold_changes(spark, f"{data_dir}/sf0.001").collect():
        found[row["table_name"]][row["record_key"]] = row["change"]
    (lake,) = lakes
    for name, keys in rules.TABLE_KEYS.items():
        old, new = ({"/".join(str(r[k] or "") for k in keys): r.asDict() for r in rows.collect()} for rows in (lake.previous("gold", name), lake.read("gold", name)))
        expected = {k: "delete" if k not in new else "insert" if k not in old else "update" for k in old.keys() | new.keys() if str(old.get(k)) != str(new.get(k))}
        assert found[name] == expected


def test_jobs_over_the_gold_tables(spark, data_dir):
    export_dir = f"{data_dir}/sf0.001"
    lake = full_lake(spark, export_dir)
    events = {r["case_id"]: r for r in lake.read("gold", "eventos").collect()}
    stations = {r["asset_id"]: r for r in lake.read("gold", "ativos").collect()}

    repeated = {r["case_id"]: r for r in insights.repeated_incidents(spark, export_dir).collect()}
    symptoms = {r["case_id"]: r["macro_symptom"] for r in repeated.values()}
    rows = [(i, r["asset_id"], r["CreatedDate"], r["ClosedDate"]) for i, r in events.items()]
    by_station = plain_before(rows, insights.REPEAT_HOURS)
    assert repeated and repeated.keys() <= by_station.keys()
    for number, row in repeated.items():
        assert events[row["previous_case_id"]]["ClosedDate"] == row["previous_closed"] <= events[number]["CreatedDate"]
        assert row["earlier_incidents"] <= by_station[number][0] and symptoms[number]

    districts = {r["District__c"]: r["Lote"] for r in stations.values()}
    log = spark.read.parquet(f"{export_dir}/crm_asset_history.parquet").withColumn("at", parse_utc(F.col("CreatedDate"))).where("Field = 'District__c' and at is not null")
    moves = defaultdict(list)
    for r in sorted(log.collect(), key=lambda r: (r["at"], r["Id"])):
        moves[r["AssetId"]].append(r)
    placed = insights.incidents_by_region_at_time(spark, export_dir).collect()
    assert len(placed) == len(events)
    for row in placed:
        created, own = events[row["case_id"]]["CreatedDate"], moves[row["asset_id"]]
        before = [m["NewValue"] for m in own if created and m["at"] <= created]
        district = before[-1] if before else own[0]["OldValue"] if own else stations[row["asset_id"]]["District__c"]
        assert row["Lote_now"] == stations[row["asset_id"]]["Lote"]
        if created is None or district is None or district in districts:
            assert row["Lote"] == (districts.get(district) if created else None)

    orders = lake.read("gold", "pedidos_operacao").collect()
    costs = insights.maintenance_costs(spark, export_dir).collect()
    for level in ("year", "provider", "region", "total"):
        assert sum(r["work_orders"] for r in costs if r["level"] == level) == len(orders)
        total = sum(r["Custo__c"] for r in orders if r["Custo__c"] is not None and not math.isnan(r["Custo__c"]))
        assert sum(r["total_cost"] or 0 for r in costs if r["level"] == level) == pytest.approx(total)

    failing = {r["asset_id"] for r in events.values() if r["ClosedDate"] is None or r["ClosedDate"] > dt.datetime(2027, 1, 5)}
    places = {r["asset_id"]: (r["latitude"], r["longitude"]) for r in lake.read("gold", "ct_me").collect()}
    places = {a: p for a, p in places.items() if all(v is not None and abs(v) <= m for v, m in zip(p, (90, 180)))}
    nearest = {r["asset_id"]: (r["nearest_asset_id"], r["distance_km"]) for r in insights.nearest_working_station(spark, export_dir).collect()}
    assert nearest.keys() == failing & places.keys()
    working = places.keys() - failing
    for asset, (found, far) in nearest.items():
        assert far == (pytest.approx(min(km(places[asset], places[w]) for w in working), abs=1e-6) if working else None)
        assert found in working or not working


def test_backfill_adds_only_what_is_lacking(spark, data_dir, monkeypatch):
    lakes, export_dir = [], f"{data_dir}/sf0.01"
    scenario = insights.scenario_lake
    monkeypatch.setattr(insights, "scenario_lake", lambda *a, **b: lakes.append(scenario(*a, **b)) or lakes[-1])
    found = {r["case_id"]: r for r in insights.entered_scope_backfill(spark, export_dir).collect()}
    before = {r["case_id"] for r in lakes[0].previous("gold", "eventos").collect()}
    assert {i for i, r in found.items() if not r["backfilled"]} == before
    ex = insights.exports(spark, export_dir)
    later = {r["asset_id"] for r in scope_keys(ex.asset_later).collect()} - {r["asset_id"] for r in scope_keys(ex.asset).collect()}
    added = {r["asset_id"] for r in found.values() if r["backfilled"]}
    assert added and added <= later
    old = {r["AssetId"] for r in incidents(ex.case, scope_keys(ex.asset_later), ex.lookup, ex.account, insights.AS_OF).collect()}
    assert old & later <= {r["asset_id"] for r in found.values()}
