"""Bursts of incidents against a plain walk through all rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from assetlake.functions.time import parse_utc
from assetlake.jobs import runs
from assetlake.operators.intervals import dense_periods

START = dt.datetime(2024, 1, 1)


def plain_periods(rows: list[tuple], gap: dt.timedelta) -> set[tuple]:
    groups = defaultdict(list)
    for group, at, member in rows:
        if at is not None:
            groups[group].append((at, member))
    found = set()
    for group, own in groups.items():
        series = []
        for at, member in [*sorted(own, key=lambda r: r[0]), (dt.datetime.max, None)]:
            if series and at - series[-1][0] > gap:
                if len(series) > 1:
                    found.add((group, series[0][0], series[-1][0], len(series), len({m for _, m in series if m is not None})))
                series = []
            series.append((at, member))
    return found


def test_dense_periods_equal_a_plain_walk(spark):
    pick = random.Random(3)
    rows = [(1, START, "a"), (1, START + dt.timedelta(hours=12), "b"), (2, START, "a"), (2, START + dt.timedelta(hours=12, microseconds=1), "a")]
    rows += [(3, dt.datetime(1969, 12, 31, 20), "a"), (3, dt.datetime(1970, 1, 1, 3), "a"), (5, START, None), (5, START, None)]
    for _ in range(600):  # a busy group, a sparse one, and one without a name
        group = pick.choice([4, 4, 4, 6, None])
        at = pick.choice([None, *[START + dt.timedelta(hours=pick.randrange(100, 2500))] * 9])
        rows.append((group, at, pick.choice("abcde")))
    df = spark.createDataFrame(rows, "region int, at timestamp, station string")
    for hours in (12, 3):
        found = dense_periods(df, "region", "at", hours, "station").collect()
        assert len(found) == len({(r["region"], r["first"]) for r in found})
        assert set(map(tuple, found)) == plain_periods(rows, dt.timedelta(hours=hours))
    assert dense_periods(df.where("false"), "region", "at", 12, "station").count() == 0


def test_streamed_bursts_equal_those_of_all_incidents(spark, data_dir, monkeypatch):
    lakes = []
    scenario = runs.scenario_lake
    monkeypatch.setattr(runs, "scenario_lake", lambda *a, **b: lakes.append(scenario(*a, **b)) or lakes[-1])
    found = runs.incident_bursts(spark, f"{data_dir}/sf0.01").collect()
    stations = {r["asset_id"]: r["Lote"] for r in lakes[0].read("gold", "ativos").collect()}
    incidents = lakes[0].read("bronze", "eventos").select("asset_id", parse_utc(F.col("CreatedDate")).alias("at")).collect()
    assert len(incidents) > lakes[0].read("gold", "eventos").count()  # the stream brought new ones
    rows = [(stations.get(r["asset_id"]), r["at"], r["asset_id"]) for r in incidents]
    assert found and set(map(tuple, found)) == plain_periods(rows, dt.timedelta(hours=12))
