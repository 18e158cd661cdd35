"""Merges into tables in parts: right rows, and no file touched without need."""

from __future__ import annotations

import glob
import os
import random

import pytest

from assetlake.session import configure_session
from assetlake.sources.tables import Lake

SCHEMA = "k string, v int, note string"


def files(lake: Lake) -> dict[str, float]:
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{lake.root.removeprefix('file:')}/bronze/things/**/*.parquet", recursive=True)}


def stored(lake: Lake) -> dict:
    rows = lake.read("bronze", "things").collect()
    assert len(rows) == len({r["k"] for r in rows})
    return {r["k"]: (r["v"], r["note"]) for r in rows}


def test_a_changed_row_leaves_other_parts_alone(spark):
    lake = Lake(spark, root=f"{spark.conf.get('spark.sql.warehouse.dir')}/parts_one", prefix="p1_")
    rows = {f"k{n}": (n, None) for n in range(500)}
    lake.merge_parts(spark.createDataFrame([(k, *v) for k, v in rows.items()], SCHEMA), "bronze", "things", ["k"], parts=8)
    before = files(lake)
    lake.merge_parts(spark.createDataFrame([("k7", -7, "new")], SCHEMA), "bronze", "things", ["k"])
    after = files(lake)
    assert before.items() <= after.items()
    assert len({os.path.dirname(f) for f in after.keys() - before.keys()}) == 1
    assert stored(lake) == rows | {"k7": (-7, "new")}


def test_a_table_kept_whole_is_taken_over(spark):
    lake = Lake(spark, root=f"{spark.conf.get('spark.sql.warehouse.dir')}/parts_taken", prefix="p3_")
    lake.write_snapshot(spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], SCHEMA), "bronze", "things")
    lake.merge_parts(spark.createDataFrame([("b", 3, None)], SCHEMA), "bronze", "things", ["k"], parts=4)
    assert stored(lake) == {"a": (1, "x"), "b": (3, None)}
    with pytest.raises(ValueError):
        lake.write_snapshot(spark.createDataFrame([("c", 1, "x")], SCHEMA), "bronze", "things")


def test_merges_equal_a_dictionary_and_survive_a_stop(spark):
    pick, rows = random.Random(4), {}
    root = f"{spark.conf.get('spark.sql.warehouse.dir')}/parts_many"
    lake = Lake(spark, root=root, prefix="p2_")
    for turn in range(6):
        change = {f"k{pick.randrange(60)}": (turn, pick.choice(["a", None])) for _ in range(pick.choice([1, 3, 40]))}
        source = spark.createDataFrame([(k, *v) for k, v in change.items()], SCHEMA)
        if turn == 3:  # stops after writing: nothing of it may be seen, and it can run again

            def stop(event, layer, name):
                if event == "written":
                    raise InterruptedError

            lake.on_event = stop
            try:
                lake.merge_parts(source, "bronze", "things", ["k"])
            except InterruptedError:
                assert stored(lake) == rows
            lake = Lake(spark, root=root, prefix="p2_")  # as a new session would
            assert stored(lake) == rows
        lake.merge_parts(source, "bronze", "things", ["k"], parts=5)
        rows |= change
        assert stored(lake) == rows
    assert lake.merge_parts(source.limit(0), "bronze", "things", ["k"]).skipped
    assert stored(Lake(spark, root=root, prefix="p2_")) == rows


def test_a_merge_adds_few_files(spark):
    configure_session(spark)
    lake = Lake(spark, root=f"{spark.conf.get('spark.sql.warehouse.dir')}/few_files", prefix="p4_")
    rows = [(f"k{n}", n, None) for n in range(200)]
    lake.upsert(spark.createDataFrame(rows, SCHEMA).coalesce(1), "bronze", "things", ["k"])
    before = files(lake)
    changes = spark.createDataFrame([(k, -v, "new") for k, v, _ in rows[:100]], SCHEMA).dropDuplicates(["k"])
    lake.upsert(changes, "bronze", "things", ["k"])
    assert len(files(lake).keys() - before.keys()) <= 2  # stored rows and changes
    assert stored(lake) == {k: (v, None) for k, v, _ in rows} | {k: (-v, "new") for k, v, _ in rows[:100]}
