"""Shared plumbing of the jobs: parameters, scenario lakes and run reuse."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import threading

from pyspark.sql import SparkSession

from assetlake.plans import refresh
from assetlake.session import configure_session, warehouse_dir
from assetlake.sources.exports import Exports
from assetlake.sources.tables import Lake

#: As-of date (UTC) of the jobs: the day the landed extraction was taken.
AS_OF = dt.date(2027, 1, 5)

_lock = threading.RLock()
_runs: dict[tuple[str, str], Lake] = {}
_counter = [0]


def exports(spark: SparkSession, export_dir: str) -> Exports:
    configure_session(spark)
    return Exports(spark, export_dir)


def scenario_lake(spark: SparkSession, export_dir: str, scenario: str, fresh: bool = False) -> Lake:
    """A lake of its own for one export folder, application and scenario.

    ``fresh`` gives a new, empty lake on every call.
    """
    configure_session(spark)
    app = spark.conf.get("spark.app.id", None) or spark.conf.get("spark.app.name", "app")
    suffix = ""
    if fresh:
        with _lock:
            _counter[0] += 1
            suffix = f"_{_counter[0]}"
    digest = hashlib.sha1(f"{os.path.abspath(export_dir)}|{app}".encode()).hexdigest()[:10]
    base = re.sub(r"[^0-9A-Za-z]+", "_", os.path.basename(export_dir.rstrip("/"))).strip("_").lower()
    tag = f"al_{base}_{digest}_{scenario}{suffix}"
    return Lake(spark, root=f"{warehouse_dir(spark)}/assetlake/{tag}", prefix=f"{tag}_")


def full_lake(spark: SparkSession, export_dir: str) -> Lake:
    """The lake after a full refresh of ``export_dir``, built once per application."""
    key = ("full", scenario_lake(spark, export_dir, "full").root)
    with _lock:
        if key not in _runs:
            lake = scenario_lake(spark, export_dir, "full")
            refresh.full_refresh(spark, export_dir, lake, AS_OF)
            _runs[key] = lake
        return _runs[key]


def incremental_lake(spark: SparkSession, export_dir: str) -> Lake:
    """The lake after a full refresh followed by the incremental run."""
    key = ("incremental", scenario_lake(spark, export_dir, "incremental").root)
    with _lock:
        if key not in _runs:
            lake = scenario_lake(spark, export_dir, "incremental")
            refresh.full_refresh(spark, export_dir, lake, AS_OF)
            refresh.incremental_refresh(spark, export_dir, lake, AS_OF)
            _runs[key] = lake
        return _runs[key]


def gold(spark: SparkSession, export_dir: str, name: str):
    lake = full_lake(spark, export_dir)
    return lake.read("gold", name)
