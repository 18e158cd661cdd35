"""Bursts of incidents, kept current while case changes stream in.

Many incidents of one service region in quick succession hint at a common cause,
such as a failing back end or a power cut.  After each micro-batch the bursts are
derived from the stored incidents, which the change stream keeps unique by case.
So a repeated or replayed change counts nothing twice, and an incident that
arrives late can still join two bursts into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlake.functions.time import parse_utc
from assetlake.operators.intervals import dense_periods
from assetlake.sources.tables import Lake

#: Gold table that holds the bursts found so far.
BURSTS_TABLE = "incident_bursts"


def incident_bursts(incidents: DataFrame, stations: DataFrame, hours: int) -> DataFrame:
    """Series of incidents of one service region, each created at most ``hours``
    after the one before.  Stations without a region form a region of their own,
    and so do incidents whose station is not in ``stations``."""
    created = F.col("CreatedDate")
    created = created if dict(incidents.dtypes)["CreatedDate"] == "timestamp" else parse_utc(created)
    placed = incidents.select("asset_id", created.alias("created")).join(stations.select("asset_id", "Lote"), "asset_id", "left")
    found = dense_periods(placed, "Lote", "created", hours, "asset_id")
    return found.select(
        "Lote", F.col("first").alias("burst_start"), F.col("last").alias("burst_end"), F.col("rows").alias("incidents"), F.col("members").alias("stations")
    )


def store_bursts(lake: Lake, hours: int) -> None:
    """Bring the table of bursts up to date with the incidents stored now."""
    found = incident_bursts(lake.read("bronze", "eventos"), lake.read("gold", "ativos"), hours)
    lake.write_snapshot(found, "gold", BURSTS_TABLE, allow_empty=True)
