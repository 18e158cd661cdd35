"""Sync marks: a control table of the greatest modification time each
incremental table has taken in.

Marks come from the data, never from the clock, so a change written during a
run is picked up by the next one.  Rows are only ever appended, one per table
and run, after every write of the run has finished; a failed run leaves the
marks as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlake.functions.time import parse_utc
from assetlake.sources.tables import Lake, read_if_written

MARKS_SCHEMA = "run INT, table_name STRING, last_sync TIMESTAMP"
MARKS_TABLE = "sync_marks"


def mark_history(lake: Lake) -> DataFrame:
    """Every stored mark, one row per run and table."""
    stored = read_if_written(lake.spark, MARKS_SCHEMA, lake.control_location(MARKS_TABLE))
    return lake.spark.createDataFrame([], MARKS_SCHEMA) if stored is None else stored


def current_marks(lake: Lake) -> dict[str, str]:
    """The latest mark of each table as ISO text with offset (UTC)."""
    h = mark_history(lake)
    latest = h.withColumn("__rn", F.row_number().over(Window.partitionBy("table_name").orderBy(F.col("run").desc())))
    rows = (
        latest.where((F.col("__rn") == 1) & F.col("last_sync").isNotNull())
        .select("table_name", F.date_format("last_sync", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("mark"))
        .collect()
    )
    return {r["table_name"]: r["mark"] for r in rows}


def next_run(lake: Lake) -> int:
    last = mark_history(lake).agg(F.max("run")).first()[0]
    return 1 if last is None else last + 1


def greatest_modification(rows: DataFrame, column: str = "LastModifiedDate") -> DataFrame:
    """One-row frame: the greatest parsed modification time of ``rows``."""
    c = F.col(column)
    value = c if dict(rows.dtypes).get(column) == "timestamp" else parse_utc(c)
    return rows.agg(F.max(value).alias("last_sync"))


def forget_marks(lake: Lake, tables) -> None:
    """Leave the tables without a mark, so that the next run loads everything."""
    rows = [(next_run(lake), table, None) for table in tables]
    lake.spark.createDataFrame(rows, MARKS_SCHEMA).coalesce(1).write.mode("append").parquet(lake.control_location(MARKS_TABLE))


def store_marks(lake: Lake, run: int, taken_in: dict[str, DataFrame], previous: dict[str, str]) -> None:
    """Append each table's new mark: the greatest modification time among the
    rows it took in, or its previous mark if that is greater or nothing came in."""
    frames = []
    for table, rows in taken_in.items():
        new = greatest_modification(rows)
        prev = previous.get(table)
        if prev is not None:
            new = new.select(F.greatest(F.col("last_sync"), F.lit(prev).cast("timestamp")).alias("last_sync"))
        frames.append(new.select(F.lit(run).alias("run"), F.lit(table).alias("table_name"), "last_sync"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out.coalesce(1).write.mode("append").parquet(lake.control_location(MARKS_TABLE))
