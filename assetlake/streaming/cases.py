"""The case change feed applied to bronze incidents and work orders as a stream.

Each micro-batch is passed through the incident and work-order rules, reduced to
the newest version per case that they select, and merged by case_id; then the
holder of every incident is worked out anew.  A version
replaces the stored row only when it is newer than the stored one, so batches
may arrive in any order, an older version arriving late never wins, identical
repeats change nothing, and replaying a batch after a restart is harmless.
Progress is checkpointed; a restart resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.functions.time import parse_utc
from assetlake.operators.filters import changed_since
from assetlake.plans import rules
from assetlake.plans import tables as T
from assetlake.plans.layers import bronze_upsert
from assetlake.session import checkpoint_dir, configure_session
from assetlake.sources.exports import EXPORT_SCHEMAS, Exports
from assetlake.sources.tables import Lake


def newer_than_stored(source: DataFrame, target: DataFrame, key: str = "case_id") -> DataFrame:
    """Source rows whose key is not stored yet or whose version is strictly newer."""
    stored = target.select(F.col(key).alias("__key"), parse_utc(F.col("LastModifiedDate")).alias("__stored"))
    joined = source.join(stored, F.col(key) == F.col("__key"), "left")
    fresh = F.col("__stored").isNull() | (parse_utc(F.col("LastModifiedDate")) > F.col("__stored"))
    return joined.where(fresh).drop("__key", "__stored")


def incident_batch_writer(
    spark: SparkSession,
    export_dir: str,
    lake: Lake,
    as_of: dt.date,
    mark: str | None,
    source_system: str = rules.SOURCE_SYSTEM,
    after_batch: Callable[[Lake], None] | None = None,
):
    """The foreachBatch function that merges one micro-batch of case changes."""
    ex = Exports(spark, export_dir)
    scope = T.scope_keys(ex.asset)

    def merge(name: str, rows: DataFrame, transform=None) -> None:
        target = lake.read("bronze", name)
        rows = rows if target is None else newer_than_stored(rows, target)
        bronze_upsert(lake, name, rows, ["case_id"], source_system, dt.datetime.now(dt.timezone.utc), transform=transform)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        changes = changed_since(batch.select(*ex.case.columns), "LastModifiedDate", mark)
        merge("pedidos_operacao", T.work_orders(changes, scope, ex.lookup, ex.account, ex.contact))
        work_orders = lake.read("bronze", "pedidos_operacao")
        incidents = T.incidents(changes, scope, ex.lookup, ex.account, as_of)
        merge("eventos", incidents, lambda merged: T.ownership(merged, work_orders, as_of))
        if after_batch:
            after_batch(lake)

    return apply


def apply_case_changes(
    spark: SparkSession,
    export_dir: str,
    changes_dir: str,
    lake: Lake,
    as_of: dt.date,
    mark: str | None,
    checkpoint_name: str,
    changes_export: str = "crm_case_delta",
    files_per_batch: int | None = None,
    after_batch: Callable[[Lake], None] | None = None,
) -> None:
    """Run the change stream over every change file available now, then stop.

    ``changes_dir`` is a change file or a folder of them, with the columns of
    ``changes_export``.  The
    checkpoint lives under the cluster's checkpoint folder; running again with
    the same name applies only files not yet committed.  Each micro-batch
    rewrites the incident table once, so by default everything available is
    one batch; ``files_per_batch`` bounds a batch when landings are large.
    ``after_batch`` brings up to date what is derived from the merged tables,
    before the batch counts as done; a stopped batch runs it again.
    """
    configure_session(spark)
    checkpoint = f"{checkpoint_dir(spark, lake.root + '/_checkpoints')}/streams/{checkpoint_name}"
    reader = spark.readStream.schema(EXPORT_SCHEMAS[changes_export])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    spark.read.schema(EXPORT_SCHEMAS[changes_export]).parquet(changes_dir)  # an absent path fails here
    # As a pattern that only the path itself matches, a single file can be streamed like a folder.
    stream = reader.parquet(f"{changes_dir[:-1]}[{changes_dir[-1]}]")
    query = (
        stream.writeStream.foreachBatch(incident_batch_writer(spark, export_dir, lake, as_of, mark, after_batch=after_batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
