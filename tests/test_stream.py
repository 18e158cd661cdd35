"""The case change stream: batch order and restarts must not change the result."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from assetlake.functions.time import parse_utc
from assetlake.jobs.common import AS_OF
from assetlake.plans import marks, refresh
from assetlake.sources.tables import Lake
from assetlake.streaming.cases import apply_case_changes


def test_stream_equals_batch_merge_in_any_batch_order(spark, data_dir):
    export_dir = f"{data_dir}/sf0.001"
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    batch_lake = Lake(spark, root=f"{root}/stream_batch", prefix="sb_")
    refresh.full_refresh(spark, export_dir, batch_lake, AS_OF)
    refresh.incremental_refresh(spark, export_dir, batch_lake, AS_OF)

    lake = Lake(spark, root=f"{root}/stream_lake", prefix="sl_")
    report = refresh.full_refresh(spark, export_dir, lake, AS_OF)
    mark = marks.current_marks(lake)["eventos"]

    # Newest versions land first, older versions and repeats after them.
    table = pq.read_table(f"{export_dir}/crm_case_delta.parquet")
    delta = table.select(["Id", "LastModifiedDate"]).to_pandas()
    order = pd.to_datetime(delta["LastModifiedDate"], utc=True, errors="coerce")
    rank = order.groupby(delta["Id"]).rank(method="first", ascending=False)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    positions = [delta.index[rank == 1], delta.index[rank > 1], delta.index[::7]]
    for i, idx in enumerate(positions):
        path = os.path.join(landing, f"changes_{i}.parquet")
        pq.write_table(table.take(pa.array(idx.to_numpy())), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))

    for _ in range(2):
        apply_case_changes(spark, export_dir, landing, lake, AS_OF, mark, f"test_stream_{report.run}", files_per_batch=1)

    def result(lk):
        b = lk.read("bronze", "eventos")
        return sorted(
            b.select("case_id", parse_utc(F.col("LastModifiedDate")).alias("m"), "Status").collect(), key=str
        )

    streamed = result(lake)
    assert len(streamed) == len({r.case_id for r in streamed})
    assert streamed == result(batch_lake)


def test_a_version_that_the_rules_reject_hides_no_older_one(spark, data_dir):
    """An incident whose newest landed version lost its station keeps the version
    before, whether both land in one batch or in two."""
    export_dir = f"{data_dir}/sf0.001"
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    table = pq.read_table(f"{export_dir}/crm_case_delta.parquet")
    found = {}
    for batches in (1, 2):
        lake = Lake(spark, root=f"{root}/stream_rejected_{batches}", prefix=f"sr{batches}_")
        refresh.full_refresh(spark, export_dir, lake, AS_OF)
        number = lake.read("bronze", "eventos").agg(F.min("case_id")).first()[0]
        stored = spark.read.parquet(f"{export_dir}/crm_case.parquet").where(F.col("Id") == number).limit(1).toArrow().to_pylist()[0]
        # Made-up changes of that incident, later than everything stored.
        accepted = stored | {"LastModifiedDate": "2026-12-30T10:00:00.000+0000", "Status": "EM_ANALISE"}
        rejected = stored | {"LastModifiedDate": "2026-12-31T10:00:00.000+0000", "Status": "FECHADO", "AssetId": None}
        landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for k, rows in enumerate([[accepted, rejected]] if batches == 1 else [[rejected], [accepted]]):
            pq.write_table(pa.Table.from_pylist(rows, schema=table.schema), f"{landing}/changes_{k}.parquet")
        apply_case_changes(spark, export_dir, landing, lake, AS_OF, marks.current_marks(lake)["eventos"], f"rejected_{batches}", files_per_batch=1)
        found[batches] = lake.read("bronze", "eventos").where(F.col("case_id") == number).select("Status", "LastModifiedDate").collect()
    assert found[1] == found[2] == [("EM_ANALISE", "2026-12-30T10:00:00.000+0000")]
