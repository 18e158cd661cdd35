"""Working tables of one run, in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.session import checkpoint_dir, warehouse_dir


def bound_batches(spark: SparkSession) -> None:
    """Send Python workers at most 4 MB of rows at once, unless the session has
    a limit of its own; texts may be long."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(4 << 20))


class WorkingTables:
    """Parquet tables under a new folder of ``spark.checkpoint.dir``.

    Writing a table cuts the lineage of what reads it: a lost executor costs
    the tasks it ran, not the steps before them.  ``drop`` removes a table
    that this object wrote; what a returned DataFrame still reads must stay.
    """

    def __init__(self, spark: SparkSession, name: str):
        base = checkpoint_dir(spark, f"{warehouse_dir(spark)}/checkpoints")
        bound_batches(spark)
        self.spark = spark
        self.root = f"{base}/{name}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._written:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
                path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
                self._written.discard(name)


def text_key(text: Column) -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64(text)


def keep_documents(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents listed in ``kept``, columns ``id`` and ``key`` (of the
    text), one row for each, with the columns of ``docs``."""
    named = F.concat_ws("", F.col("id").cast("string"))
    listed = kept.select(named.alias("__id"), F.col("key").alias("__key"))
    told = docs.withColumns({"__id": F.concat_ws("", F.col(id_col).cast("string")), "__key": text_key(F.col(text_col))})
    return told.join(listed, ["__id", "__key"], "left_semi").dropDuplicates(["__id", "__key"]).drop("__id", "__key")
