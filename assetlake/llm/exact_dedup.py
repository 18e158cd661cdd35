"""Exact duplicates by a stateful stream of text digests.

Texts count as equal when they are the same after each run of white space is
replaced by one space.  A stream keeps, for every digest it has ever seen, the
smallest document id, the file that holds that document and a count.  This
state lives on disk (RocksDB) and never expires, so a registry can go on
absorbing documents for as long as its folder is kept.  Digests only nominate
duplicates: the texts of each digest are compared in full, and should two
different texts share a digest, they are told apart by their text.

Defined results: a NULL text counts as empty; the document with the smallest
id stays; rows that repeat both id and text are one document; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.llm.working import WorkingTables, keep_documents, text_key

#: State on disk, each store closed once its part of a batch is committed: a
#: run takes in what there is and ends, so open stores would only hold space.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


class TextRegistry:
    """Digests seen so far, in one folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.feed = f"{folder}/feed"
        self.state = f"{folder}/state"

    def absorb(self, digests: DataFrame) -> None:
        """Take in rows of ``(id, key, digest, file)``; those of earlier calls stay."""
        digests.write.mode("append").parquet(self.feed)
        before = {name: self.spark.conf.get(name) for name in STATE_SETTINGS}
        for name, value in STATE_SETTINGS.items():
            self.spark.conf.set(name, value)
        try:
            arriving = self.spark.readStream.schema(digests.schema).parquet(self.feed)
            seen = arriving.groupBy("digest").agg(F.min(F.struct("id", "key", "file")).alias("first"), F.count("*").alias("seen"))
            query = (
                seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", self.state)
                .trigger(availableNow=True).start()
            )
            query.awaitTermination()
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)

    def digests(self) -> DataFrame:
        """``(id, key, digest, file)`` of everything taken in."""
        return self.spark.read.parquet(self.feed)

    def seen(self) -> DataFrame:
        """``(digest, first, group_size)`` per digest, from the stream's state."""
        state = self.spark.read.format("statestore").load(self.state)
        first, count = (F.col(f"value.`{name}`") for name in state.schema["value"].dataType.names)
        return state.select(F.col("key.digest").alias("digest"), first.alias("first"), count.alias("group_size"))


def ambiguous_digests(texts: DataFrame) -> DataFrame:
    """Digests that different texts share: the first and the last text of a
    digest, compared in full, are the same only if all are."""
    ends = texts.groupBy("digest").agg(F.min("text").alias("first"), F.max("text").alias("last"))
    return ends.where("first <> last").select("digest")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """``(id_col, key, digest, keep_id, group_size, kept, keep_file)`` per
    document, ``key`` telling apart documents that share an id."""
    spark = docs.sparkSession
    tables = WorkingTables(spark, "exact-dedup")
    texts = docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), normalised(F.col(text_col)).alias("text"), F.input_file_name().alias("file")
    )
    texts = texts.withColumn("digest", digest(F.col("text")))
    registry = TextRegistry(spark, tables.path("registry"))
    registry.absorb(texts.select("id", "key", "digest", "file"))
    found = registry.digests().select("id", "key", "digest").distinct().join(registry.seen(), "digest")
    ambiguous = tables.save("ambiguous", ambiguous_digests(texts))
    if not ambiguous.isEmpty():
        apart = texts.join(ambiguous, "digest", "left_semi")
        classes = apart.groupBy("digest", "text").agg(F.min(F.struct("id", "key", "file")).alias("first"), F.count("*").alias("group_size"))
        told = apart.dropDuplicates(["id", "key", "digest"]).join(classes, ["digest", "text"])
        found = found.join(ambiguous, "digest", "left_anti").unionByName(told.select(*found.columns))
    return found.select(
        F.col("id").alias(id_col),
        "key",
        "digest",
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key"))).alias("kept"),
        F.col("first.file").alias("keep_file"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of equal texts, with all columns."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("id"), "key")
    return keep_documents(docs, kept, id_col, text_col)
