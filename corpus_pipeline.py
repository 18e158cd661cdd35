"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  ``run`` writes every stage's
result to the shared folder of working tables and reads it again, so a lost
executor never costs more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.llm import exact_dedup, packing, queries, repeated_text, simhash, toxicity
from assetlake.llm.working import WorkingTables


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.train(docs, queries.training_labels(spark, folder))
    return toxicity.score_documents(docs, model, result_col="__toxicity").where("__toxicity.score < 0.5").drop("__toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, width=3, bits=3)


#: A passage of 50 words has so many bytes, even if its words are short.
PASSAGE_BYTES = 250


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages of 50 words and more that occur elsewhere out of every text."""
    cut = repeated_text.remove_repeats(docs, length=PASSAGE_BYTES, result_col="__cut").withColumn("text", F.col("__cut.text"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.pack_documents(docs, queries.vocabulary("byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("repeated_text", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed places of what all stages keep of the folder's documents."""
    tables = WorkingTables(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.save(name, stage(spark, docs, folder))
    return docs
