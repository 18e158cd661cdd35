"""Ready-made jobs over a folder of text tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.llm import exact_dedup, filter_audit, minhash, packing, periodic_runs, repeated_text, search, sharding, simhash, toxicity, web_archive, word_tokens
from assetlake.llm.working import WorkingTables


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum of the id, whose labels no model sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def vocabulary(name: str) -> str:
    """A vocabulary file of the folder named by ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is found again in a web archive written from the table."""
    archive = WorkingTables(spark, "pages").path("archive")
    web_archive.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    captures = web_archive.assemble_captures(web_archive.read_archive(spark, archive))
    noted = F.col("metadata.fields")
    return captures.select(
        F.nullif(F.regexp_extract(noted, r"(?m)^page-id: (-?\d+)", 1), F.lit("")).cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.nullif(F.regexp_extract(noted, r"(?m)^refers-to-page-id: (-?\d+)", 1), F.lit("")).cast("long").alias("refers_to"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in forty shards of equal row counts."""
    placed = sharding.shard_documents(_documents(spark, folder), shards=40)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches in all documents for each fiftieth one's text."""
    docs = _documents(spark, folder)
    return search.search(docs, docs.where(F.col("doc_id") % 50 == 0), most=10)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out(F.col("doc_id")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, folder), vocabulary("byte_bpe_50k.json"), capacity=2048)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return word_tokens.encode_and_decode(docs, vocabulary("word_bpe_49k.json"), with_ids=False).select("doc_id", "encoded.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 400-byte strings takes from every document."""
    docs = _documents(spark, folder).select("doc_id", "text")
    cut = repeated_text.remove_repeats(docs, length=400)
    removed = F.aggregate("unrepeated.spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        F.col("unrepeated.n_bytes").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("unrepeated.spans").cast("long").alias("n_spans"),
        F.col("unrepeated.sha256").alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal text that stays, the size of its group
    and the SHA-256 of its text."""
    found = exact_dedup.exact_duplicates(_documents(spark, folder))
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it is in."""
    return simhash.near_duplicates(_documents(spark, folder), width=3, bits=3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, with its offending sentences."""
    docs = _documents(spark, folder)
    scored = toxicity.score_documents(docs.select("doc_id", "text"), toxicity.train(docs, training_labels(spark, folder)))
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.offending").alias("offending"),
    )


def quality_filters() -> dict[str, Column]:
    """What a document fails by: fewer than 200 words, more than half of its
    words repeated, over 2 % capital letters, or table and code characters."""
    text = F.coalesce("text", F.lit(""))
    held = F.col("words")
    return {
        "A": F.size(held) < 200,
        "B": 100 * F.size(F.array_distinct(held)) < 50 * F.size(held),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What four quality filters and the removal of copies take from each
    source in every order, and how many good and toxic documents go with it."""
    docs = _documents(spark, folder).select("doc_id", "source", "text")
    docs = docs.withColumn("words", filter_audit.words(F.coalesce("text", F.lit(""))))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic")
    found = filter_audit.audit_filters(docs, quality_filters(), "E", F.col("source"), labels)
    return found.withColumnsRenamed({"removed_quality": "good_lost", "removed_toxic": "toxic_lost"})


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs its words have, the run with the
    most repetitions, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    most = F.expr(
        """aggregate(periodic.runs, cast(null as struct<start:bigint,length:bigint,period:bigint>),
        (best, run) -> if(best is null or run.length * best.period > best.length * run.period, run, best))"""
    )
    lines = F.transform("periodic.runs", lambda run: F.concat(F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("periodic.runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("periodic.collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def minhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their word pairs."""
    return minhash.near_duplicates(_documents(spark, folder), width=2, similarity=0.8)
