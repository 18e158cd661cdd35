"""Web archives (WARC): writing captures, reading records, and assembling each
capture from its request, response and metadata records.

Archives are gzipped text files whose records end with two line breaks, so
Spark's text writer and reader handle them as a stream of any length.  Reading
splits at each ``WARC/1.`` and trusts only ``Content-Length``: where a head or
payload itself holds that mark, its parts are put together again.

Defined results: a NULL payload is empty and a NULL address is written as
``urn:unlocated``; rows repeated whole are one capture; a record cut off by
the end of its file keeps what there is of it; where a capture has several
requests or metadata records, the one with the smallest id is shown and all
are counted; an empty table gives an empty archive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.llm.working import WorkingTables

BREAK = "\r\n"
RECORD_END = BREAK * 2
RECORD_START = "WARC/1."
#: Payloads with fewer bytes are always stored in full.
LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "record_type string, record_id string, concurrent_to string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, fields string, payload binary"
)


def _record_id(role: str, *parts: Column | str) -> Column:
    """A record's id, worked out from what it captures."""
    digest = F.md5(F.concat_ws("|", F.lit(role), *[F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("null")) for p in parts]))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Named fields, one to a line; those that are NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), (F.lit(v) if isinstance(v, str) else v).cast("string"), F.lit(BREAK)) for name, v in fields]
    return F.concat_ws("", *lines)


def _record(record_type: Column | str, record_id: Column, content_type: str, block: Column, *fields: tuple[str, Column | str]) -> Column:
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = _lines(
        ("WARC-Type", record_type), ("WARC-Record-ID", record_id), ("WARC-Date", now), *fields,
        ("Content-Type", content_type), ("Content-Length", F.octet_length(block)),
    )
    return F.concat(F.lit(f"{RECORD_START}1{BREAK}"), head, F.lit(BREAK), block)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write a request, a response or revisit, and a metadata record per page.

    Of equal payloads the one with the smallest id is stored; the other pages
    revisit it.
    """
    tables = WorkingTables(pages.sparkSession, "archive")
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    captures = pages.select(
        F.col(id_col).alias("id"),
        F.translate(F.coalesce(F.col(url_col), F.lit("urn:unlocated")), BREAK, "").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        F.sha2(payload.cast("binary"), 256).alias("digest"),
    )
    copies = captures.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    copies = tables.save("copies", copies.where("copies > 1").drop("copies"))
    told = captures.join(copies, "digest", "left").withColumn("revisit", F.coalesce(F.col("id") != F.col("first_id"), F.lit(False)))

    response_id = _record_id("response", "id", "digest")
    http = _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("bytes")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}"), http, F.lit(BREAK), F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    file = F.coalesce(F.try_parse_url("url", F.lit("FILE")), F.lit("/"))
    asked = F.concat(F.lit("GET "), file, F.lit(f" HTTP/1.1{BREAK}"), _lines(("Host", F.try_parse_url("url", F.lit("HOST")))), F.lit(BREAK))
    known = _lines(("page-id", F.col("id")), ("refers-to-page-id", F.when(F.col("revisit"), F.col("first_id"))))
    about, with_response = ("WARC-Target-URI", F.col("url")), ("WARC-Concurrent-To", response_id)
    records = [
        _record("request", _record_id("request", "id", "digest"), "application/http; msgtype=request", asked, about, with_response),
        _record(
            F.when(F.col("revisit"), "revisit").otherwise("response"), response_id, "application/http; msgtype=response", http, about,
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
            ("WARC-Profile", F.when(F.col("revisit"), REVISIT_PROFILE)),
            ("WARC-Refers-To", F.when(F.col("revisit"), _record_id("response", "first_id", "digest"))),
        ),
        _record("metadata", _record_id("metadata", "id", "digest"), "application/warc-fields", known, about, with_response),
    ]
    told.select(F.explode(F.array(*records)).alias("value")).write.text(path, compression="gzip", lineSep=RECORD_END)


def parse_record(head: bytes, block: bytes) -> tuple:
    """A record's columns; the payload is what follows the HTTP head."""
    fields = {}
    for line in head.decode(errors="replace").split(BREAK)[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    kind, text, payload = fields.get("warc-type"), None, None
    size, digest = None, fields.get("warc-payload-digest")
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(RECORD_END.encode())
        text = http.decode(errors="replace")
        size, digest = len(payload), digest.rpartition(":")[2] if digest else None
        if kind == "revisit":
            stated = [line for line in text.lower().split(BREAK) if line.startswith("content-length:")]
            size = int(stated[0].partition(":")[2]) if stated else None
        elif kind == "response":
            digest = hashlib.sha256(payload).hexdigest()
    elif kind == "metadata":
        text = block.decode(errors="replace")
    else:
        payload, size = block, len(block)
    return (kind, *(fields.get(f"warc-{f}") for f in ("record-id", "concurrent-to", "target-uri", "refers-to")), digest, size, text, payload)


def _opened(record: bytes) -> tuple[bytes, bytes, int | None]:
    """Head, block and stated length; no length while the head is incomplete."""
    head, ended, block = record.partition(RECORD_END.encode())
    stated = [line for line in head.lower().split(BREAK.encode()) if line.startswith(b"content-length:")]
    length = int(stated[0].partition(b":")[2]) if stated else 0
    return head, block, length if ended else None


def whole_records(parts: Iterator[tuple[str, bytes]]) -> Iterator[tuple[bytes, bytes]]:
    """Head and block of each record, from (file, text between ``RECORD_START``
    marks).  What comes before a file's first mark is no record."""
    file, record = None, None
    for name, part in parts:
        if name != file:
            if record is not None:
                yield record[0], record[1][: record[2]]
            file, record = name, None
        elif record is None:
            record = _opened(part)
        elif record[2] is None:
            record = _opened(record[0] + RECORD_START.encode() + part)
        elif len(record[1]) < record[2]:
            record = record[0], record[1] + RECORD_START.encode() + part, record[2]
        else:
            yield record[0], record[1][: record[2]]
            record = _opened(part)
    if record is not None:
        yield record[0], record[1][: record[2]]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped archives, one row each (columns of ``RECORD``)."""
    parts = spark.read.text(path, lineSep=RECORD_START)
    parts = parts.select(F.input_file_name().alias("file"), F.col("value").cast("binary").alias("value"))
    names = [field.split(" ")[0] for field in RECORD.split(", ")]

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for head, block in whole_records((f, bytes(v)) for batch in batches for f, v in zip(batch["file"], batch["value"])):
            rows.append(parse_record(head, block))
            size += len(block)
            if size > 1 << 23:
                yield pd.DataFrame(rows, columns=names)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=names)

    return parts.mapInPandas(parsed, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit, and the request and
    metadata that name it as concurrent."""
    captures = records.where(F.col("record_type").isin("response", "revisit")).dropDuplicates(["record_id"])
    for role in ("request", "metadata"):
        told = records.where((F.col("record_type") == role) & F.col("concurrent_to").isNotNull())
        first = told.groupBy(F.col("concurrent_to").alias("record_id")).agg(
            F.min(F.struct(F.col("record_id").alias("id"), "fields")).alias(role), F.count_distinct("record_id").alias(f"{role}_records")
        )
        captures = captures.join(first, "record_id", "left")
    response = F.struct("record_type", "record_id", "target_uri", "refers_to", "payload_digest", "payload_bytes", F.col("fields").alias("http"), "payload")
    return captures.select(response.alias("response"), "request", "metadata", "request_records", "metadata_records")
