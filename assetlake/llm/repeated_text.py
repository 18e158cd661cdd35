"""Removal of long repeated byte strings by prefix-free parsing.

A string of ``length`` bytes counts as repeated if it also starts anywhere
else in the corpus; every byte that such a string covers is removed.  Sorting
all suffixes of the corpus would show repeats as neighbours, but highly
repetitive text need not be sorted whole.  Rolling-hash triggers cut it into
phrases whose borders depend on the text alone, so copies are cut alike:

* the *parse* lists where each phrase occurs, the *dictionary* each different
  phrase once;
* a phrase that occurs twice makes every string that starts in it repeated;
* a phrase that occurs once can share only some of its strings with phrases
  that agree with it around their trigger.  The suffixes of just these
  dictionary phrases are brought together, cut off at ``length`` bytes.

Corpus order matters only up to "the first ``length`` bytes are equal", so
equal suffixes are grouped rather than sorted: groups are pre-aggregated, and
a passage that very many documents share needs no task that holds them all.
Phrases and suffixes are compared by pairs of 64-bit hashes.

Defined results: NULL counts as empty; texts shorter than ``length`` stay
whole; a row repeated whole is a repeat of its text; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlake.llm.working import WorkingTables

#: Bytes that a trigger's hash covers.
TRIGGER = 16
#: A trigger is the smallest hash among so many neighbouring starts.
REACH = 128
#: Bytes hashed at once; longer texts are taken in overlapping parts.
PART = 1 << 18

_random = np.random.default_rng(20_270_110)
_BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(count, base, np.uint64)]))


class RollingHash:
    """Hashes of any substring of a byte array, from prefix sums."""

    powers = inverses = np.empty(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            RollingHash.powers = _powers(_BASE, max(len(data), PART + (PART >> 2)))
            RollingHash.inverses = _powers(_INVERSE, max(len(data), PART + (PART >> 2)))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]


def _smallest_ahead(values: np.ndarray, span: int) -> np.ndarray:
    """For each place but the last ``span - 1``, the least of ``span`` values from there."""
    count = len(values) - span + 1
    padded = np.full(-(-len(values) // span) * span, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, span)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[span - 1 : span - 1 + count])


def _parts(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined up to ``PART`` bytes: the bytes, and for each text or part
    of one its number, where it starts in the bytes and where in its text."""
    held, numbers, offsets, size = [], [], [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(len(text) - length + 1, 0), PART):
            piece = text[offset : offset + PART + length - 1]
            if size and size + len(piece) > PART:
                yield _joined(held, numbers, offsets)
                held, numbers, offsets, size = [], [], [], 0
            held.append(piece)
            numbers.append(number)
            offsets.append(offset)
            size += len(piece)
    if held:
        yield _joined(held, numbers, offsets)


def _joined(held, numbers, offsets):
    starts = np.cumsum([0] + [len(p) for p in held])
    return np.frombuffer(b"".join(held), np.uint8), np.array(numbers), starts, np.array(offsets)


def phrases_of(texts: list[bytes], length: int) -> pd.DataFrame:
    """The parse of some texts: per phrase the text's number, the first string
    start in it, how many there are, and hashes of what all of its strings
    share (``core``) and of all they cover (``body``)."""
    found = []
    for data, numbers, starts, offsets in _parts(texts, length):
        hashes = RollingHash(data)
        at = np.arange(len(data) - TRIGGER + 1)
        keys = (hashes.of(at, at + TRIGGER) * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
        triggers = (_smallest_ahead(keys, REACH) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        piece = np.repeat(np.arange(len(numbers)), np.diff(starts) - length + 1)
        first = np.cumsum(np.append(0, np.diff(starts) - length + 1))
        place = starts[piece] + np.arange(len(piece)) - first[piece]
        trigger = triggers[place]
        cuts = np.append(0, np.flatnonzero((trigger[1:] != trigger[:-1]) | (piece[1:] != piece[:-1])) + 1)
        many = np.diff(np.append(cuts, len(piece)))
        begin, anchor = place[cuts], trigger[cuts]
        found.append(
            pd.DataFrame(
                {
                    "text": numbers[piece[cuts]],
                    "start": begin - starts[piece[cuts]] + offsets[piece[cuts]],
                    "starts": many,
                    "core": hashes.of(anchor, anchor + length - REACH + 1).view(np.int64),
                    "body": hashes.of(begin, begin + many - 1 + length).view(np.int64),
                }
            )
        )
    columns = ["text", "start", "starts", "core", "body"]
    return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})


def strings_of(text: bytes, phrases: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every string that starts in the given phrases, which
    are rows of (first start, number of starts)."""
    pieces = [text[start : start + starts - 1 + length] for start, starts in phrases]
    begins = np.cumsum([0] + [len(p) for p in pieces])[:-1]
    hashes = RollingHash(np.frombuffer(b"".join(pieces), np.uint8))
    many = phrases[:, 1]
    step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    place = np.repeat(begins, many) + step
    return np.repeat(phrases[:, 0], many) + step, hashes.of(place, place + length).view(np.int64)


def _as_bytes(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode() for t in texts]


def repeated_starts(texts: DataFrame, length: int, tables: WorkingTables) -> DataFrame:
    """``(key, start, starts)``: in the text with this key, the strings at
    ``starts`` places from ``start`` on are repeated.  ``texts`` has columns
    ``key`` and ``text``."""
    if length < REACH + TRIGGER:
        raise ValueError(f"repeated strings must have {REACH + TRIGGER} bytes or more")

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, size = [], 0
            keys = batch["key"].to_numpy()
            for number, text in enumerate(_as_bytes(batch["text"])):
                held.append(text)
                size += len(text)
                if size > PART or number == len(batch) - 1:
                    phrases = phrases_of(held, length)
                    first = number - len(held) + 1
                    place = phrases["start"] * (2 * REACH) + phrases["starts"]
                    yield pd.DataFrame({"key": keys[phrases["text"] + first], "place": place, "core": phrases["core"], "body": phrases["body"]})
                    held, size = [], 0

    parse = tables.save("parse", texts.where(F.octet_length("text") >= length).mapInPandas(parsed, "key long, place long, core long, body long"))
    cores = tables.save("cores", parse.groupBy("core").count().where("count > 1").select("core"))
    alike = tables.save("alike", parse.join(cores, "core", "left_semi").select("core", "body", "key", "place"))
    tables.drop("parse", "cores")

    dictionary = tables.save("dictionary", alike.groupBy("core", "body").agg(F.count("*").alias("times"), F.min(F.struct("key", "place")).alias("first")))
    whole = alike.join(dictionary.where("times > 1").select("core", "body"), ["core", "body"]).select("key", "place")
    several = tables.save("several", dictionary.groupBy("core").count().where("count > 1").select("core"))
    open_phrases = dictionary.join(several, "core", "left_semi").select("first.key", "first.place", "core", "times")

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, place, core, times in zip(batch["key"], _as_bytes(batch["text"]), batch["place"], batch["core"], batch["times"]):
                rows = np.stack([place // (2 * REACH), place % (2 * REACH), core, times], axis=1)
                start, string = strings_of(text, rows[:, :2], length)
                core, times = (np.repeat(rows[:, k], rows[:, 1]) for k in (2, 3))
                yield pd.DataFrame({"core": core, "string": string, "key": key, "start": start, "times": times})

    by_text = open_phrases.groupBy("key").agg(F.collect_list(F.struct("place", "core", "times")).alias("phrases"))
    # Numbers reach Python as arrays; as structs, each would become a dictionary.
    by_text = by_text.select("key", "phrases.place", "phrases.core", "phrases.times")
    suffixes = tables.save(
        "suffixes",
        texts.where(F.octet_length("text") >= length).join(by_text, "key").mapInPandas(strings, "core long, string long, key long, start long, times long"),
    )
    shared = tables.save("shared", suffixes.groupBy("core", "string").agg(F.sum("times").alias("times")).where("times > 1").select("core", "string"))
    single = suffixes.where("times = 1").join(shared, ["core", "string"], "left_semi").select("key", "start", F.lit(1).cast("long").alias("starts"))
    found = whole.select("key", F.expr(f"place div {2 * REACH}").alias("start"), F.expr(f"place % {2 * REACH}").alias("starts")).unionByName(single)
    found = tables.save("found", found)
    tables.drop("alike", "dictionary", "several", "suffixes", "shared")
    return found


def cut_text(text: bytes, starts: np.ndarray, length: int) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the strings at ``starts`` (rows of first start and
    number of starts), and the spans removed, as (start, end)."""
    spans: list[list[int]] = []
    for start, many in starts[np.argsort(starts[:, 0], kind="stable")].tolist():
        end = start + many - 1 + length
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    borders = [0, *(b for span in spans for b in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])), [(a, b) for a, b in spans]


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, result_col: str = "unrepeated"
) -> DataFrame:
    """Add ``result_col`` to ``docs``: the text without repeated strings
    (``text``; a character that loses some of its bytes goes too), the spans
    removed in bytes (``spans``), the bytes of the text as given
    (``n_bytes``), and the SHA-256 of the bytes that stay (``sha256``)."""
    tables = WorkingTables(docs.sparkSession, "repeats")
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    found = repeated_starts(docs.select(key.alias("key"), F.col(text_col).alias("text")), length, tables)
    starts = found.groupBy(F.col("key").alias("__key")).agg(F.collect_list(F.struct("start", "starts")).alias("__starts"))

    @F.pandas_udf("text string, spans array<struct<start:long,end:long>>, n_bytes long, sha256 string")
    def cut(texts: pd.Series, starts: pd.Series, many: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, count in zip(_as_bytes(texts), starts, many):
            kept, spans = text, []
            if first is not None:
                kept, spans = cut_text(text, np.stack([first, count], axis=1), length)
            rows.append((kept.decode(errors="ignore"), [{"start": a, "end": b} for a, b in spans], len(text), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["text", "spans", "n_bytes", "sha256"])

    joined = docs.withColumn("__key", key).join(starts, "__key", "left")
    return joined.withColumn(result_col, cut(F.col(text_col), F.col("__starts.start"), F.col("__starts.starts"))).drop("__key", "__starts")
