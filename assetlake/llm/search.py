"""Exact BM25 search over an inverted index in shards, with block-max pruning.

The index has a row per shard and word: the documents that hold the word, and
for each block of neighbouring documents what bounds the word's score there.  A
query runs in every shard.  Its words' bounds add up to the bound of a block;
the blocks with the highest bounds give a score to beat, and postings are read
and scored only in blocks that can reach it.  Bounds of long texts exclude hardly
any block, so long texts are scored many at a time by matrix products in single
precision, and the documents that can be among the best within its error are
scored exactly.  Scores use the word counts of the whole corpus, so the shards'
best documents merge into exactly those of an unpruned search.  What some shards
have is the score to beat in others.

Defined results: NULL and empty texts match nothing and ask nothing; documents
with equal scores are ranked by id; rows that repeat an id each count in the
corpus's statistics, and the id is found once, with its best row's score; rows
without an id are not found; an empty index or query set gives an empty result.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlake.llm.working import WorkingTables

WORD = re.compile(r"[^\W_]+")
#: Characters of text in one shard of the index.
SHARD = 12_000_000
#: Neighbouring documents that share a bound.
BLOCK = 64
#: BM25's saturation of repeated words and its weight of document length.
K1, B = 1.2, 0.75
#: Words of queries held by every task at once, at 8 bytes each; more are answered in turns.
QUERY_WORDS = 2_000_000
#: Postings of its words in a shard from which a query counts as long.
LONG = 10_000
#: Numbers in a matrix of words or of queries by documents.
CELLS = 8_000_000
#: Words held by less than this share of a shard's documents are added posting by posting.
FREQUENT = 1 / 32
#: Stands for a shard's list of documents in the place of a word.
DOCUMENTS = ""
#: What the index holds of a word in a shard, or of the shard's documents: numbers as bytes.
POSTINGS = {"places": np.int32, "counts": np.int32, "blocks": np.int32, "sizes": np.int32, "most": np.int32, "least": np.float64, "ids": np.int64, "lengths": np.int32}


@dataclass(frozen=True)
class Corpus:
    """What scores need to know of all documents."""

    documents: int
    mean_length: float


def _held(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A row of bytes for each stretch of the numbers between two bounds."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * numbers.itemsize).astype(np.int32)), pa.py_buffer(numbers)])


def _told(column: pd.Series, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column's bytes, and where those of each row begin."""
    held = pa.array(column, pa.large_binary())
    held = held.combine_chunks() if isinstance(held, pa.ChunkedArray) else held
    _, ends, data = held.buffers()
    ends = np.frombuffer(ends, np.int64, len(held) + 1, held.offset * 8)
    size = np.dtype(kind).itemsize
    return np.frombuffer(data or b"", kind, (ends[-1] - ends[0]) // size, ends[0]), (ends - ends[0]) // size


def index_shard(ids: list[int], texts: list[str | None], block: int = BLOCK) -> Iterator[pa.Table]:
    """The shard's documents in order of id, then its words.

    A word has the ``places`` of the documents that hold it and its ``counts``
    there.  Of each of its ``blocks`` it has how many of these documents lie in
    it (``sizes``), the greatest count (``most``) and the least length per count
    (``least``), which bound the score whatever the corpus's mean length is.
    """
    order = sorted(range(len(ids)), key=lambda k: ids[k])
    parted = [pa.array(WORD.findall((texts[k] or "").lower()), pa.string()) for k in order]
    lengths = np.array([len(p) for p in parted], dtype=np.int32)
    coded = pa.chunked_array(parted, pa.string()).combine_chunks().dictionary_encode()
    lookup = coded.dictionary
    pairs = coded.indices.to_numpy().astype(np.int64) * len(ids) + np.repeat(np.arange(len(ids)), lengths)
    del parted, coded
    pairs, counts = np.unique(pairs, return_counts=True)
    words, places = (x.astype(np.int32) for x in np.divmod(pairs, len(ids)))
    del pairs
    starts = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (places[1:] // block != places[:-1] // block))[: len(words)])
    sizes = np.diff(np.append(starts, len(words)))
    most, least = (f.reduceat(x, starts) if len(starts) else x for f, x in ((np.maximum, counts), (np.minimum, lengths[places] / counts)))
    # The documents come first and hold no postings; words hold no documents.
    first, first_block = (np.append(0, np.searchsorted(w, np.arange(len(lookup) + 1))) for w in (words, words[starts]))
    own = np.append(0, np.full(len(lookup) + 1, len(ids)))
    spans = {
        "places": (places, first), "counts": (counts, first), "blocks": (places[starts] // block, first_block), "sizes": (sizes, first_block),
        "most": (most, first_block), "least": (least, first_block), "ids": (np.array(ids, dtype=np.int64)[order], own), "lengths": (lengths, own),
    }
    total = np.append(0, np.cumsum(counts))
    found = {"word": pa.concat_arrays([pa.array([DOCUMENTS]), lookup]), "files": np.diff(first), "times": np.diff(total[first])}
    table = pa.table(found | {c: _held(numbers.astype(POSTINGS[c]), bounds) for c, (numbers, bounds) in spans.items()})
    yield from (table.slice(start, 20_000) for start in range(0, len(table), 20_000))


def _packed(parts: list[pa.Table], shard: int) -> pd.DataFrame:
    """Rows of the index; their bytes stay in Arrow's buffers."""
    rows = pa.concat_tables(parts).to_pandas(types_mapper=pd.ArrowDtype)
    rows.insert(0, "shard", shard)
    return rows


def build_index(docs: DataFrame, tables: WorkingTables, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(shard, word, files, times)`` and ``POSTINGS`` over every word of every document."""

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[pd.DataFrame]:
            for part in index_shard(ids, texts):
                yield _packed([part], TaskContext.get().partitionId() * 100_000 + number)

        ids, texts, size, number = [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids.append(doc_id)
                texts.append(text)
                size += len(text or "")
                if size >= SHARD:
                    yield from rows()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield from rows()

    told = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    return tables.save("index", told.mapInPandas(indexed, "shard long, word string, files long, times long, " + ", ".join(f"{c} binary" for c in POSTINGS)))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Shard:
    """A shard's postings of some words, ready to be asked."""

    def __init__(self, rows: pd.DataFrame, mean_length: float, block: int = BLOCK):
        """``rows`` of the index with a ``number`` for each word."""
        rows = rows.sort_values("number")
        told = {c: _told(rows[c], kind) for c, kind in POSTINGS.items()}
        flat = {c: numbers for c, (numbers, _) in told.items()}
        self.numbers, self.block = rows["number"].to_numpy(np.int64), block
        self.ids, self.places, self.counts = flat["ids"], flat["places"], flat["counts"]
        self.first_of_id = np.flatnonzero(np.append(True, self.ids[1:] != self.ids[:-1]))
        self.norms = K1 * (1 - B + B * flat["lengths"] / mean_length)
        self.blocks, self.sizes = flat["blocks"], flat["sizes"].astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.highest = (K1 + 1) / (1 + K1 * (1 - B) / flat["most"] + K1 * B * flat["least"] / mean_length)
        self.first_block, self.first = told["blocks"][1], told["places"][1]

    def _scores(self, entries: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, float]:
        """Each id's score by the postings of some blocks, and the score that
        the best ``most`` reach."""
        sizes = self.sizes[entries]
        at = _ranges(self.starts[entries], sizes)
        places, counts = self.places[at], self.counts[at]
        scores = np.repeat(weights, sizes) * (counts * (K1 + 1) / (counts + self.norms[places]))
        totals = np.maximum.reduceat(np.bincount(places, scores, len(self.ids)), self.first_of_id)
        return totals, np.partition(totals, -most)[-most] if len(totals) > most else 0.0

    def _held(self, numbers: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the words that the shard holds, and their weights."""
        rows = np.searchsorted(self.numbers, numbers)
        there = self.numbers[np.minimum(rows, len(self.numbers) - 1)] == numbers
        return rows[there], weights[there]

    def best_of_each(self, queries: list[tuple[np.ndarray, np.ndarray]], most: int, least: np.ndarray | None = None) -> Iterator[tuple[int, list[tuple[int, float]]]]:
        """The place of each query, given as numbers and weights of its words, with its ``most`` best documents.

        Documents that score below a query's ``least`` may be left out.
        """
        long = []
        least = np.zeros(len(queries)) if least is None else least
        for place, (numbers, weights) in enumerate(queries):
            rows, held = self._held(numbers, weights)
            if (self.first[rows + 1] - self.first[rows]).sum() >= LONG:
                long.append((place, rows, held))
            else:
                yield place, self.best(numbers, weights, most, least[place])
        if long:
            yield from self._best_of_long(long, most, least)

    def _best_of_long(self, queries: list[tuple[int, np.ndarray, np.ndarray]], most: int, least: np.ndarray) -> Iterator[tuple[int, list[tuple[int, float]]]]:
        documents, files = len(self.ids), np.diff(self.first)
        word = np.repeat(np.arange(len(files), dtype=np.int32), files)
        parts = self.counts * (K1 + 1) / (self.counts + self.norms[self.places])
        frequent = np.argsort(-files, kind="stable")[: min(CELLS // documents, int((files >= FREQUENT * documents).sum()))]
        column = np.full(len(files), -1)
        column[frequent] = np.arange(len(frequent))
        matrix = np.zeros((len(frequent), documents), dtype=np.float32)
        for row, at in enumerate(frequent):
            held = slice(self.first[at], self.first[at + 1])
            matrix[row, self.places[held]] = parts[held]
        # The same postings by document, to score single documents.
        order = np.argsort(self.places, kind="stable")
        own_words, own_parts = word[order], parts[order]
        own = np.bincount(self.places, minlength=documents)
        own_first = np.cumsum(own) - own
        # All terms are positive, so the relative error of a sum is bounded by their number.
        error = (2 * len(frequent) + 16) * float(np.finfo(np.float32).eps)
        weight = np.zeros(len(files))
        step = min(256, max(1, CELLS // 4 // documents))
        for start in range(0, len(queries), step):
            some = queries[start : start + step]
            asked = np.zeros((len(some), len(frequent)), dtype=np.float32)
            query = np.repeat(np.arange(len(some)), [len(rows) for _, rows, _ in some])
            rows, weights = (np.concatenate([q[k] for q in some]) for k in (1, 2))
            dense = column[rows] >= 0
            asked[query[dense], column[rows[dense]]] = weights[dense]
            scores = asked @ matrix
            query, rows, weights = query[~dense], rows[~dense], weights[~dense]
            at = _ranges(self.first[rows], files[rows])
            rare = np.bincount(np.repeat(query * documents, files[rows]) + self.places[at], np.repeat(weights, files[rows]) * parts[at], scores.size)
            scores += rare.reshape(scores.shape)
            by_id = scores if len(self.first_of_id) == documents else np.maximum.reduceat(scores, self.first_of_id, axis=1)
            to_beat = least[[place for place, _, _ in some]] * (1 - error)
            many = np.flatnonzero((by_id >= to_beat[:, None]).sum(axis=1) > most)
            if len(many):
                to_beat[many] = np.maximum(to_beat[many], np.partition(by_id[many], -most, axis=1)[:, -most] * (1 - error))
            reached = (scores >= to_beat[:, None]) & (scores > 0)
            for at in np.flatnonzero(reached.any(axis=1)):
                (place, rows, weights), near = some[at], np.flatnonzero(reached[at])
                weight[rows] = weights
                at = _ranges(own_first[near], own[near])
                totals = np.bincount(np.repeat(np.arange(len(near)), own[near]), weight[own_words[at]] * own_parts[at], len(near))
                weight[rows] = 0
                found: dict[int, float] = {}
                for k in np.lexsort((self.ids[near], -totals)):
                    if len(found) == most:
                        break
                    found.setdefault(int(self.ids[near[k]]), float(totals[k]))
                yield place, list(found.items())

    def best(self, numbers: np.ndarray, weights: np.ndarray, most: int, least: float = 0.0) -> list[tuple[int, float]]:
        """The ``most`` best documents for weighted words, given by number; those
        that score below ``least`` may be left out."""
        rows, weights = self._held(numbers, weights)
        if not len(rows):
            return []
        sizes = self.first_block[rows + 1] - self.first_block[rows]
        entries, weights = _ranges(self.first_block[rows], sizes), np.repeat(weights, sizes)
        blocks = self.blocks[entries]
        bounds = np.bincount(blocks, weights * self.highest[entries], -(-len(self.ids) // self.block))
        if bounds.max() < least * (1 - 1e-9):
            return []
        wanted = np.zeros(len(bounds), dtype=bool)
        wanted[np.argsort(-bounds, kind="stable")[:most]] = True
        chosen = wanted[blocks]
        totals, to_beat = self._scores(entries[chosen], weights[chosen], most)
        reach = wanted | ((bounds >= max(to_beat, least) * (1 - 1e-9)) & (bounds > 0))
        if reach.sum() > wanted.sum():
            chosen = reach[blocks]
            totals, to_beat = self._scores(entries[chosen], weights[chosen], most)
        ids, found = self.ids[self.first_of_id], np.flatnonzero((totals >= to_beat) & (totals > 0))
        order = found[np.lexsort((ids[found], -totals[found]))][:most]
        return list(zip(ids[order].tolist(), totals[order].tolist()))


class Best:
    """The best documents found so far for each of many queries."""

    def __init__(self, queries: int, most: int):
        self.most, self.least = most, np.zeros(queries)
        self.ids = np.zeros((queries, most), dtype=np.int64)
        self.scores = np.zeros((queries, most))

    def add(self, place: int, found: list[tuple[int, float]]) -> None:
        """Take in what another shard has for a query; an id keeps its best score."""
        held = self.scores[place] > 0
        best = dict(zip(self.ids[place][held].tolist(), self.scores[place][held].tolist()))
        for doc_id, score in found:
            best[doc_id] = max(score, best.get(doc_id, 0.0))
        first = sorted(best.items(), key=lambda hit: (-hit[1], hit[0]))[: self.most]
        self.ids[place, : len(first)], self.scores[place, : len(first)] = zip(*first)
        self.least[place] = self.scores[place, -1]

    def rows(self, queries: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(queries), 1_000):
            part = slice(start, start + 1_000)
            place, rank = np.nonzero(self.scores[part] > 0)
            yield pa.RecordBatch.from_pydict({"query": queries[part][place], "id": self.ids[part][place, rank], "score": self.scores[part][place, rank]})


def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """The rows of one shard after the other, from batches in order of shard."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shards = batch["shard"].to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for start, end in zip(bounds, bounds[1:]):
            if held and start < end and held[-1]["shard"][0].as_py() != shards[start]:
                yield pa.Table.from_batches(held).to_pandas(types_mapper=pd.ArrowDtype)
                held = []
            if start < end:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held).to_pandas(types_mapper=pd.ArrowDtype)


def ask(index: DataFrame, corpus: Corpus, terms: DataFrame, most: int, tables: WorkingTables, turn: int) -> DataFrame:
    """The best documents for a bounded block of queries, given as rows of
    (query, word, weight), in each of several parts of the index.

    A task goes through the shards of a part one by one.  What it has found so far
    is the score to beat in the next, and only the best of all its shards leave it.
    """
    spark = index.sparkSession
    weighed = terms.groupBy("word").agg(F.max("weight").alias("weight"))
    words = tables.save(f"words-{turn}", weighed.withColumn("number", F.monotonically_increasing_id()))
    # Only numbers reach the driver; the block's size bounds them and the words.
    numbered = terms.select("query", "word").join(F.broadcast(words.select("word", "number")), "word")
    told = numbered.groupBy("query").agg(F.sort_array(F.collect_list("number")).alias("numbers")).toArrow()
    first = np.append(0, np.cumsum(pc.list_value_length(told["numbers"]).to_numpy()))
    asked = spark.sparkContext.broadcast((told["query"].to_numpy(), first, pc.list_flatten(told["numbers"]).to_numpy()))
    del told

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, first, numbers = asked.value
        best = Best(len(queries), most)
        for rows in by_shard(batches):
            shard = Shard(rows, corpus.mean_length)
            weights = rows["weight"].to_numpy(np.float64)[np.minimum(np.searchsorted(shard.numbers, numbers), len(rows) - 1)]
            for place, hits in shard.best_of_each([(numbers[a:b], weights[a:b]) for a, b in zip(first, first[1:])], most, best.least):
                if hits:
                    best.add(place, hits)
        yield from best.rows(queries)

    # Shards are of similar size, so dealing them out in turn keeps all cores busy to the end.
    shards = sorted(r["shard"] for r in index.where(F.col("word") == DOCUMENTS).select("shard").collect())
    parts = max(1, min(len(shards), 2 * spark.sparkContext.defaultParallelism))
    dealt = spark.createDataFrame([(shard, k % parts) for k, shard in enumerate(shards)], "shard long, part int")
    wanted = words.unionByName(spark.createDataFrame([(DOCUMENTS, 0.0, -1)], "word string, weight double, number long"))
    held = index.join(F.broadcast(wanted), "word").join(F.broadcast(dealt), "shard").select("part", "shard", "number", "weight", *POSTINGS)
    return held.repartitionById(parts, "part").sortWithinPartitions("shard", "number").drop("part").mapInArrow(answered, "query long, id long, score double")


def weighted_words(queries: DataFrame, frequencies: DataFrame, corpus: Corpus) -> DataFrame:
    """``(query, word, weight)``: every distinct word of each text."""

    def parted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, text in zip(batch["query"], batch["text"]):
                if found := sorted(set(WORD.findall((text or "").lower()))):
                    yield pd.DataFrame({"query": query, "word": found})

    terms = queries.mapInPandas(parted, "query long, word string")
    weight = F.log(1 + (corpus.documents - F.col("files") + 0.5) / (F.col("files") + 0.5))
    return terms.join(frequencies, "word").select("query", "word", weight.alias("weight"))


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = 10) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``most`` best documents for each
    text in ``queries``, asked for by all its distinct words."""
    tables = WorkingTables(docs.sparkSession, "search")
    index = build_index(docs, tables, id_col, text_col)
    frequencies = index.where(F.col("word") != DOCUMENTS).groupBy("word").agg(F.sum("files").alias("files"), F.sum("times").alias("times"))
    frequencies = tables.save("frequencies", frequencies)
    count, total = docs.count(), frequencies.agg(F.sum("times")).first()[0]
    corpus = Corpus(count, (total or 1) / max(count, 1))
    told = queries.select(F.col(id_col).cast("long").alias("query"), F.col(text_col).alias("text")).where("query is not null").dropDuplicates(["query"])
    terms = tables.save("terms", weighted_words(told, frequencies, corpus))
    turns = -(-terms.count() // QUERY_WORDS)
    found = [docs.sparkSession.createDataFrame([], "query long, id long, score double")]
    for turn in range(turns):
        block = terms.where(F.pmod(F.xxhash64("query"), F.lit(turns)) == turn)
        found.append(tables.save(f"answers-{turn}", ask(index, corpus, block, most, tables, turn)))
    merged = functools.reduce(DataFrame.unionByName, found).groupBy("query", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= most).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("doc_id"), "score"
    )
