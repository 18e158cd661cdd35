"""Packing of documents into training sequences by a grouping genetic algorithm.

Documents longer than a sequence are cut into full ones and a shorter first
piece.  Pieces are spread over islands of bounded size.  Each island breeds
complete packings of its pieces: a child takes whole well-filled sequences
from one parent, the other parent's sequences that these repeat are taken
apart, and the displaced pieces go where they fit best.  Between epochs the
best sequences migrate to the next island, which uses their make-up where it
has pieces of those lengths.

Pieces of equal length are interchangeable, so islands breed lengths only and
the pieces take their places at the end.

Defined results: a NULL or empty text is one piece holding the end mark alone;
repeated rows are packed once each; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlake.llm.byte_tokens import tokenizer_of
from assetlake.llm.working import WorkingTables

PIECE = "piece:int,start:long,length:long,ids_crc32:long"


@dataclass(frozen=True)
class Breeding:
    """Effort of the search; it never leaves a piece out."""

    island: int = 8_000
    population: int = 4
    generations: int = 6
    epochs: int = 2
    migrants: int = 200


def cut_lengths(count: int, capacity: int) -> list[int]:
    """Piece lengths of a document: full ones after a shorter first piece."""
    full, rest = divmod(count, capacity)
    return [rest] * (rest > 0) + [capacity] * full


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, capacity: int, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Tokens of each document, with ``end_id`` after the last, cut into pieces
    of at most ``capacity``; ``ids`` are little-endian 32-bit numbers."""
    columns = PIECE + ",ids:binary" * with_ids

    @F.pandas_udf(f"array<struct<{columns}>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = tokenizer_of(vocabulary)
        for texts in batches:
            found = []
            for text in texts:
                ids, start, rows = np.append(tokenizer.encode(text or ""), end_id).astype("<u4"), 0, []
                for number, length in enumerate(cut_lengths(len(ids), capacity)):
                    part = ids[start : start + length].tobytes()
                    row = {"piece": number, "start": start, "length": length, "ids_crc32": zlib.crc32(part)}
                    rows.append(row | {"ids": part} if with_ids else row)
                    start += length
                found.append(rows)
            yield pd.Series(found)

    return docs.select(F.col(id_col), pieces(F.col(text_col)).alias("pieces")).select(id_col, F.inline("pieces"))


class Sequences:
    """A packing of lengths into sequences, kept by the space each has left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []
        self.by_room: dict[int, list[list[int]]] = {}

    def add(self, lengths: list[int], room: int) -> None:
        if room not in self.by_room:
            insort(self.rooms, room)
            self.by_room[room] = []
        self.by_room[room].append(lengths)

    def best_fit(self, lengths: list[int]) -> None:
        """Put each length, longest first, where it leaves least space."""
        for length in sorted(lengths, reverse=True):
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                self.add([length], self.capacity - length)
                continue
            room = self.rooms[at]
            held = self.by_room[room]
            sequence = held.pop()
            if not held:
                del self.by_room[room], self.rooms[at]
            sequence.append(length)
            self.add(sequence, room - length)

    def listed(self) -> list[list[int]]:
        """All sequences, fullest first."""
        return [s for room in self.rooms for s in self.by_room[room]]


def pack(given: list[list[int]], lengths: Counter, capacity: int) -> list[list[int]]:
    """Take over the given sequences as far as their lengths are to be had,
    and fit in the others best."""
    left, packing = lengths.copy(), Sequences(capacity)
    for sequence in given:
        wanted = Counter(sequence)
        if all(left[n] >= k for n, k in wanted.items()):
            left.subtract(wanted)
            packing.add(list(sequence), capacity - sum(sequence))
    packing.best_fit(list(left.elements()))
    return packing.listed()


def breed(population: list[list[list[int]]], lengths: Counter, capacity: int, breeding: Breeding, random: np.random.Generator) -> list[list[list[int]]]:
    """Some generations of crossover; the best packing comes first."""
    least = -(-sum(n * k for n, k in lengths.items()) // capacity)
    population = sorted(population, key=len)
    for _ in range(breeding.generations):
        if len(population[0]) == least:
            break
        one, two = random.permutation(len(population))[:2]
        giver, taker = population[one], population[two]
        filled = [s for s in giver if sum(s) >= 0.995 * capacity]
        injected = [filled[k] for k in np.flatnonzero(random.random(len(filled)) < 0.5)]
        child = pack(injected + taker[: int(len(taker) * 0.9)], lengths, capacity)
        population = sorted([*population, child], key=len)[: breeding.population]
    return population


def first_packings(lengths: Counter, capacity: int, count: int, random: np.random.Generator) -> list[list[list[int]]]:
    """Best fit of everything, and best fits around randomly paired lengths."""
    found = [pack([], lengths, capacity)]
    for _ in range(count - 1):
        mixed = random.permutation(np.array(list(lengths.elements())))
        half = mixed[: len(mixed) // 2 * 2].reshape(-1, 2)
        found.append(pack([p for p in half.tolist() if 0.9 * capacity <= sum(p) <= capacity], lengths, capacity))
    return found


def pack_pieces(pieces: DataFrame, capacity: int, breeding: Breeding = Breeding()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    ``pieces`` is read several times and should be a stored table.
    """
    tables = WorkingTables(pieces.sparkSession, "packing")
    islands = max(1, -(-pieces.count() // breeding.island))
    spread = pieces.withColumn("island", F.pmod(F.xxhash64(*pieces.columns), F.lit(islands)).cast("int"))
    state = spread.groupBy("island", "length").count().groupBy("island").agg(F.collect_list(F.struct("length", "count")).alias("lengths"))
    state = state.select("island", "lengths", *[F.lit(None).cast("array<array<long>>").alias(c) for c in ("best", "arrived")])

    def evolve(epoch: int):
        @F.pandas_udf("array<array<long>>")
        def evolved(island: pd.Series, lengths: pd.Series, best: pd.Series, arrived: pd.Series) -> pd.Series:
            found = []
            for number, have, own, migrants in zip(island, lengths, best, arrived):
                random = np.random.default_rng([epoch, number])
                counts = Counter({int(x["length"]): int(x["count"]) for x in have})
                population = first_packings(counts, capacity, breeding.population, random)
                for given in (own, migrants):
                    if given is not None:
                        population.append(pack([s.tolist() for s in given], counts, capacity))
                found.append(breed(population, counts, capacity, breeding, random)[0])
            return pd.Series(found)

        return evolved("island", "lengths", "best", "arrived")

    for epoch in range(breeding.epochs):
        evolved = state.repartition(islands, "island").withColumn("best", evolve(epoch))
        state = tables.save(f"epoch-{epoch}", evolved)
        elite = state.select(F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.slice("best", 1, breeding.migrants).alias("arrived"))
        state = state.drop("arrived").join(elite, "island", "left").select("island", "lengths", "best", "arrived")

    places = state.select("island", F.posexplode("best").alias("number", "members")).select(
        "island",
        (F.col("island").cast("long") * (1 << 32) + F.col("number")).alias("sequence_id"),
        F.posexplode("members").alias("place", "length"),
        "members",
    )
    before = F.aggregate(F.slice("members", 1, F.col("place")), F.lit(0).cast("long"), lambda total, n: total + n)
    places = places.select("island", "length", "sequence_id", before.alias("offset"))
    return _take_places(spread, places)


def _take_places(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """Give the pieces of a length on an island the places of that length."""
    by_length = Window.partitionBy("island", "length")
    numbered = pieces.withColumn("turn", F.row_number().over(by_length.orderBy(*[c for c in pieces.columns if c not in ("island", "length")])))
    taken = places.withColumn("turn", F.row_number().over(by_length.orderBy("sequence_id", "offset")))
    return numbered.join(taken, ["island", "length", "turn"]).select(*[c for c in pieces.columns if c != "island"], "sequence_id", "offset")


def pack_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, breeding: Breeding = Breeding()
) -> DataFrame:
    """Where each piece of each document goes: ``(id_col, piece, start, length,
    ids_crc32, sequence_id, offset)``."""
    tables = WorkingTables(docs.sparkSession, "pieces")
    return pack_pieces(tables.save("pieces", token_pieces(docs, vocabulary, id_col, text_col, capacity, with_ids=False)), capacity, breeding)


def sequences(docs: DataFrame, places: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048) -> DataFrame:
    """The packed training sequences: ``(sequence_id, ids)``, ids as
    little-endian 32-bit numbers."""
    ids = token_pieces(docs, vocabulary, id_col, text_col, capacity)
    placed = ids.join(places.select(id_col, "piece", "ids_crc32", "sequence_id", "offset"), [id_col, "piece", "ids_crc32"])
    parts = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.aggregate("parts", F.lit(b""), lambda joined, p: F.concat(joined, p["ids"])).alias("ids"))
