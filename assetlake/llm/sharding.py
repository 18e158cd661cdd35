"""Shards of equal row counts on a consistent-hash ring with bounded loads.

Documents and virtual nodes of the shards are hashed onto one ring.  A
document belongs to the next node clockwise; if that node's shard is full, it
goes on to the next one whose shard is not.  Capacities add up to the number
of documents, so no two shards differ by more than one row.

The ring has a fixed number of cells.  Documents are only counted per cell,
the walk round the ring places those counts, and each document finds its place
by its rank in its cell.  The walk sees as many numbers as there are cells,
however large the table is.

Defined results: a NULL text has no bytes; a NULL id is hashed like any other;
repeated rows take a place each; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlake.llm.working import WorkingTables

#: Cells of the ring; a cell's documents are ranked in one task.
CELLS = 4_096
#: Places of each shard on the ring.
VIRTUAL_NODES = 64
#: Bytes that a stored row takes beside its text.
ROW_BYTES = 16


def ring_of(shards: int) -> dict[int, list[int]]:
    """Shards with a virtual node in each cell, in the order they are met."""
    nodes = sorted(
        (int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big"), shard)
        for shard in range(shards)
        for node in range(VIRTUAL_NODES)
    )
    ring = defaultdict(list)
    for position, shard in nodes:
        ring[position * CELLS >> 64].append(shard)
    return ring


def walk(counts: dict[int, int], shards: int) -> list[dict[str, int]]:
    """Places for the documents counted per cell.

    Each entry sends those ranked ``low`` to ``high`` in a cell to a shard,
    where they fill the slots from ``slot`` on.
    """
    least, more = divmod(sum(counts.values()), shards)
    room = [least + (shard < more) for shard in range(shards)]
    filled, waiting, places = [0] * shards, deque(), []
    ring = ring_of(shards)
    for lap in range(2):
        for cell in range(CELLS):
            if lap == 0 and counts.get(cell):
                waiting.append((cell, 0, counts[cell]))
            for shard in ring.get(cell, ()):
                while waiting and filled[shard] < room[shard]:
                    own, low, high = waiting.popleft()
                    end = min(high, low + room[shard] - filled[shard])
                    places.append({"cell": own, "low": low, "high": end, "shard": shard, "slot": filled[shard]})
                    filled[shard] += end - low
                    if end < high:
                        waiting.appendleft((own, end, high))
    return places


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)`` per row: its bytes, the
    checksum of its text, its shard and its place there, from 0 without gaps."""
    tables = WorkingTables(docs.sparkSession, "shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    position = F.xxhash64("id", "text_crc32", "size")
    placed = tables.save("rows", rows.withColumns({"position": position, "cell": F.pmod(position, F.lit(CELLS)).cast("int")}))

    counts = {row["cell"]: row["count"] for row in placed.groupBy("cell").count().toLocalIterator()}
    listed = F.from_json(F.lit(json.dumps(walk(counts, shards))), "array<struct<cell:int,low:long,high:long,shard:int,slot:long>>")
    places = docs.sparkSession.range(1).select(F.inline(listed))

    rank = F.row_number().over(Window.partitionBy("cell").orderBy("position", "id", "size", "text_crc32")) - 1
    ranked = placed.withColumn("rank", rank)
    taken = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    return (
        ranked.join(F.broadcast(places.withColumnRenamed("cell", "of_cell")), (F.col("cell") == F.col("of_cell")) & taken)
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("low")).alias("slot"))
    )
