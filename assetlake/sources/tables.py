"""Layer tables of the lake: scans, snapshots and key-based upserts.

A lake is a root folder on shared storage plus three catalog databases
(``bronze``, ``silver``, ``gold``, optionally prefixed).  Every table is an
external Parquet table with two storage slots, ``<root>/<layer>/<name>/a``
and ``.../b``.  Writes follow write-audit-publish:

1. the new version is written in full to the slot that is not published, so
   readers of the published version go on reading it (this is also what lets a
   merge read the table it replaces);
2. it is audited there (an empty result can be refused) with a cheap scan of
   the written files, not a second computation;
3. it is published by appending one row to the lake's publication log and
   pointing the catalog table at that slot.

A run that stops before step 3 leaves the published version untouched and is
simply run again; one that stops after the log row is re-pointed on the next
use.  Storage is bounded by two versions per table, and every version is
written once.

A table that grows by merges can be kept in parts by key hash.  Each part then
has slots and a log of its own, and a merge writes only the parts that hold a
changed key; the files of all others stay as they are.
"""

from __future__ import annotations

import logging
import threading
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from assetlake.operators.schema import conform_to_schema, q
from assetlake.session import checkpoint_dir, warehouse_dir

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
SLOTS = ("a", "b")
#: Up to so many rows, a merge sends its source's keys to every executor (at some
#: 100 bytes each), so that the table's unchanged rows stay where they are read.
SENT_KEYS = 2_000_000
#: Every run writes the wide incident and work-order tables in three layers, so their
#: files are packed tighter than by default, at the level that costs least time.
PACKED = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
_PARTS_SCHEMA = "layer STRING, table_name STRING, parts INT, part INT, slot STRING, version BIGINT, published_at TIMESTAMP"
_PUBLICATIONS_SCHEMA = "layer STRING, table_name STRING, slot STRING, version BIGINT, published_at TIMESTAMP"


def _all_nullable(t: DataType) -> DataType:
    """The same type with every field nullable, as Parquet files declare them."""
    if isinstance(t, StructType):
        return StructType([StructField(f.name, _all_nullable(f.dataType), True) for f in t.fields])
    if isinstance(t, ArrayType):
        return ArrayType(_all_nullable(t.elementType), True)
    if isinstance(t, MapType):
        return MapType(_all_nullable(t.keyType), _all_nullable(t.valueType), True)
    return t


def read_if_written(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """A control table, or None if nothing was ever written there; any other
    read error is raised, for it says nothing about what is stored."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _without_keys_of(target: DataFrame, source: DataFrame, keys: list[str]) -> tuple[DataFrame, bool]:
    """The rows of ``target`` that a stored source does not replace, and whether they
    stay where they are read: keys are sent to every executor unless they are many."""
    found, few = source.select(*[F.col(q(k)) for k in keys]), source.count() <= SENT_KEYS
    return target.join(F.broadcast(found) if few else found, keys, "left_anti"), few


@dataclass
class WriteResult:
    layer: str
    table_name: str
    action: str  # 'written', 'merged', 'skipped_empty'

    @property
    def skipped(self) -> bool:
        return self.action == "skipped_empty"


class Lake:
    """Names, locations and publication state of the layer tables under one root."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = (root or f"{warehouse_dir(spark)}/assetlake").rstrip("/")
        self.prefix = prefix
        #: Optional callable(event, layer, name) told about each completed write
        #: step ('written': new version stored, not yet visible; 'published';
        #: 'merged'); used for progress reporting and to rehearse stops.
        self.on_event = None
        self._published: dict[tuple[str, str], tuple[str, int]] | None = None
        #: Tables in parts: how many there are, and each one's (slot, version).
        self._parts: dict[tuple[str, str], tuple[int, dict[int, tuple[str, int]]]] | None = None
        self._attached: set[tuple[str, str]] = set()
        self._databases: set[str] = set()
        self._lock = threading.RLock()

    def _event(self, event: str, layer: str, name: str) -> None:
        if self.on_event is not None:
            self.on_event(event, layer, name)

    # -- naming -------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{q(self.database(layer))}.{q(name)}"

    def location(self, layer: str, name: str, slot: str) -> str:
        return f"{self.root}/{layer}/{name}/{slot}"

    def control_location(self, name: str) -> str:
        return f"{self.root}/_control/{name}"

    def ensure_database(self, layer: str) -> None:
        """Create the layer database when absent."""
        with self._lock:
            if layer in self._databases:
                return
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {q(self.database(layer))} LOCATION '{self.root}/{layer}'"
            )
            self._databases.add(layer)

    # -- publication state --------------------------------------------------
    def _publications(self) -> dict[tuple[str, str], tuple[str, int]]:
        """Published (slot, version) per table, read from the log once per lake object."""
        with self._lock:
            if self._published is None:
                log_df = read_if_written(self.spark, _PUBLICATIONS_SCHEMA, f"{self.control_location('publications')}/*/*")
                latest = [] if log_df is None else (
                    log_df.groupBy("layer", "table_name")
                    .agg(F.max_by(F.struct("slot", "version"), "version").alias("v"))
                    .collect()
                )
                self._published = {(r["layer"], r["table_name"]): (r["v"]["slot"], r["v"]["version"]) for r in latest}
            return self._published

    def _attach(self, layer: str, name: str, slot: str, schema=None) -> None:
        """Point the catalog table at a slot; the schema is read from the files
        unless the caller knows it.  A table whose columns stay the same only
        moves, so readers find it at any time."""
        self.ensure_database(layer)
        table, path = f"{self.database(layer)}.{name}", self.location(layer, name, slot)
        schema = schema or self.spark.read.parquet(path).schema
        exists = self.spark.catalog.tableExists(table)
        if exists and self.spark.table(self.qualified(layer, name)).schema == schema:
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, name)} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, name)}")
            self.spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
        with self._lock:
            self._attached.add((layer, name))

    # -- tables in parts ----------------------------------------------------
    def _parted(self, layer: str, name: str) -> tuple[int, dict[int, tuple[str, int]]] | None:
        """How many parts a table has and which slots they are read from."""
        with self._lock:
            if self._parts is None:
                self._parts = {}
                log_df = read_if_written(self.spark, _PARTS_SCHEMA, f"{self.control_location('parts')}/*/*")
                if log_df is not None:
                    latest = log_df.groupBy("layer", "table_name", "part").agg(F.max_by(F.struct("parts", "slot", "version"), "version").alias("v"))
                    for r in latest.collect():
                        known = self._parts.setdefault((r["layer"], r["table_name"]), (r["v"]["parts"], {}))
                        known[1][r["part"]] = (r["v"]["slot"], r["v"]["version"])
            return self._parts.get((layer, name))

    def _part_location(self, layer: str, name: str, part: int, slot: str) -> str:
        return f"{self.root}/{layer}/{name}/parts/__slot={slot}/__part={part}"

    def _attach_parts(self, layer: str, name: str, moved: set[int], schema: StructType | None = None) -> None:
        """Point the catalog table's partitions at their published slots."""
        self.ensure_database(layer)
        table, (_, slots) = self.qualified(layer, name), self._parted(layer, name)
        if (layer, name) not in self._attached:
            schema = schema or self.spark.read.parquet(self._part_location(layer, name, *next((p, s) for p, (s, _) in slots.items()))).schema
            columns = ", ".join(f"{q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(f"CREATE TABLE {table} ({columns}, __part INT) USING parquet PARTITIONED BY (__part) LOCATION '{self.root}/{layer}/{name}/parts'")
            moved = set()
        known = {int(r["partition"].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        place = {p: f"'{self._part_location(layer, name, p, slot)}'" for p, (slot, _) in slots.items()}
        if added := [f"PARTITION (__part={p}) LOCATION {place[p]}" for p in slots if p not in known]:
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
        for part in sorted(moved & known):
            self.spark.sql(f"ALTER TABLE {table} PARTITION (__part={part}) SET LOCATION {place[part]}")
        self.spark.catalog.refreshTable(table)
        with self._lock:
            self._attached.add((layer, name))

    def merge_parts(self, source: DataFrame, layer: str, name: str, keys: list[str], parts: int = 16) -> WriteResult:
        """The merge of :meth:`upsert` for a table in ``parts`` parts by key hash.

        Only parts that hold a key of the source are read and written.  The first
        merge creates the table, or takes over one that was kept whole, and decides
        how many parts it has; a part should hold what a few tasks can write.
        """
        known = self._parted(layer, name)
        count, slots = known or (parts, {})
        if known:
            self.exists(layer, name)
            target = self.spark.table(self.qualified(layer, name))
            source = conform_to_schema(source, target.drop("__part").schema)
        elif self.exists(layer, name):
            whole = self.spark.table(self.qualified(layer, name))
            source = conform_to_schema(source, whole.schema)
            source = whole.join(source.select(*keys), keys, "left_anti").unionByName(source)
            with self._lock:
                self._attached.discard((layer, name))
        schema = _all_nullable(source.schema)
        part = F.pmod(F.xxhash64(*[F.col(q(k)) for k in keys]), F.lit(count)).cast("int")
        merged = source.withColumn("__part", part)
        rows = merged.hint("rebalance", "__part")
        if known:
            checkpoint_dir(self.spark, f"{self.root}/_checkpoints")
            merged = merged.checkpoint()  # asked for its parts, then for its rows
            touched = sorted(r["__part"] for r in merged.select("__part").distinct().collect())
            if not touched:
                log.warning("skipping merge into %s.%s: no source rows", self.database(layer), name)
                return WriteResult(layer, name, "skipped_empty")
            kept, in_place = _without_keys_of(target.where(F.col("__part").isin(touched)), merged, keys)
            # Stored rows are read part by part, so only the source's are dealt to their parts.
            rows = kept.unionByName(merged.hint("rebalance", "__part")) if in_place else kept.unionByName(merged).hint("rebalance", "__part")
        other = [SLOTS[1] if slots.get(p, ("",))[0] == SLOTS[0] else SLOTS[0] for p in range(count)]
        slot = F.element_at(F.array(*map(F.lit, other)), F.col("__part") + 1)
        base = f"{self.root}/{layer}/{name}/parts"
        writer = rows.withColumn("__slot", slot).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("__slot", "__part").options(**PACKED).parquet(base)
        self._event("written", layer, name)
        if not known:
            written = self.spark.read.parquet(base).select("__part").distinct() if not source.isEmpty() else None
            touched = sorted(r["__part"] for r in written.collect()) if written is not None else []
            if not touched:
                return self.write_snapshot(source, layer, name)
        new = {p: (other[p], slots.get(p, ("", 0))[1] + 1) for p in touched}
        entries = self.spark.createDataFrame([(layer, name, count, p, s, v) for p, (s, v) in new.items()], _PARTS_SCHEMA.rsplit(",", 1)[0])
        entries.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.control_location('parts')}/{layer}/{name}")
        with self._lock:
            self._parts[layer, name] = (count, slots | new)
        self._event("published", layer, name)
        self._attach_parts(layer, name, set(touched), schema)
        self._event("merged", layer, name)
        return WriteResult(layer, name, "merged" if known else "written")

    # -- reading ------------------------------------------------------------
    def exists(self, layer: str, name: str) -> bool:
        """Whether the table has a published version; the catalog entry is
        (re)attached to it on first use in this lake object."""
        with self._lock:
            if self._parted(layer, name):
                if (layer, name) not in self._attached:
                    self._attach_parts(layer, name, set())
                return True
            published = self._publications().get((layer, name))
            if published is None:
                return False
            if (layer, name) not in self._attached:
                self._attach(layer, name, published[0])
            return True

    def read(self, layer: str, name: str) -> DataFrame | None:
        """The published table, or None (logged as a skipped step) when it does not exist."""
        if not self.exists(layer, name):
            log.warning("skipping %s.%s: table does not exist", self.database(layer), name)
            return None
        table = self.spark.table(self.qualified(layer, name))
        return table.drop("__part") if self._parted(layer, name) else table

    def previous(self, layer: str, name: str) -> DataFrame | None:
        """The version published before the present one, or None if there is none.
        It stays readable until the table is written again."""
        with self._lock:
            published = self._publications().get((layer, name))
        if published is None or published[1] < 2:
            return None
        return self.spark.read.parquet(self.location(layer, name, SLOTS[1 - SLOTS.index(published[0])]))

    # -- writing ------------------------------------------------------------
    def _publish(self, df: DataFrame, layer: str, name: str, allow_empty: bool) -> WriteResult:
        if self._parted(layer, name):
            raise ValueError(f"{self.database(layer)}.{name} is kept in parts; rows can only be merged into it")
        with self._lock:
            current = self._publications().get((layer, name))
        slot = SLOTS[1] if current is not None and current[0] == SLOTS[0] else SLOTS[0]
        path = self.location(layer, name, slot)
        df.write.mode("overwrite").options(**PACKED).parquet(path)
        self._event("written", layer, name)
        if current is not None and not allow_empty and self.spark.read.parquet(path).isEmpty():
            log.warning("skipping write of %s.%s: input is empty", self.database(layer), name)
            return WriteResult(layer, name, "skipped_empty")
        version = 1 if current is None else current[1] + 1
        # Each table has its own log folder, so concurrent publications of
        # different tables never share a commit directory.
        entry = self.spark.range(1).select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.lit(slot).alias("slot"),
            F.lit(version).cast("bigint").alias("version"),
            F.current_timestamp().alias("published_at"),
        )
        entry.write.mode("append").parquet(f"{self.control_location('publications')}/{layer}/{name}")
        with self._lock:
            self._publications()[(layer, name)] = (slot, version)
            self._attached.discard((layer, name))
        self._event("published", layer, name)
        self._attach(layer, name, slot, _all_nullable(df.schema))
        return WriteResult(layer, name, "written")

    def write_snapshot(self, df: DataFrame, layer: str, name: str, allow_empty: bool = False) -> WriteResult:
        """Replace the table's rows and schema.

        An empty input leaves an existing table as it is and reports the skip,
        unless ``allow_empty``; a table that does not exist yet is published
        even when empty, so its readers find it.
        """
        return self._publish(df, layer, name, allow_empty)

    def upsert(self, source: DataFrame, layer: str, name: str, keys: list[str], transform=None) -> WriteResult:
        """Type-1 merge by ``keys``: source rows replace target rows of the same key
        whole, new keys are inserted, nothing is deleted.  NULL keys never match.

        The table is created from the source when absent; an empty source is
        skipped unless there is a ``transform``.  The source is aligned to the target schema first (missing
        columns NULL, extra ones dropped, a failed cast stops the merge).  The
        caller reduces the source to one row per key.  ``transform``, when
        given, derives columns over the whole merged table (for example values
        that depend on other rows) before it is stored.  The merged table is
        written once, to the unpublished slot, while the published one is read.
        A table in parts is merged by :meth:`merge_parts`.
        """
        if transform is None and self._parted(layer, name):
            return self.merge_parts(source, layer, name, keys)
        if not self.exists(layer, name):
            return self.write_snapshot(transform(source) if transform else source, layer, name)
        target = self.spark.table(self.qualified(layer, name))
        source = conform_to_schema(source, target.schema).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if transform is None and source.isEmpty():
                log.warning("skipping merge into %s.%s: no source rows", self.database(layer), name)
                return WriteResult(layer, name, "skipped_empty")
            kept, _ = _without_keys_of(target, source, keys)
            merged = kept.select(*[F.col(q(c)) for c in target.columns]).unionByName(source)
            if transform is not None:
                merged = transform(merged).select(*[F.col(q(c)) for c in target.columns])
            self._publish(merged, layer, name, allow_empty=True)
        finally:
            source.unpersist()
        self._event("merged", layer, name)
        return WriteResult(layer, name, "merged")

    # -- counts -------------------------------------------------------------
    def row_count(self, layer: str, name: str) -> int | None:
        df = self.read(layer, name)
        return None if df is None else df.count()
