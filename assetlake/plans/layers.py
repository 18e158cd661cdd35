"""Bronze, silver and gold: how an enriched frame travels through the layers.

* bronze - storable names, nested values as JSON text, lineage columns; either
  a snapshot (rows and schema replaced) or a key-based upsert.
* silver - lineage dropped, columns typed by their names, one row per key.
* gold   - silver, optionally projected and renamed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame

from assetlake.operators.dedupe import dedupe_by_key
from assetlake.operators.schema import (
    add_lineage,
    cast_dates_by_name,
    cast_numbers_by_name,
    drop_lineage,
    nested_to_json,
    rename_columns,
    sanitize_columns,
    select_available,
    stringify_mixed,
)
from assetlake.plans.quality import duplicate_keys
from assetlake.sources.tables import Lake, WriteResult


def prepare_bronze(
    df: DataFrame,
    source_system: str,
    ingested_at: dt.datetime | None,
    mixed_columns: list[str] | None = None,
) -> DataFrame:
    """Sanitise names, store nested values as JSON text, stringify the named
    mixed-type columns, then add lineage (after sanitising, so the lineage
    columns keep their leading underscore)."""
    df = nested_to_json(sanitize_columns(df))
    if mixed_columns:
        df = stringify_mixed(df, mixed_columns)
    return add_lineage(df, source_system, ingested_at)


def bronze(
    lake: Lake,
    name: str,
    df: DataFrame,
    source_system: str,
    ingested_at: dt.datetime | None = None,
    allow_empty: bool = False,
    mixed_columns: list[str] | None = None,
) -> WriteResult:
    """Write a bronze snapshot; an empty frame keeps the old table (reported).
    ``mixed_columns`` change their type between records and are stored as text."""
    return lake.write_snapshot(prepare_bronze(df, source_system, ingested_at, mixed_columns), "bronze", name, allow_empty)


def bronze_upsert(
    lake: Lake,
    name: str,
    df: DataFrame,
    keys: list[str],
    source_system: str,
    ingested_at: dt.datetime | None = None,
    transform=None,
    in_parts: bool = False,
    mixed_columns: list[str] | None = None,
) -> WriteResult:
    """Merge a batch into a bronze table by key (created when absent).  With
    ``in_parts`` only the parts of the table that hold a changed key are written."""
    df = prepare_bronze(df, source_system, ingested_at, mixed_columns)
    return lake.merge_parts(df, "bronze", name, keys) if in_parts else lake.upsert(df, "bronze", name, keys, transform)


def refine(
    df: DataFrame,
    keys: list[str] | None,
    keep_ingestion_timestamp: bool = False,
    order: list[Column] | None = None,
    date_overrides: dict[str, bool] | None = None,
    number_overrides: dict[str, bool] | None = None,
) -> DataFrame:
    """The silver transform: drop lineage, cast dates, cast numbers, one row per key.

    All casts are one projection; the key deduplication is the only shuffle.
    """
    return dedupe_by_key(_typed(df, keep_ingestion_timestamp, date_overrides, number_overrides), keys, order)


def _typed(
    df: DataFrame,
    keep_ingestion_timestamp: bool = False,
    date_overrides: dict[str, bool] | None = None,
    number_overrides: dict[str, bool] | None = None,
) -> DataFrame:
    df = drop_lineage(df, keep_ingestion_timestamp)
    df = cast_dates_by_name(df, date_overrides)
    return cast_numbers_by_name(df, number_overrides)


def silver(lake: Lake, name: str, keys: list[str] | None, **options) -> WriteResult | None:
    """Refine bronze ``name`` into silver, replacing rows and schema.  Skipped
    (None) when the bronze table does not exist.

    Keys are looked through first, on their own: whole rows are only shuffled
    when a key repeats.
    """
    b = lake.read("bronze", name)
    if b is None:
        return None
    typed = _typed(b, **{k: v for k, v in options.items() if k != "order"})
    present = [k for k in keys or [] if k in typed.columns]
    if not present or not duplicate_keys(typed, present).isEmpty():
        typed = dedupe_by_key(typed, keys, options.get("order"))
    return lake.write_snapshot(typed, "silver", name, allow_empty=True)


def publish(
    df: DataFrame,
    columns: list[str] | None = None,
    renames: list[tuple[str, str]] | dict[str, str] | None = None,
    missing: list[str] | None = None,
) -> DataFrame:
    """The gold transform: keep the wanted columns that exist (missing ones are
    reported into ``missing``), then rename in sequence."""
    if columns:
        df = select_available(df, columns, missing)
    if renames:
        df = rename_columns(df, renames)
    return df


def gold(
    lake: Lake,
    name: str,
    columns: list[str] | None = None,
    renames: list[tuple[str, str]] | dict[str, str] | None = None,
    missing: list[str] | None = None,
) -> WriteResult | None:
    """Publish silver ``name`` to gold, replacing rows and schema."""
    s = lake.read("silver", name)
    if s is None:
        return None
    return lake.write_snapshot(publish(s, columns, renames, missing), "gold", name, allow_empty=True)
