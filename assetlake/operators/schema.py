"""Projection, naming and typing operators."""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from assetlake.functions.time import parse_utc

log = logging.getLogger(__name__)


def q(name: str) -> str:
    """Back-quote a column name for use in ``F.col`` (names may hold '&', ' ', '.')."""
    return "`" + name.replace("`", "``") + "`"


def available_columns(df: DataFrame, wanted: list[str]) -> tuple[list[str], list[str]]:
    """(present, missing): wanted names that exist, in wanted order without repeats,
    and those that do not exist.  Names match exactly."""
    existing = set(df.columns)
    present, missing, seen = [], [], set()
    for name in wanted:
        if name in seen:
            continue
        seen.add(name)
        (present if name in existing else missing).append(name)
    return present, missing


def select_available(df: DataFrame, wanted: list[str], report: list[str] | None = None) -> DataFrame:
    """Keep the wanted columns that exist, in wanted order, each once.

    Missing names are logged and appended to ``report`` when one is given.
    """
    present, missing = available_columns(df, wanted)
    if missing:
        log.warning("columns not available: %s", ", ".join(missing))
        if report is not None:
            report.extend(missing)
    return df.select(*[F.col(q(c)) for c in present])


def rename_columns(df: DataFrame, renames: list[tuple[str, str]] | dict[str, str]) -> DataFrame:
    """Rename in sequence; a name that is absent at its turn is ignored."""
    pairs = list(renames.items()) if isinstance(renames, dict) else list(renames)
    for old, new in pairs:
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


def copy_columns(df: DataFrame, copies: dict[str, str]) -> DataFrame:
    """Add ``target`` as a copy of ``source`` for each pair (conformed key names)."""
    return df.withColumns({target: F.col(q(source)) for source, target in copies.items()})


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Fill NULLs of each column with its default, adding the column when absent."""
    cols = {}
    for name, default in defaults.items():
        if name in df.columns:
            cols[name] = F.coalesce(F.col(q(name)), F.lit(default))
        else:
            cols[name] = F.lit(default)
    return df.withColumns(cols)


# Characters a column name may not hold in the layer tables.
_FORBIDDEN_NAME_CHARS = re.compile(r"[ ,;{}()\n\t=&]")


def sanitize_names(names: list[str]) -> list[str]:
    """Storable column names.

    Each space, tab, newline and , ; { } ( ) = & becomes '_', outer '_' are
    trimmed, and a name equal (ignoring case) to an earlier result gets the first
    suffix _1, _2, ... that makes it unique ignoring case.
    """
    out: list[str] = []
    taken: set[str] = set()
    for name in names:
        base = _FORBIDDEN_NAME_CHARS.sub("_", name).strip("_")
        candidate, n = base, 0
        while candidate.lower() in taken:
            n += 1
            candidate = f"{base}_{n}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out


def sanitize_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*sanitize_names(df.columns))


def _is_nested(t: DataType) -> bool:
    return isinstance(t, (StructType, MapType, ArrayType))


def nested_to_json(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Serialise struct, map and array columns as JSON text (NULL fields as null,
    a NULL value stays NULL)."""
    targets = [
        f.name
        for f in df.schema.fields
        if _is_nested(f.dataType) and (columns is None or f.name in columns)
    ]
    if not targets:
        return df
    return df.withColumns(
        {c: F.to_json(F.col(q(c)), {"ignoreNullFields": "false"}) for c in targets}
    )


#: Text that stands for a missing value once a mixed column is turned into text.
MIXED_MISSING_MARKERS = ("None", "nan")


def stringify_mixed(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn columns of different types into text.

    Text stays as it is, except that textual missing markers become NULL, and
    so does a number that is NaN.
    """
    kinds, cols = dict(df.dtypes), {}
    for c in columns:
        text = F.col(q(c)).cast("string")
        missing = F.isnan(F.col(q(c))) if kinds[c] in ("double", "float") else text.isin(*MIXED_MISSING_MARKERS)
        cols[c] = F.when(~missing, text)
    return df.withColumns(cols)


def add_lineage(df: DataFrame, source_system: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Add ``_ingestion_timestamp`` (the run's start, equal on every row) and
    ``_source_system``."""
    ts = F.lit(ingested_at).cast("timestamp") if ingested_at is not None else F.current_timestamp()
    return df.withColumns({"_ingestion_timestamp": ts, "_source_system": F.lit(source_system)})


def drop_lineage(df: DataFrame, keep_ingestion_timestamp: bool = False) -> DataFrame:
    drop = ["_source_system"] + ([] if keep_ingestion_timestamp else ["_ingestion_timestamp"])
    return df.drop(*drop)


def conform_to_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Align a batch to a target schema: target columns in target order, typed
    NULLs for missing ones, extra columns dropped.

    Casts are strict (ANSI): a value that cannot be cast stops the job instead of
    silently becoming NULL and overwriting a stored value.
    """
    existing = set(df.columns)
    cols = []
    for f in target.fields:
        if f.name in existing:
            cols.append(F.col(q(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with its fields as unprefixed top-level columns."""
    field_type = df.schema[column].dataType
    if isinstance(field_type, StringType):
        raise TypeError(f"{column} is text; parse it with from_json first")
    fields = [f.name for f in field_type.fields]
    out = []
    for name in df.columns:
        if name == column:
            out.extend(F.col(q(column)).getField(f).alias(f) for f in fields)
        else:
            out.append(F.col(q(name)))
    return df.select(*out)


_DATE_NAME = re.compile(r"date|_data_|^data_|_timestamp$")
_NUMBER_NAME = re.compile(
    r"cost|custo|price|valor|value|quantity|duration|days|power|potencia|latitude|longitude|_number_of_"
    r"|^number_of|^n_"
)
_NUMBER_VETO = re.compile(
    r"id|name|casenumber|card_number|serial_number|phone|email|postal|zip|cpe|nipc|country|currency"
    r"|contract|contrato|quote|productcode"
)


def date_like(name: str) -> bool:
    return bool(_DATE_NAME.search(name.lower()))


def measure_like(name: str) -> bool:
    lowered = name.lower()
    return bool(_NUMBER_NAME.search(lowered)) and not _NUMBER_VETO.search(lowered)


def cast_dates_by_name(df: DataFrame, overrides: dict[str, bool] | None = None) -> DataFrame:
    """Text and date columns with date-like names become UTC timestamps.

    A name is date-like when, lower-cased, it contains 'date' or '_data_', starts
    with 'data_' or ends with '_timestamp'.  Unparseable text gives NULL.
    ``overrides`` forces (True) or prevents (False) the cast per column.
    """
    overrides = overrides or {}
    cols = {}
    for f in df.schema.fields:
        wanted = overrides.get(f.name, date_like(f.name))
        if not wanted:
            continue
        if isinstance(f.dataType, StringType):
            cols[f.name] = parse_utc(F.col(q(f.name)))
        elif isinstance(f.dataType, (DateType, TimestampNTZType)):
            cols[f.name] = F.col(q(f.name)).cast(TimestampType())
    return df.withColumns(cols) if cols else df


def parse_decimal(text: Column) -> Column:
    """A plain decimal (sign, ASCII digits, at most one point) as a double; NULL
    for anything else, also where a cast would accept it ('7.4d', 'NaN', '1e3')."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), text.try_cast("double"))


def cast_numbers_by_name(df: DataFrame, overrides: dict[str, bool] | None = None) -> DataFrame:
    """Text and numeric columns with measure-like names become doubles, unless the
    name also looks like an identifier.  Text that is not a plain number gives
    NULL.  Timestamps and booleans are never turned into numbers."""
    overrides = overrides or {}
    cols = {}
    for f in df.schema.fields:
        wanted = overrides.get(f.name, measure_like(f.name))
        if not wanted or isinstance(f.dataType, BooleanType):
            continue
        if isinstance(f.dataType, StringType):
            cols[f.name] = parse_decimal(F.col(q(f.name)))
        elif isinstance(f.dataType, NumericType) and f.dataType.typeName() != "double":
            cols[f.name] = F.col(q(f.name)).cast("double")
    return df.withColumns(cols) if cols else df
