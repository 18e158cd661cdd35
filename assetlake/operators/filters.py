"""Row filters: scope predicates, optional lists, periods and change marks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlake.functions.time import parse_utc, timestamp_lit, utc_date
from assetlake.operators.schema import q

#: Marker for a scope test that only requires a non-NULL value.
NOT_NULL = object()


def filter_scope(df: DataFrame, conditions: dict[str, object]) -> DataFrame:
    """Conjunction of exact tests: a value means '=', a list or tuple 'IN',
    ``NOT_NULL`` 'IS NOT NULL'.  NULL never passes."""
    cond = F.lit(True)
    for column, value in conditions.items():
        c = F.col(q(column))
        if value is NOT_NULL:
            cond = cond & c.isNotNull()
        elif isinstance(value, (list, tuple, set, frozenset)):
            cond = cond & c.isin(*value)
        else:
            cond = cond & (c == F.lit(value))
    return df.where(cond)


def filter_optional_in(df: DataFrame, lists: dict[str, list | None]) -> DataFrame:
    """Keep rows whose column is in its list; an empty or missing list, or an
    absent column, filters nothing."""
    for column, values in lists.items():
        if values and column in df.columns:
            df = df.where(F.col(q(column)).isin(*values))
    return df


def filter_period(df: DataFrame, column: str, start: dt.date, end: dt.date) -> DataFrame:
    """Keep rows whose time text falls on a UTC date within [start, end]; NULL or
    unparseable text is dropped.  An absent column disables the filter."""
    if column not in df.columns:
        return df
    day = utc_date(parse_utc(F.col(q(column))))
    return df.where(day.between(F.lit(start), F.lit(end)))


def changed_since(df: DataFrame, column: str, mark: dt.datetime | str | None) -> DataFrame:
    """Keep rows modified at or after ``mark`` (equality kept).  No mark, or no
    such column, keeps every row; an unparseable time is dropped."""
    if mark is None or column not in df.columns:
        return df
    return df.where(parse_utc(F.col(q(column))) >= timestamp_lit(mark))
