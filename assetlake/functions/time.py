"""Time parsing and calendar-day arithmetic, in the session's UTC zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Date-only text, or a date and time of day with an offset; parsing alone would
#: also take '10:30' for a time of today and '2024' for its first day.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?))?\z"
#: A time of day without seconds, which the parser does not take before an offset.
NO_SECONDS = r"^(.{10}[T ]\d{2}:\d{2})(?=[Z+-])"


def parse_utc(col: Column) -> Column:
    """ISO text with an offset ('2026-03-01T10:00:00.000+0000') or date-only text
    (UTC midnight) to a timestamp; NULL, '' and junk give NULL, never an error."""
    return F.when(col.rlike(ISO_TIME), F.try_to_timestamp(F.regexp_replace(col, NO_SECONDS, "$1:00")))


def utc_date(col: Column) -> Column:
    """Calendar date of an instant in the session zone (UTC)."""
    return F.to_date(col)


def days_held(start: Column, end: Column, as_of: dt.date) -> Column:
    """Whole calendar days from ``start`` to ``end`` (or ``as_of`` when ``end`` is
    NULL): midnights crossed, not 24-hour spans.  No start gives 0; negative
    values stay.  Both arguments are timestamps."""
    end_day = F.coalesce(utc_date(end), F.lit(as_of))
    return F.coalesce(F.datediff(end_day, utc_date(start)), F.lit(0))


def timestamp_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal that does not depend on the Python process's zone.

    Naive datetimes are taken as UTC; text is ISO text as Spark writes it.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.astimezone(dt.timezone.utc).isoformat()
    return F.lit(value).cast("timestamp")
