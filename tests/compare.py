"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(export_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every export registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(export_dir, "crm_*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, con, sql: str) -> None:
    expected = con.execute(sql)
    expected_cols = [d[0] for d in expected.description]
    expected_rows = normalised(expected.fetchall())
    assert spark_df.columns == expected_cols
    actual_rows = normalised(spark_df.collect())
    if actual_rows != expected_rows:
        missing = [r for r in expected_rows if r not in actual_rows][:5]
        extra = [r for r in actual_rows if r not in expected_rows][:5]
        raise AssertionError(
            f"{len(actual_rows)} rows vs {len(expected_rows)} expected; missing {missing}; unexpected {extra}"
        )
