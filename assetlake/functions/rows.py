"""Per-row rules over several columns."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def row_null_count(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Number of missing cells among ``columns`` (default: all) of a row.

    NaN counts as missing in floating columns; '' does not; a NULL struct counts
    once, a struct with NULL fields does not count.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else list(types)
    terms = []
    for name in names:
        c = F.col(f"`{name}`")
        missing = c.isNull()
        if isinstance(types.get(name), (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        terms.append(missing.cast("long"))
    return reduce(operator.add, terms, F.lit(0).cast("long"))


def first_agreeing_code(primary: Column, secondary: Column, name: Column) -> Column:
    """Choose a code from three candidates: agreement first, then availability.

    P = Q gives P; P = N gives P; N = Q gives Q; else the first non-NULL of
    Q, P, N.  Comparisons with NULL never hold.
    """
    return (
        F.when(primary == secondary, primary)
        .when(primary == name, primary)
        .when(name == secondary, secondary)
        .otherwise(F.coalesce(secondary, primary, name))
    )


def party_while_open(status: Column, contact: Column, owner: Column, closed: tuple[str, ...], missing: str) -> Column:
    """The contact while the record is open (NULL status is open) and has one, else the owner."""
    is_closed = F.coalesce(status.isin(*closed), F.lit(False))
    return F.when(~is_closed & (contact != F.lit(missing)), contact).otherwise(owner)


def by_status(status: Column, statuses: tuple[str, ...], when_in: Column, otherwise: Column) -> Column:
    """``when_in`` for the listed statuses, ``otherwise`` for others and NULL."""
    return F.when(status.isin(*statuses), when_in).otherwise(otherwise)
