"""Text clean-up expressions: place names, phones, station codes, symptom classes.

All of them are built-in Column expressions evaluated inside whole-stage
codegen, except the rare values whose compatibility decomposition expands one
character into several (ligatures, Hangul syllables, squared CJK words): those
values alone are handed to an Arrow-batched pandas UDF for exact folding.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _folded(text: str) -> str:
    """NFKD decomposition with combining marks removed (the exact definition)."""
    return "".join(ch for ch in unicodedata.normalize("NFKD", text) if not unicodedata.combining(ch))


def _ranges_class(code_points: list[int]) -> str:
    """A Java regex character class covering the given code points."""
    parts, start, prev = [], None, None
    for cp in code_points:
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            parts.append((start, prev))
            start = prev = cp
    if start is not None:
        parts.append((start, prev))
    body = "".join(
        f"\\x{{{a:04X}}}" if a == b else f"\\x{{{a:04X}}}-\\x{{{b:04X}}}" for a, b in parts
    )
    return f"[{body}]"


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, str]:
    """Derive the folding tables from the Unicode database of this Python.

    Returns (matching, replacement, multi_class): ``translate(matching,
    replacement)`` maps every character whose folded form is one character
    and deletes those whose folded form is empty (combining marks);
    ``multi_class`` matches characters that fold to several characters.
    """
    match, repl, deleted, multi = [], [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = _folded(ch)
        if folded == ch:
            continue
        if len(folded) == 1:
            match.append(ch)
            repl.append(folded)
        elif not folded:
            deleted.append(ch)
        else:
            multi.append(cp)
    return "".join(match) + "".join(deleted), "".join(repl), _ranges_class(multi)


@F.pandas_udf(StringType())
def _fold_exact(values: pd.Series) -> pd.Series:
    return values.map(lambda s: None if s is None else _folded(s))


# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_accents(col: Column) -> Column:
    """Compatibility-decompose (NFKD) and drop combining marks: 'Álava' -> 'Alava'."""
    matching, replacement, multi_class = _fold_tables()
    fast = F.translate(col, matching, replacement)
    # Only values holding a multi-character decomposition reach Python.
    rare = F.when(col.rlike(multi_class), col)
    return F.coalesce(_fold_exact(rare), fast)


# Python's str-pattern \s also matches the information separators U+001C-U+001F.
_WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"


def normalize_place(col: Column) -> Column:
    """Place name for matching: text after the last '/', accents folded, lower case,
    white-space runs collapsed to one space, trimmed.  NULL stays NULL."""
    tail = F.substring_index(col, "/", -1)
    lowered = F.lower(fold_accents(tail))
    return F.trim(F.regexp_replace(lowered, _WHITESPACE_RUN, " "))


def normalize_place_value(text: str | None) -> str | None:
    """``normalize_place`` for a constant on the driver (e.g. a lookup default)."""
    if text is None:
        return None
    tail = text.rsplit("/", 1)[-1]
    return re.sub(r"[\s\x1c-\x1f]+", " ", _folded(tail).lower()).strip(" ")


#: Textual missing markers that phone clean-up turns into NULL.
PHONE_MISSING_MARKERS = ("nan", "None")


def clean_phone(col: Column) -> Column:
    """Drop spaces, '-', '(' and ')' from a phone; 'nan'/'None' become NULL."""
    cleaned = F.translate(col, " -()", "")
    return F.when(~cleaned.isin(*PHONE_MISSING_MARKERS), cleaned)


def first_match(col: Column, patterns: tuple[str, ...]) -> Column:
    """First match of the first pattern that matches anywhere in the text, else NULL."""
    return F.coalesce(*[F.regexp_substr(col, F.lit(p)) for p in patterns])


def classify_text(col: Column, rules, default: str) -> Column:
    """Classify lower-cased text by the first rule that holds.

    ``rules`` is a sequence of ``(label, substrings, regexes)``; a rule holds when
    the text contains any substring or matches any regex.  NULL text is ''.
    """
    text = F.lower(F.coalesce(col, F.lit("")))
    expr = None
    for label, substrings, regexes in rules:
        cond = None
        for s in substrings:
            c = text.contains(s)
            cond = c if cond is None else cond | c
        for r in regexes:
            c = text.rlike(r)
            cond = c if cond is None else cond | c
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
