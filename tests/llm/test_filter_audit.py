"""Filter interactions against running every order over small invented rows."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from assetlake.llm import filter_audit

ROWS = [
    (1, "web", "short", "x"),
    (2, "web", "short", "x"),
    (3, "web", "LOUD AND LONG ENOUGH", "x"),
    (4, "web", "LOUD AND LONG ENOUGH", "x"),
    (4, "web", "LOUD AND LONG ENOUGH", "x"),
    (5, None, None, "x"),
    (6, "", "", "x"),
    (7, "book", "LOUD AND LONG ENOUGH", "x"),
    (8, "book", "long enough and quiet", "x"),
    (None, "book", "short", "x"),
]
FLAGS = [(1, 1), (4, 1), (4, 0), (5, None), (8, 1), (99, 1)]


def test_every_order_equals_running_it(spark):
    # The columns n, mask and digest have names that the operator uses itself.
    docs = spark.createDataFrame([(i, p, t, 1, 2, x) for i, p, t, x in ROWS], "doc_id long, source string, text string, n int, mask int, digest string")
    flags = spark.createDataFrame(FLAGS, "doc_id long, good int")
    text = F.coalesce("text", F.lit(""))
    checks = {"s": F.size(filter_audit.words(text)) < 3, "l": text.rlike("^[A-Z ]+$")}
    found = filter_audit.audit_filters(docs, checks, "c", F.col("source"), flags).collect()

    first = {}
    for number, _, body, _ in ROWS:
        if number is not None:
            first[body or ""] = min(number, first.get(body or "", number))
    parts = defaultdict(list)
    for number, part, body, _ in ROWS:
        body = body or ""
        failed = {"s"} if len(body.split()) < 3 else set()
        failed |= {"l"} if body and body.isupper() else set()
        failed |= {"c"} if number is not None and number > first[body] else set()
        parts[part or ""].append((failed, number in (1, 4, 8)))
    expected, taken = {}, Counter()
    for part, order in itertools.product(parts, map("".join, itertools.permutations("slc"))):
        left = parts[part]
        for step, name in enumerate(order, 1):
            gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
            taken[part, name] += len(gone)
            fails = sum(name in d[0] for d in parts[part])
            alone = sum(d[0] == {name} for d in parts[part])
            expected[part, order, step] = (len(left), len(gone), fails - len(gone), alone, sum(d[1] for d in gone))
    assert len(found) == len(expected)
    for row in found:
        key = row["part"], row["filter_order"], row["step"]
        assert (row["kept"], row["removed"], row["redundant"], row["unique_fails"], row["removed_good"]) == expected[key]
        assert row["shapley"] == taken[row["part"], row["filter_order"][row["step"] - 1]]


def test_intervals_cover_each_order_once():
    for mask in range(1, 32):
        ranks = sorted(r for m, _, low, high in filter_audit.removal_intervals(5) if m == mask for r in range(low, high))
        assert ranks == list(range(120))


def test_no_documents_and_too_many_filters(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert filter_audit.audit_filters(nothing, {"a": F.col("text").isNull()}, "b", F.lit("all")).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_filters(nothing, dict.fromkeys("abcdef", F.lit(True)), "g", F.lit("all"))
