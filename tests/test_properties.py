"""Laws checked on generated inputs."""

from __future__ import annotations

import unicodedata
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assetlake.functions.text import normalize_place
from assetlake.operators.joins import lookup_name
from assetlake.operators.schema import sanitize_names
from assetlake.sources.tables import Lake

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
rows = st.lists(st.tuples(keys, st.text(alphabet="xyz", max_size=3)), max_size=8)


@given(st.lists(st.text(alphabet="aA b;(x)&=_", min_size=1, max_size=6), min_size=1, max_size=12))
def test_sanitized_names_are_unique_ignoring_case(names):
    out = sanitize_names(names)
    assert len({n.lower() for n in out}) == len(out)
    assert not any(ch in n for n in out for ch in " ,;{}()=&\t\n")


@SLOW
@given(st.lists(st.text(alphabet="ÁáÉéÍçÇñÑ /\t abcXYZ", max_size=12), min_size=1, max_size=10))
def test_normalize_place_laws(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "v string")
    once = df.select(normalize_place(F.col("v")).alias("v"))
    twice = once.select(normalize_place(F.col("v")).alias("v"))
    got = [r.v for r in once.collect()]
    assert sorted(got) == sorted(r.v for r in twice.collect())
    for v in got:
        assert v == v.lower() and "/" not in v and v == v.strip(" ") and "  " not in v
        assert not any(unicodedata.combining(ch) for ch in v)


@SLOW
@given(rows, st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.text(alphabet="xyz", max_size=3)), max_size=4))
def test_lookup_keeps_row_count(spark, left, dim):
    dim = list({k: v for k, v in dim}.items())
    df = spark.createDataFrame(left, "fk string, v string")
    d = spark.createDataFrame(dim, "Id string, Name string")
    assert lookup_name(df, "fk", d, "label", "NA").count() == len(left)


@SLOW
@given(rows, rows)
def test_upsert_is_idempotent_and_matches_model(spark, target, source):
    seen, src = set(), []
    for k, v in source:
        if k is None or k not in seen:
            src.append((k, v))
            seen.add(k)
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    tag = uuid.uuid4().hex[:8]
    lake = Lake(spark, root=f"{root}/prop_{tag}", prefix=f"p{tag}_")
    lake.write_snapshot(spark.createDataFrame(target, "k string, v string"), "bronze", "t", allow_empty=True)
    source_df = spark.createDataFrame(src, "k string, v string")
    lake.upsert(source_df, "bronze", "t", ["k"])
    first = sorted(lake.read("bronze", "t").collect(), key=str)
    lake.upsert(source_df.where("k IS NOT NULL"), "bronze", "t", ["k"])
    second = sorted(lake.read("bronze", "t").collect(), key=str)
    replaced = {k for k, _ in src if k is not None}
    model = [r for r in target if r[0] is None or r[0] not in replaced] + src
    assert [tuple(r) for r in first] == sorted(model, key=str)
    assert first == second
