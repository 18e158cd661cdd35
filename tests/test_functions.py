"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from assetlake.functions.rows import first_agreeing_code, party_while_open, row_null_count
from assetlake.functions.text import classify_text, clean_phone, normalize_place, normalize_place_value
from assetlake.functions.time import days_held, parse_utc
from assetlake.plans import rules
from assetlake.plans.tables import station_code
from assetlake.operators.joins import map_values


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_normalize_place_and_region(spark):
    names = [" Setúbal ", "Araba/Álava", "Coruña, A", "Vila   Real", "Porto ", "Lisboa\t", "LISBOA", None, "",
             "Portugal/Lisboa", "ﬁnisterre", "Castelló"]
    df = map_values(
        one_column(spark, names).withColumn("n", normalize_place(F.col("v"))), "n", rules.region_map(), "lote", "bigint"
    )
    got = {r["v"]: (r["n"], r["lote"]) for r in df.collect()}
    assert got[" Setúbal "] == ("setubal", 8)
    assert got["Araba/Álava"] == ("alava", 105)
    assert got["Coruña, A"] == ("coruna, a", 101)
    assert got["Vila   Real"] == ("vila real", 2)
    assert got["Porto "] == ("porto", 2)
    assert got["Lisboa\t"] == ("lisboa", 7)
    assert got["LISBOA"] == ("lisboa", 7)
    assert got[None] == (None, None)
    assert got[""] == ("", None)
    assert got["Portugal/Lisboa"] == ("lisboa", 7)
    assert got["ﬁnisterre"] == ("finisterre", None)
    assert got["Castelló"] == ("castello", 115)
    for value, (normalised, _) in got.items():
        assert normalised == normalize_place_value(value)


def test_normalize_place_is_idempotent(spark):
    names = ["Ávila  /  Cáceres ", "ÉVORA", "São Miguel", "x/y/z"]
    once = one_column(spark, names).select(normalize_place(F.col("v")).alias("v"))
    twice = once.select(normalize_place(F.col("v")).alias("v"))
    assert sorted(r.v for r in once.collect()) == sorted(r.v for r in twice.collect())


def test_clean_phone(spark):
    df = one_column(spark, ["+351 (21) 000-111", "21.000", "None", "nan", None, "", "ext. 12"])
    got = [r.c for r in df.select(clean_phone(F.col("v")).alias("c")).collect()]
    assert got == ["+35121000111", "21.000", None, None, None, "", "ext.12"]


def test_station_code(spark):
    names = ["ES*VLTA12345*1 / ABCD-LSB-00012", "x ES*VLTA12345*1", "LSB-00012", "es*vlta12345", None, "ÁBCD-ÇSB-00012"]
    got = [r.c for r in one_column(spark, names).select(station_code(F.col("v")).alias("c")).collect()]
    assert got == ["ABCD-LSB-00012", "ES*VLTA12345*1", None, None, None, "ÁBCD-ÇSB-00012"]


def test_classify_symptom(spark):
    labels = ["Cabo preso e danificado", "OUT-OF-ORDER", "Carregamento offline", "nao rearma", None, "Não rearma", "Sem comunicação"]
    expr = classify_text(F.col("v"), rules.SYMPTOM_RULES, rules.SYMPTOM_DEFAULT)
    got = [r.c for r in one_column(spark, labels).select(expr.alias("c")).collect()]
    assert got == ["cabo preso", "fora de serviço", "problema no carregamento", "outro", "outro",
                   "disjuntor não rearma", "offline"]


def test_first_agreeing_code(spark):
    rows = [("a", "b", "a"), ("a", "b", "c"), ("a", None, "c"), (None, None, "c"), (None, None, None), ("a", "c", "c")]
    df = spark.createDataFrame(rows, "p string, q string, n string")
    got = [r.t for r in df.select(first_agreeing_code(F.col("p"), F.col("q"), F.col("n")).alias("t")).collect()]
    assert got == ["a", "b", "a", "c", None, "c"]


def test_party_while_open(spark):
    rows = [(None, "contact", "owner"), ("RESOLVIDO", "contact", "owner"), ("EM_ANALISE", "NA", "owner"), ("EM_ANALISE", "c", "o")]
    df = spark.createDataFrame(rows, "s string, c string, o string")
    expr = party_while_open(F.col("s"), F.col("c"), F.col("o"), rules.CLOSED_STATUSES, "NA")
    assert [r.p for r in df.select(expr.alias("p")).collect()] == ["contact", "owner", "owner", "c"]


def test_parse_utc_and_days(spark):
    rows = [
        ("2024-03-01T23:59:00.000+0000", "2024-03-02T00:01:00.000+0000"),
        ("2024-03-01T10:00:00.000+0100", None),
        ("2024-03-01", "2024-02-27T10:00:00.000+0000"),
        ("31/02/2024", "2024-03-02"),
        ("", "n/a"),
        ("2024-13-01", None),
    ]
    df = spark.createDataFrame(rows, "a string, b string")
    out = df.select(
        parse_utc(F.col("a")).alias("a"),
        days_held(parse_utc(F.col("a")), parse_utc(F.col("b")), dt.date(2024, 3, 5)).alias("d"),
    ).collect()
    assert out[0].a == dt.datetime(2024, 3, 1, 23, 59)
    assert out[1].a == dt.datetime(2024, 3, 1, 9, 0)
    assert out[2].a == dt.datetime(2024, 3, 1)
    assert [r.a for r in out[3:]] == [None, None, None]
    assert [r.d for r in out] == [1, 4, -3, 0, 0, 0]


def test_row_null_count(spark):
    rows = [("x", float("nan"), None, ""), (None, 1.0, (None, None), None)]
    df = spark.createDataFrame(rows, "a string, b double, s struct<lat: double, lon: double>, c string")
    assert [r.n for r in df.select(row_null_count(df).alias("n")).collect()] == [2, 2]


@pytest.mark.parametrize("value,expected", [("NA", "na"), (" A/B ", "b"), (None, None)])
def test_normalize_place_value(value, expected):
    assert normalize_place_value(value) == expected


def test_only_whole_times_and_plain_decimals_are_typed(spark):
    from assetlake.functions.time import parse_utc
    from assetlake.operators.schema import parse_decimal

    texts = ["2024-01-01T10:00Z", "2024-1-5", " 2024-01-05", "2024-01-05\n", "7.4\n", "10:30", "2024", "2024-13-01", "31/02/2024", "", "2026-03-01", "2026-03-01T10:00:00.000+0000", "7.4d", "NaN", "1e3", "-7.4", ".5", "1,5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_utc(F.col("t")).alias("time"), parse_decimal(F.col("t")).alias("n"))
    found = {r["t"]: (r["time"], r["n"]) for r in rows.collect()}
    assert {t for t, (time, _) in found.items() if time} == {"2024-01-01T10:00Z", "2026-03-01", "2026-03-01T10:00:00.000+0000"}
    assert found["2024-01-01T10:00Z"][0] == dt.datetime(2024, 1, 1, 10)
    assert {t: n for t, (_, n) in found.items() if n is not None} == {"2024": 2024.0, "-7.4": -7.4, ".5": 0.5}


def test_folding_covers_all_of_unicode(spark):
    from assetlake.functions.text import normalize_place

    row = spark.createDataFrame([("\U0001D40Bisboa",)], "t string").select(normalize_place(F.col("t")).alias("t")).first()
    assert row["t"] == "lisboa"
