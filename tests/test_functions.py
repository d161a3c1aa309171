"""Column helpers: exact half-up rounding, labels, number parsing and UTC dates."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ridelake.functions import labels
from ridelake.functions.numbers import read_decimal
from ridelake.functions.rounding import mean_half_up, round_half_up, sum_half_up
from ridelake.functions.time import epoch_to_utc_date, utc_date


def _half_up(values):
    exact = sum(Decimal(repr(v)) for v in values) / len(values)
    return float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_mean_rounds_ties_up_from_the_exact_value(spark):
    groups = {"a": [1.005], "b": [2.675], "c": [0.125], "d": [1.0, 1.01], "e": [-1.005], "f": [0.1, 0.2, 0.3, 0.4]}
    rows = [(k, v) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: r.m for r in df.groupBy("k").agg(mean_half_up("x").alias("m")).collect()}
    assert got == {k: _half_up(vs) for k, vs in groups.items()}
    assert got["a"] == 1.01 and got["b"] == 2.68 and got["c"] == 0.13 and got["e"] == -1.01


def test_sum_and_row_rounding(spark):
    df = spark.createDataFrame([(0.105,), (0.1,), (None,)], "x double")
    assert df.agg(sum_half_up("x")).first()[0] == 0.21
    assert [r[0] for r in df.select(round_half_up(F.col("x"))).collect()] == [0.11, 0.1, None]


def test_mean_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.agg(mean_half_up("x")).first()[0] is None


def test_weather_labels_at_boundaries(spark):
    df = spark.createDataFrame(
        [(0.0, -0.01), (0.01, 0.0), (5.0, 4.99), (5.01, 5.0), (None, 15.0), (12.0, None)], "p double, t double"
    )
    out = df.select(
        labels.weather_condition(F.col("p")).alias("w"), labels.temp_category(F.col("t")).alias("c")
    ).collect()
    assert [(r.w, r.c) for r in out] == [
        ("Sec", "Gel"),
        ("Pluie légère", "Froid"),
        ("Pluie légère", "Froid"),
        ("Pluie forte", "Frais"),
        ("Sec", "Doux"),
        ("Pluie forte", "Doux"),
    ]
    unknown = df.select(labels.weather_condition(F.col("p"), "n/a").alias("w")).collect()
    assert unknown[4].w == "n/a"


def test_month_labels(spark):
    df = spark.createDataFrame([(1,), (3,), (4,), (12,)], "m int")
    assert [r[0] for r in df.select(labels.month_label(F.col("m"))).collect()] == ["Jan", "Mar", None, None]
    four = df.select(labels.month_label(F.col("m"), labels.MONTH_LABELS)).collect()
    assert [r[0] for r in four] == ["Jan", "Mar", "Avr", None]


def test_read_decimal_accepts_plain_numbers_only(spark):
    texts = ["23.15", " 7 ", "\t1e2\n", "-0.5", ".5", "n/a", "NaN", "inf", "1d", "0x10", "", None, "12,5", "1_0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(read_decimal(F.col("t"))).collect()]
    assert got == [23.15, 7.0, 100.0, -0.5, 0.5, None, None, None, None, None, None, None, None, None]


def test_utc_dates_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1736035200.5,)], "s double").select(
            F.timestamp_seconds("s").alias("ts"), "s"
        )
        row = df.select(utc_date(F.col("ts")).alias("a"), epoch_to_utc_date(F.col("s")).alias("b")).first()
        assert row.a == dt.date(2025, 1, 5) and row.b == dt.date(2025, 1, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
