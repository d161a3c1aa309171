"""Tables that a query writes: stored under the lake, equal to their definition, and safe to write again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.plans import dashboard
from ridelake.sources.landing import land_weather
from ridelake.sources.schemas import WEATHER_DOC_SCHEMA
from ridelake.sources.tables import conform, read_weather_json


def test_comparison_quarters_reach_the_scan(spark, medium, capsys):
    dashboard.monthly_comparison(spark, medium).explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.split("\n") if "PushedFilters" in line)
    assert "Or(" in pushed and "LessThan(tpep_pickup_datetime,2024-04-01T00:00)" in pushed


def test_landed_weather_keeps_undeclared_measures(spark, lake_root):
    docs = spark.sql("select '2024-01' month, named_struct('time', array('2024-01-01T00:00'), 'relative_humidity_2m', array(81.5D)) hourly")
    land_weather(docs, lake_root)
    back = read_weather_json(spark, lake_root, ["relative_humidity_2m"])
    assert back.select(F.col("hourly.relative_humidity_2m")).first()[0] == [81.5]
    assert conform(docs, WEATHER_DOC_SCHEMA).select("hourly.relative_humidity_2m").first()[0] == [81.5]
