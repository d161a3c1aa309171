"""Weather documents: flattening ragged arrays, rejects, daily aggregates and the summary."""

from __future__ import annotations

import datetime as dt

import pytest

from ridelake.operators import weather
from ridelake.sources.schemas import WEATHER_DOC_SCHEMA


def doc(month, time, temp, precip, wind, code):
    return (month, None, None, None, None, None, None, None if time is None and temp is None else (time, temp, precip, wind, code))


def docs(spark, rows):
    return spark.createDataFrame(rows, WEATHER_DOC_SCHEMA)


def test_short_arrays_pad_with_null_and_drop_the_hour(spark):
    df = docs(
        spark,
        [
            doc(
                "2024-07",
                ["2024-07-01T00:00", "2024-07-01T01:00", "2024-07-01T02:00"],
                [20.0, 21.0, 22.0],
                [0.0, 0.5],
                [5.0, 6.0, 7.0],
                [1, None, 3],
            )
        ],
    )
    flat = weather.flatten_hourly(df).collect()
    assert [(r.position, r.precipitation, r.weathercode) for r in flat] == [(0, 0.0, 1), (1, 0.5, None), (2, None, 3)]
    hours = weather.weather_hours(df).collect()
    assert [r.datetime for r in hours] == ["2024-07-01T00:00"]
    assert hours[0].date == dt.date(2024, 7, 1)


def test_rejects_reasons(spark):
    df = docs(
        spark,
        [
            doc("2024-05", ["not-a-time", "", "2024-05-01T02:00", "2024-05-01T03:00"], [1.0, 1.0, None, 1.0], [0.0] * 4, [1.0] * 4, [0] * 4),
            doc("2024-10", None, None, None, None, None),
            doc("2025-05", [], [], [], [], []),
        ],
    )
    got = sorted(weather.weather_rejects(df).collect(), key=lambda r: (r.month, r.position if r.position is not None else -1))
    assert [(r.month, r.position, r.reason) for r in got] == [
        ("2024-05", 0, "bad_time"),
        ("2024-05", 1, "bad_time"),
        ("2024-05", 2, "null_value"),
        ("2024-10", None, "no_data"),
    ]
    assert weather.weather_hours(df).count() == 1


def test_repeated_hours_count_twice(spark):
    one = doc("2024-01", ["2024-01-01T00:00"], [1.25], [1.0], [10.0], [0])
    df = docs(spark, [one, ("2024-01-b",) + one[1:]])
    daily = weather.weather_daily(weather.weather_hours(df)).first()
    assert daily.total_precip_mm == 2.0 and daily.avg_temp_c == 1.25


def test_flat_input_passes_through_and_other_input_fails(spark):
    flat = spark.createDataFrame(
        [("2024-01-01T00:00", 1.0, 0.0, 3.0, 2)],
        "datetime string, temperature_2m double, precipitation double, windspeed_10m double, weathercode bigint",
    )
    assert weather.weather_hours(flat).first().date == dt.date(2024, 1, 1)
    with pytest.raises(ValueError):
        weather.weather_hours(spark.createDataFrame([(1,)], "x int"))


def test_summary_omits_absent_measures(spark):
    df = spark.createDataFrame([(1.0,), (2.0,)], "precipitation double")
    out = weather.weather_summary(df)
    assert out.columns == ["total_precipitation_mm", "records_count"]
    assert tuple(out.first()) == (3.0, 2)


def test_views_expose_tables_to_sql(spark):
    from ridelake.sources.tables import register_views

    hours = spark.createDataFrame([("2024-01-01", 2.0), ("2024-01-01", 4.0)], "date string, temperature_2m double")
    register_views({"weather": hours})
    assert spark.sql("SELECT avg(temperature_2m) FROM weather").first()[0] == 3.0
