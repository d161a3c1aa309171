"""Catching up on months, days that a late file changes, and the forecast from past months."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.operators import forecast, trips
from ridelake.plans import batch
from ridelake.plans.inputs import Inputs
from tests.compare import assert_same_rows
from tests.conftest import data_folder, duck_views


def test_only_days_of_earlier_months_are_restated(spark):
    day = lambda text: dt.date.fromisoformat(text)
    rows = [("2024-03", day("2024-02-29"), 1.005), ("2024-03", day("2024-02-29"), 2.0), ("2024-03", day("2024-03-01"), 5.0), ("2024-02", day("2024-03-01"), 5.0), ("2024-04", day("2024-02-29"), 7.0)]
    found = trips.restated_days(spark.createDataFrame(rows, "source_month string, pickup_date date, fare_amount double")).collect()
    assert sorted(map(tuple, found)) == [("2024-03", day("2024-02-29"), 2, 3.01), ("2024-04", day("2024-02-29"), 1, 7.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_is_about_as_good_as_the_better_mean(spark, scale):
    folder = data_folder(scale)
    rows = batch.zone_demand_forecast(spark, folder).collect()
    assert_same_rows([tuple(r)[:3] for r in rows], duck_views(folder).execute(batch.ZONE_DEMAND_SQL).fetchall())
    days = Inputs(spark, folder, date_to=dt.date(2025, 2, 28)).mart_trips().groupBy("PULocationID").agg(F.count("*").alias("n"), F.count_if(F.col("pickup_date") > dt.date(2025, 1, 3)).alias("recent"))
    means = {r.PULocationID: (r.n / 425, r.recent / 56) for r in days.collect()}
    error = lambda of: sum((of(r) - r.actual_trips) ** 2 for r in rows)
    assert error(lambda r: r.predicted_trips) <= 1.1 * min(error(lambda r: means[r.zone_id][k]) for k in (0, 1))
    assert all(r.predicted_trips >= 0 for r in rows)


def test_forecast_follows_a_weekly_pattern(spark):
    start = dt.date(2024, 1, 1)
    days = [(1, start + dt.timedelta(n)) for n in range(70) for _ in range(90 if n % 7 == 5 else 10)]
    found = forecast.zone_demand_forecast(spark.createDataFrame(days, "PULocationID long, pickup_date date"), start, start + dt.timedelta(62), start + dt.timedelta(69))
    predicted = {r.day.weekday(): (r.predicted_trips, r.actual_trips) for r in found.collect()}
    assert all(abs(p - actual) < 0.02 * actual for p, actual in predicted.values()) and len(predicted) == 7
