"""Approximate quantiles against exact ranks, and the release of trip counts against its own promises."""

from __future__ import annotations

import bisect
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ridelake.operators import disclosure, events, flows
from ridelake.plans import batch, jobs, realtime
from ridelake.plans.inputs import Inputs
from ridelake.plans.storage import Lake
from tests.conftest import data_folder, duck_views


def assert_rank(values, found, p, error):
    """``found`` is one of the sorted ``values``, with a rank within ``error`` of their number of ``p``."""
    n, slack = len(values), max(1, error * len(values))
    low, high = bisect.bisect_left(values, found) + 1, bisect.bisect_right(values, found)
    assert low <= high and low <= p * n + slack and high >= p * n - slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delays_of_every_arrival_hour(spark, scale):
    folder, delays = data_folder(scale), {}
    for hour, delay in duck_views(folder).execute(realtime.ARRIVAL_DELAYS_SQL).fetchall():
        delays.setdefault(hour, []).append(delay)
    found = realtime.late_arrival_profile(spark, folder).withColumn("hour", F.unix_seconds("arrival_hour")).collect()
    assert {r.hour: r.events for r in found} == {hour: len(values) for hour, values in delays.items()}
    for r in found:
        values = sorted(delays[r.hour])
        assert r.delay_max == values[-1]
        for value, p, error in ((r.delay_p50, 0.5, 0.01), (r.delay_p90, 0.9, 0.01), (r.delay_p99, 0.99, 0.001)):
            assert_rank(values, value, p, error)


def test_the_99th_percentile_of_a_skewed_hour(spark):
    n = 100_000
    late = F.pow(F.lit(1.0001), F.pmod(F.col("id") * 7919, F.lit(n)))
    rows = spark.range(0, n, 1, 16).select(F.lit(dt.datetime(2025, 1, 1, 5, 30)).alias("broker_ts"), (F.unix_seconds("broker_ts") - late).alias("timestamp"))
    values = sorted(r[0] for r in rows.select(F.unix_micros("broker_ts") / 1e6 - F.col("timestamp")).collect())
    found = events.late_arrival_profile(rows).collect()
    assert len(found) == 1 and found[0].events == n
    assert_rank(values, found[0].delay_p99, 0.99, 0.001)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_of_every_file_and_column(spark, scale):
    folder = data_folder(scale)
    found, con = {(r.month, r.column_name): r for r in batch.trip_file_profile(spark, folder).collect()}, duck_views(folder)
    columns = {name: kind for name, kind, *_ in con.execute("DESCRIBE trip_records").fetchall() if name != "source_month"}
    months = dict(con.execute("SELECT source_month, count(*) FROM trip_records GROUP BY 1").fetchall())
    assert set(found) == {(m, c) for m in months for c in columns}
    for column, kind in columns.items():
        values = {month: [] for month in months}
        for month, value in con.execute(f'SELECT source_month, "{column}" FROM trip_records').fetchall():
            if value is not None and value == value:
                values[month].append(value)
        for month, present in values.items():
            r = found[month, column]
            assert (r.row_count, r.missing) == (months[month], months[month] - len(present))
            if kind in ("VARCHAR", "TIMESTAMP") or not present:
                assert (r.min_value, r.median_value, r.max_value) == (None, None, None)
            else:
                assert (r.min_value, r.max_value) == (min(present), max(present))
                assert_rank(sorted(present), r.median_value, 0.5, 0.01)


def test_profile_of_a_file_with_nothing_in_a_column(spark):
    rows = [("2024-01", None, math.nan, "x"), ("2024-01", None, 2.0, None), ("2024-02", 7, None, None)]
    found = flows.file_profile(spark.createDataFrame(rows, "source_month string, whole int, real double, note string")).collect()
    assert {tuple(r) for r in found} == {
        ("2024-01", "whole", 2, 2, None, None, None), ("2024-01", "real", 2, 1, 2.0, 2.0, 2.0), ("2024-01", "note", 2, 1, None, None, None),
        ("2024-02", "whole", 1, 0, 7.0, 7.0, 7.0), ("2024-02", "real", 1, 1, None, None, None), ("2024-02", "note", 1, 1, None, None, None),
    }


def test_each_trip_is_released_once_at_the_finest_level_that_hides_it(spark):
    hour = lambda day, h: dt.datetime(2024, 3, day, h, 15)
    pickups = [(hour(10, 2), 2)] * 5 + [(hour(10, h), 2) for h in range(5, 10)] + [(hour(10, 1), z) for z in range(3, 8)] + [(hour(d, 1), 2) for d in range(11, 16)]
    rows = [(at, 1, to, 10.005) for at, to in pickups] + [(hour(1, 1), 9, 9, 1.0)] * 4
    trips = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, PULocationID long, DOLocationID long, fare_amount double")
    assert {tuple(r) for r in disclosure.release_groups(trips).collect()} == {
        (1, "2024-03-10 02", 1, "2", 5, 10.01), (2, "2024-03-10", 1, "2", 5, 10.01), (3, "2024-03-10", 1, "*", 5, 10.01),
        (4, "2024-03", 1, "*", 5, 10.01), (0, "2024-03", 9, "*", 4, 1.0),
    }


def test_release_reports_what_it_withholds(spark, small, lake_root):
    release = jobs.trip_release_job(spark, small, lake_root).agg(F.min("trips").alias("least"), F.sum("trips").alias("trips")).first()
    counts = spark.read.parquet(Lake(lake_root).gold("trip_release_counts")).first()
    assert release.least >= 5 and release.trips == counts.published
    assert counts.published + counts.withheld == Inputs(spark, small).clean_trips().count()
