"""Marts, zones and reports: laws between marts, unknown and repeated zones, trends and top-k."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from ridelake.operators import marts, reports, zones
from ridelake.plans import batch, dashboard
from ridelake.plans.inputs import Inputs


def test_trip_counts_agree_across_marts(spark, odd):
    src = Inputs(spark, odd)
    daily = src.daily().agg(F.sum("nb_trips")).first()[0]
    by_zone = src.zone_kpis().agg(F.sum("nb_trips")).first()[0]
    by_day_zone = src.performance().agg(F.sum("nb_trips")).first()[0]
    assert daily == by_zone == by_day_zone
    assert src.impact().count() == src.daily().count()
    assert batch.api_export(spark, odd).count() == src.performance().count()


def test_zone_lookup_rejects_repeated_ids_and_keeps_unknown(spark):
    lookup = spark.createDataFrame(
        [(1, "A", "One", "Yellow"), (2, "B", "Two", "Boro"), (2, "B", "TWO", "Boro"), (3, None, None, None)],
        "LocationID int, Borough string, Zone string, service_zone string",
    )
    clean = zones.zones_clean(lookup)
    assert sorted(r.zone_id for r in clean.collect()) == [1, 3]
    assert [tuple(r) for r in zones.zone_rejects(lookup).collect()] == [(2, 2)]
    facts = spark.createDataFrame([(1, 5), (2, 7), (99, 1)], "zone_id bigint, n int")
    joined = {r.zone_id: r.zone_name for r in zones.join_zones(facts, clean).collect()}
    assert joined == {1: "One", 2: None, 99: None}


def test_day_without_weather_is_dry_and_mild(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 3, 10.0, 30.0), (dt.date(2024, 1, 2), 1, 12.0, 12.0)],
        "day date, nb_trips bigint, avg_fare_usd double, total_revenue_usd double",
    )
    wx = spark.createDataFrame(
        [(dt.date(2024, 1, 1), -0.01, -2.0, 1.0, 5.01, 3.0)],
        "day date, avg_temp_c double, min_temp_c double, max_temp_c double, total_precip_mm double, avg_wind_kmh double",
    )
    out = {r.day: (r.weather_condition, r.temp_category, r.avg_temp_c) for r in marts.dm_weather_impact(daily, wx).collect()}
    assert out == {dt.date(2024, 1, 1): ("Pluie forte", "Gel", -0.01), dt.date(2024, 1, 2): ("Sec", "Doux", None)}


def test_trend_matches_numpy_and_handles_degenerate_years(spark):
    rows = [("2024", float(x), int(3 * x + 5 + (x % 3))) for x in range(10)]
    rows += [("2025", 1.0, 10), ("2025", 1.0, 12)]
    rows += [("2026", 2.0, 7)]
    pairs = spark.createDataFrame(rows, "year string, avg_temp double, nb_trips bigint")
    out = {r.year: r for r in reports.demand_trend(pairs, "avg_temp").collect()}
    x = np.array([r[1] for r in rows if r[0] == "2024"])
    y = np.array([r[2] for r in rows if r[0] == "2024"])
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    assert out["2024"].n == 10
    assert np.isclose(out["2024"].slope, slope) and np.isclose(out["2024"].intercept, intercept)
    assert np.isclose(out["2024"].r2, r2)
    assert out["2025"].slope is None and out["2025"].r2 is None
    assert out["2026"].n == 1 and out["2026"].intercept is None


def test_top_zones_ties_and_labels(spark):
    kpis = spark.createDataFrame(
        [(5, "A very long zone name that goes on", 100.0), (3, None, 100.0), (9, "Short", 50.0), (1, "Low", 1.0)],
        "zone_id bigint, zone_name string, total_revenue_usd double",
    )
    out = [tuple(r) for r in reports.top_zones(kpis, 3).collect()]
    assert out == [(1, 3, "3", 0.1), (2, 5, "A very long zone name tha", 0.1), (3, 9, "Short", 0.05)]


def test_summary_of_an_empty_range(spark, small):
    out = dashboard.trips_summary(spark, small, "2030-01-01", "2030-12-31").first()
    assert tuple(out) == (0, 0, None, None, 0.0)


def test_overlay_keeps_leap_day(spark):
    days = spark.createDataFrame([(dt.date(2024, 2, 29), 4)], "day date, nb_trips bigint")
    labelled = reports.comparison_period_days(days)
    assert [tuple(r) for r in reports.daily_overlay(labelled).collect()] == [("2024", "2000-02-29", 4)]


def test_daily_fare_quantiles_are_within_rank_error(spark, medium):
    src = Inputs(spark, medium)
    q = {r.day: r for r in reports.daily_fare_quantiles(src.mart_trips()).collect()}
    fares = {}
    for r in src.mart_trips().select("pickup_date", "fare_amount").collect():
        fares.setdefault(r.pickup_date, []).append(r.fare_amount)
    for day, values in fares.items():
        values.sort()
        n = len(values)
        assert q[day].nb_trips == n
        for p, got in ((0.5, q[day].fare_p50), (0.9, q[day].fare_p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1)
