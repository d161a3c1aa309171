"""Batch jobs: silver, gold and star loads, the quarantine, landing and the monthly refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.plans import jobs
from ridelake.plans.inputs import Inputs
from ridelake.plans.storage import Lake
from ridelake.sources import landing


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_silver_is_not_replaced_by_an_empty_table(spark, small, lake_root):
    lake = Lake(lake_root)
    raw = Inputs(spark, small).trips()
    written = jobs.run_silver_trips(raw, lake)
    before = jobs.read_silver_trips(spark, lake).count()
    assert written == before == Inputs(spark, small).clean_trips().count()
    with pytest.raises(jobs.EmptyLayerError):
        jobs.run_silver_trips(raw.filter(F.col("fare_amount") > 10_000), lake)
    assert jobs.read_silver_trips(spark, lake).count() == before


def test_quarantine_counts_per_reason(spark, small, lake_root):
    per_reason = {r.reason: r.rows for r in jobs.trip_quarantine_job(spark, small, lake_root).collect()}
    src = Inputs(spark, small)
    assert sum(per_reason.values()) + src.clean_trips().count() == src.trips().count()
    assert set(per_reason) <= {"null_key", "fare", "distance", "passengers", "duplicate"}


def test_landing_a_month_twice_changes_nothing(spark, small, lake_root):
    first = {r.month: r.rows for r in jobs.land_trips(spark, small, ["2024-02"], lake_root).collect()}
    second = {r.month: r.rows for r in jobs.land_trips(spark, small, ["2024-02"], lake_root).collect()}
    assert first == second
    staged = Inputs(spark, small).trips().filter(
        (F.col("source_month") == "2024-02") & F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
    )
    assert first == {"2024-02": staged.count()}
    weather = {r.month: (r.documents, r.hours) for r in jobs.land_weather(spark, small, None, lake_root).collect()}
    again = {r.month: (r.documents, r.hours) for r in jobs.land_weather(spark, small, None, lake_root).collect()}
    assert weather == again and weather["2025-05"][1] == 0


def test_month_statuses(spark, small):
    src = Inputs(spark, small)
    out = {
        r.month: (r.status, r.staged_rows)
        for r in landing.select_new_months(src.trips(), src.landing_log(), ["2024-03", "2025-04", "2030-01", "2024-03"]).collect()
    }
    assert out["2024-03"][0] == "already_exists"
    assert out["2025-04"][0] == "ingested" and out["2025-04"][1] > 0
    assert out["2030-01"] == ("not_available", 0)
    assert landing.default_month(dt.date(2025, 1, 15)) == "2024-11"
    assert landing.default_month(dt.date(2025, 3, 5)) == "2025-01"


def test_monthly_refresh_lands_once(spark, small, lake_root):
    first = jobs.monthly_refresh_job(spark, small, lake_root, month="2025-04").first()
    assert (first.status, first.refreshed) == ("ingested", True) and first.trips_landed > 0
    second = jobs.monthly_refresh_job(spark, small, lake_root, month="2025-04").first()
    assert (second.status, second.trips_landed, second.refreshed) == ("already_exists", None, True)
    earlier = jobs.monthly_refresh_job(spark, small, lake_root, month="2025-03").first()
    held = spark.read.parquet(Lake(lake_root).gold("_day_zone_sums"))
    assert earlier.status == "ingested" and held.where("source_month = '2025-03'").count() > 0
    later = jobs.monthly_refresh_job(spark, small, lake_root, as_of=dt.date(2030, 3, 1)).first()
    assert (later.month, later.status, later.refreshed) == ("2030-01", "not_available", False)
