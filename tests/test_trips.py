"""Trip cleaning: the row rule, outliers, repeats, pseudonyms, imputation and rejects."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

from pyspark.sql import functions as F

from ridelake.operators import trips
from ridelake.operators.copies import emit_copies
from ridelake.sources.schemas import TRIP_SCHEMA

SHORT = "VendorID bigint, trip_distance double, total_amount double"
T0 = dt.datetime(2024, 1, 10, 8, 0)


def trip(**kw):
    """A raw trip row with plausible values, overridden by ``kw``."""
    row = {f.name: None for f in TRIP_SCHEMA.fields}
    row.update(
        VendorID=1,
        tpep_pickup_datetime=T0,
        tpep_dropoff_datetime=T0 + dt.timedelta(minutes=15),
        passenger_count=1.0,
        trip_distance=2.5,
        PULocationID=132,
        DOLocationID=48,
        payment_type=1,
        fare_amount=12.5,
        tip_amount=2.0,
        total_amount=16.0,
        source_month="2024-01",
    )
    row.update(kw)
    return tuple(row[f.name] for f in TRIP_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_outlier_rule_nulls_and_nan_fail(spark):
    df = spark.createDataFrame(
        [(1, None, 20.0), (2, float("nan"), 20.0), (3, 5.0, None), (4, 5.0, float("nan")), (5, 99.99, 0.01)], SHORT
    )
    assert [r.VendorID for r in trips.filter_outliers(df).collect()] == [5]


def test_pseudonym_column_replaces_vendor_and_keeps_null(spark):
    df = spark.createDataFrame([(1, 5.0), (None, 3.0)], "VendorID int, trip_distance double")
    out = trips.pseudonymize(df).collect()
    assert "VendorID" not in out[0].asDict()
    assert sorted(r.vendor_pseudo is None for r in out) == [False, True]


def test_silver_bounds_at_every_edge(spark):
    rows = [
        trip(VendorID=1, fare_amount=0.0),
        trip(VendorID=2, fare_amount=0.01),
        trip(VendorID=3, fare_amount=499.99),
        trip(VendorID=4, fare_amount=500.0),
        trip(VendorID=5, trip_distance=0.0),
        trip(VendorID=6, trip_distance=199.99),
        trip(VendorID=7, trip_distance=200.0),
        trip(VendorID=8, passenger_count=0.0),
        trip(VendorID=9, passenger_count=8.0),
        trip(VendorID=10, passenger_count=9.0),
        trip(VendorID=11, fare_amount=None),
        trip(VendorID=12, fare_amount=float("nan")),
        trip(VendorID=13, passenger_count=float("nan")),
        trip(VendorID=14, trip_distance=float("nan")),
        trip(VendorID=15, PULocationID=None),
        trip(VendorID=16, tpep_dropoff_datetime=None),
    ]
    kept = {r.VendorID for r in trips.valid_trip_rows(frame(spark, rows)).collect()}
    assert kept == {2, 3, 6, 9}


def test_clean_trips_columns_and_dates(spark):
    rows = [trip(), trip(), trip(VendorID=2, tpep_pickup_datetime=dt.datetime(2025, 3, 31, 23, 59, 59))]
    out = trips.clean_trips(frame(spark, rows))
    assert out.columns == [c for c in TRIP_SCHEMA.names if c != "VendorID"] + ["pickup_date", "vendor_pseudo"]
    got = sorted((r.pickup_date, r.vendor_pseudo) for r in out.collect())
    assert got == [
        (dt.date(2024, 1, 10), hashlib.sha256(b"1").hexdigest()),
        (dt.date(2025, 3, 31), hashlib.sha256(b"2").hexdigest()),
    ]


def test_pickup_window_bounds(spark):
    days = [
        dt.datetime(2023, 12, 31, 23, 59, 59),
        dt.datetime(2024, 1, 1, 0, 0),
        dt.datetime(2024, 2, 29, 12, 0),
        dt.datetime(2025, 3, 31, 23, 59, 59),
        dt.datetime(2025, 4, 1, 0, 0),
    ]
    df = frame(spark, [trip(VendorID=i, tpep_pickup_datetime=d) for i, d in enumerate(days)])
    assert {r.VendorID for r in trips.pickup_window(df).collect()} == {1, 2, 3}


def test_rejects_give_first_reason_and_repeats(spark):
    rows = [
        trip(VendorID=1, PULocationID=None, fare_amount=-1.0),
        trip(VendorID=2, fare_amount=600.0, trip_distance=0.0),
        trip(VendorID=3, trip_distance=250.0, passenger_count=0.0),
        trip(VendorID=4, passenger_count=None),
        trip(VendorID=5),
        trip(VendorID=5),
        trip(VendorID=5),
        trip(VendorID=6, fare_amount=600.0),
        trip(VendorID=6, fare_amount=600.0),
    ]
    df = frame(spark, rows)
    rejects = trips.trip_rejects(df)
    got = sorted((r.VendorID, r.reason) for r in rejects.collect())
    assert got == [
        (1, "null_key"),
        (2, "fare"),
        (3, "distance"),
        (4, "passengers"),
        (5, "duplicate"),
        (5, "duplicate"),
        (6, "fare"),
        (6, "fare"),
    ]
    assert trips.clean_trips(df).count() + rejects.count() == df.count()


def test_emit_copies_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 23)], "k string, n long")
    out = emit_copies(df, "n", per_task=5)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 1, "b": 7, "c": 23}
    assert out.columns == ["k"]


def test_rejects_partition_the_raw_table(spark, odd):
    from ridelake.plans.inputs import Inputs

    src = Inputs(spark, odd)
    raw = src.trips()
    assert src.clean_trips().count() + trips.trip_rejects(raw).count() == raw.count()


def test_clean_rows_are_distinct(spark, odd):
    from ridelake.plans.inputs import Inputs

    clean = Inputs(spark, odd).clean_trips()
    assert clean.count() == clean.distinct().count()
    assert not math.isnan(clean.agg(F.max("fare_amount")).first()[0])


def test_pickup_window_ignores_the_session_zone(spark):
    rows = [trip(VendorID=1, tpep_pickup_datetime=dt.datetime(2024, 1, 1, 0, 30)), trip(VendorID=2, tpep_pickup_datetime=dt.datetime(2025, 3, 31, 22, 0))]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        kept = {r.VendorID for r in trips.pickup_window(frame(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert kept == {1, 2}


def test_silver_keeps_one_of_each_repeated_trip_and_unifies_vendors(spark):
    """Every trip is delivered as often as its hour says; silver has each once, under one pseudonym per vendor."""
    hours = range(1, 6)
    rows = [trip(VendorID=1 + h % 2, tpep_pickup_datetime=T0.replace(hour=h)) for h in hours for _ in range(h)]
    silver = trips.clean_trips(frame(spark, rows)).collect()
    assert sorted(r.tpep_pickup_datetime.hour for r in silver) == list(hours)
    assert {len({r.vendor_pseudo for r in silver if r.tpep_pickup_datetime.hour % 2 == k}) for k in (0, 1)} == {1}


def test_imputation_leaves_every_other_column_alone(spark, odd):
    from ridelake.plans.inputs import Inputs

    raw = Inputs(spark, odd).trips()
    filled = trips.impute_missing(raw, "tip_amount", -7.5)
    missing = raw.where("tip_amount is null or isnan(tip_amount)").count()
    assert filled.where("tip_amount = -7.5").count() == missing + raw.where("tip_amount = -7.5").count()
    assert raw.drop("tip_amount").exceptAll(filled.drop("tip_amount")).isEmpty()
