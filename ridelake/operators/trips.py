"""Cleaning of raw trips into the silver trip table, and the quarantine of dropped rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.ids import sha256_text
from ridelake.functions.rounding import sum_half_up
from ridelake.operators.copies import emit_copies

#: A trip without these is not usable.
TRIP_KEYS = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")

#: Pickup dates the marts cover by default (inclusive).
MART_DATE_FROM = dt.date(2024, 1, 1)
MART_DATE_TO = dt.date(2025, 3, 31)


@dataclass(frozen=True)
class TripBounds:
    """Plausibility bounds: ``fare_lo < fare < fare_hi``, ``dist_lo < distance < dist_hi``,
    ``pass_lo < passengers <= pass_hi``. A null or NaN value fails."""

    fare_lo: float = 0.0
    fare_hi: float = 500.0
    dist_lo: float = 0.0
    dist_hi: float = 200.0
    pass_lo: float = 0.0
    pass_hi: float = 8.0


SILVER_BOUNDS = TripBounds()


def _known(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _strict(cond: Column) -> Column:
    """Turn a comparison into a non-null boolean: unknown fails."""
    return F.coalesce(cond, F.lit(False))


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def fare_ok(b: TripBounds = SILVER_BOUNDS) -> Column:
    c = F.col("fare_amount")
    return _strict(_known(c) & (c > b.fare_lo) & (c < b.fare_hi))


def distance_ok(b: TripBounds = SILVER_BOUNDS) -> Column:
    c = F.col("trip_distance")
    return _strict(_known(c) & (c > b.dist_lo) & (c < b.dist_hi))


def passengers_ok(b: TripBounds = SILVER_BOUNDS) -> Column:
    c = F.col("passenger_count")
    return _strict(_known(c) & (c > b.pass_lo) & (c <= b.pass_hi))


def is_valid_trip(b: TripBounds = SILVER_BOUNDS) -> Column:
    """The silver row rule: keys present and every measure within bounds."""
    return _all_not_null(TRIP_KEYS) & fare_ok(b) & distance_ok(b) & passengers_ok(b)


def drop_null_keys(trips: DataFrame, cols: Sequence[str] = TRIP_KEYS) -> DataFrame:
    """Drop a trip when any of ``cols`` is null."""
    return trips.dropna(subset=list(cols))


def filter_valid_trips(trips: DataFrame, bounds: TripBounds = SILVER_BOUNDS) -> DataFrame:
    """Keep trips whose fare, distance and passenger count are within ``bounds``."""
    return trips.filter(fare_ok(bounds) & distance_ok(bounds) & passengers_ok(bounds))


def filter_outliers(trips: DataFrame, max_distance: float = 100.0) -> DataFrame:
    """Alternative plausibility rule: ``0 < trip_distance < max_distance`` and ``total_amount > 0``.

    Null or NaN fails; repeats are kept and all columns are unchanged.
    """
    d, t = F.col("trip_distance"), F.col("total_amount")
    return trips.filter(
        _strict(_known(d) & (d > 0) & (d < max_distance)) & _strict(_known(t) & (t > 0))
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in every column.

    Planned as a hash aggregate on all columns with a map-side partial aggregation, so a
    row repeated many times collapses inside each task before the shuffle.
    """
    return df.dropDuplicates()


def normalize_trips(trips: DataFrame) -> DataFrame:
    """Cast fare and distance to double and add ``pickup_date``."""
    return trips.withColumns(
        {
            "fare_amount": F.col("fare_amount").cast("double"),
            "trip_distance": F.col("trip_distance").cast("double"),
            "pickup_date": F.to_date("tpep_pickup_datetime"),
        }
    )


def pseudonymize(df: DataFrame, column: str = "VendorID", output: str | None = "vendor_pseudo") -> DataFrame:
    """Replace ``column`` by the hex SHA-256 of its text.

    With ``output`` the hash is written to that column and the source column is dropped;
    with ``output=None`` the column is replaced in place.
    """
    digest = sha256_text(F.col(column))
    if output is None:
        return df.withColumn(column, digest)
    return df.withColumn(output, digest).drop(column)


def impute_missing(df: DataFrame, column: str = "passenger_count", value: float = 0) -> DataFrame:
    """Fill null (and, for floating columns, NaN) values of ``column`` with ``value``."""
    return df.fillna({column: value})


def pickup_window(
    trips: DataFrame,
    date_from: dt.date | None = MART_DATE_FROM,
    date_to: dt.date | None = MART_DATE_TO,
    column: str = "tpep_pickup_datetime",
) -> DataFrame:
    """Keep trips whose pickup date lies in ``[date_from, date_to]``; either bound optional.

    Expressed as a range on the raw timestamp, which Parquet can prune by row-group
    statistics, instead of a predicate on ``to_date(...)``.
    """
    return trips.filter(in_pickup_window(date_from, date_to, column))


def in_pickup_window(date_from: dt.date | None, date_to: dt.date | None, column: str = "tpep_pickup_datetime") -> Column:
    """Whether a pickup time lies on a day in ``[date_from, date_to]``; either bound optional."""
    ts = F.col(column)
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (ts >= _wall_midnight(date_from))
    if date_to is not None:
        cond = cond & (ts < _wall_midnight(date_to + dt.timedelta(days=1)))
    return cond


def _wall_midnight(day: dt.date) -> Column:
    """Midnight of ``day`` as a wall-clock timestamp, independent of the session time zone."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def filter_date_range(
    df: DataFrame, column: str, date_from: dt.date | str | None = None, date_to: dt.date | str | None = None
) -> DataFrame:
    """Inclusive bounds on a date column (a partition column prunes directories)."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col(column) >= F.lit(date_from).cast("date"))
    if date_to is not None:
        cond = cond & (F.col(column) <= F.lit(date_to).cast("date"))
    return df.filter(cond)


def clean_trips(trips: DataFrame, bounds: TripBounds = SILVER_BOUNDS) -> DataFrame:
    """Silver trips: valid rows, each distinct row once, with ``pickup_date`` and ``vendor_pseudo``.

    Every input column except ``VendorID`` is kept unchanged and in order.
    """
    valid = trips.filter(is_valid_trip(bounds))
    return pseudonymize(normalize_trips(deduplicate(valid)))


def valid_trip_rows(trips: DataFrame, bounds: TripBounds = SILVER_BOUNDS) -> DataFrame:
    """Rows that pass the row rule, before repeats are removed (a narrow filter)."""
    return trips.filter(is_valid_trip(bounds))


REJECT_REASONS = ("null_key", "fare", "distance", "passengers", "duplicate")


def trip_rejects(trips: DataFrame, bounds: TripBounds = SILVER_BOUNDS) -> DataFrame:
    """Every raw row that cleaning drops, with the first rule it fails.

    Reasons, in order: ``null_key``, ``fare``, ``distance``, ``passengers`` and
    ``duplicate``. Of ``n`` equal valid rows one is kept and ``n - 1`` are rejected as
    duplicates, so kept plus rejected rows equal the input.

    One pass: every row gets its reason (null when valid), equal rows are counted per
    reason with a map-side partial aggregation, and the counted rows are expanded back
    into copies (``n`` for a failed rule, ``n - 1`` for valid rows) spread over tasks.
    """
    reason = (
        F.when(~_all_not_null(TRIP_KEYS), F.lit("null_key"))
        .when(~fare_ok(bounds), F.lit("fare"))
        .when(~distance_ok(bounds), F.lit("distance"))
        .when(~passengers_ok(bounds), F.lit("passengers"))
    )
    cols = [F.col(f"`{c}`") for c in trips.columns]
    counted = trips.withColumn("reason", reason).groupBy(*cols, "reason").agg(F.count(F.lit(1)).alias("_n"))
    rejected = counted.withColumn(
        "_copies", F.when(F.col("reason").isNull(), F.col("_n") - 1).otherwise(F.col("_n"))
    ).filter(F.col("_copies") > 0)
    expanded = emit_copies(rejected.drop("_n"), "_copies")
    return expanded.select(*cols, F.coalesce(F.col("reason"), F.lit("duplicate")).alias("reason"))


def restated_days(trips: DataFrame) -> DataFrame:
    """Days that a monthly file changes after the file of their own month was delivered.

    ``trips`` are clean trips with ``pickup_date`` and ``source_month``. Returns ``month`` (the file's), ``day``,
    ``late_trips`` and their fares as ``late_revenue_usd``; months are compared as ``yyyy-MM`` text.
    """
    late = trips.where(F.date_format("pickup_date", "yyyy-MM") < F.col("source_month"))
    days = late.groupBy(F.col("source_month").alias("month"), F.col("pickup_date").alias("day"))
    return days.agg(F.count(F.lit(1)).alias("late_trips"), sum_half_up("fare_amount").alias("late_revenue_usd"))
