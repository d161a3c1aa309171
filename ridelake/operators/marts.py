"""Gold marts built from silver trips, silver weather and the zone lookup.

Revenue is ``fare_amount`` only (tips excluded); ``avg_distance_km`` is the mean trip
distance as recorded, with no unit conversion. Means and sums are rounded half up to two
decimals from the exact value. Trips are aggregated by zone id before the zone names are
joined, so the join sees one row per zone (or day and zone) instead of one per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.labels import temp_category, weather_condition
from ridelake.functions.rounding import (
    decimal_count,
    decimal_sum,
    half_up_quotient,
    mean_half_up,
    mean_of_sums_half_up,
    round_decimal_half_up,
    sum_half_up,
)
from ridelake.operators.zones import join_zones

KPI_DAILY_COLUMNS = ("day", "nb_trips", "avg_distance_km", "avg_fare_usd", "total_revenue_usd", "avg_passengers")


def _pickup_day(trips: DataFrame) -> F.Column:
    if "pickup_date" in trips.columns:
        return F.col("pickup_date")
    return F.to_date("tpep_pickup_datetime")


def kpi_daily(trips: DataFrame, ordered: bool = True) -> DataFrame:
    """Per pickup day: trips, mean distance, mean fare, fare revenue, mean passengers.

    Ordered by day unless ``ordered`` is false (for use as the input of further work).
    """
    daily = trips.groupBy(_pickup_day(trips).alias("day")).agg(
        F.count(F.lit(1)).alias("nb_trips"),
        mean_half_up("trip_distance").alias("avg_distance_km"),
        mean_half_up("fare_amount").alias("avg_fare_usd"),
        sum_half_up("fare_amount").alias("total_revenue_usd"),
        mean_half_up("passenger_count").alias("avg_passengers"),
    )
    return daily.orderBy("day") if ordered else daily


def zone_totals(trips: DataFrame) -> DataFrame:
    """Per pickup zone id: trips, mean fare, mean distance and fare revenue (no names)."""
    return trips.groupBy(F.col("PULocationID").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("nb_trips"),
        mean_half_up("fare_amount").alias("avg_fare_usd"),
        mean_half_up("trip_distance").alias("avg_distance_km"),
        sum_half_up("fare_amount").alias("total_revenue_usd"),
    )


def kpi_zone(trips: DataFrame, zones: DataFrame, ordered: bool = True) -> DataFrame:
    """Per pickup zone with its names, ordered by trip count descending unless ``ordered`` is false."""
    kpis = join_zones(zone_totals(trips), zones).select(
        "zone_id",
        "zone_name",
        "borough",
        "service_zone",
        "nb_trips",
        "avg_fare_usd",
        "avg_distance_km",
        "total_revenue_usd",
    )
    return kpis.orderBy(F.desc("nb_trips")) if ordered else kpis


def day_zone_totals(trips: DataFrame) -> DataFrame:
    """Per pickup day and zone id: trips, revenue, mean fare, distance, passengers and tip."""
    return trips.groupBy(_pickup_day(trips).alias("day"), F.col("PULocationID").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("nb_trips"),
        sum_half_up("fare_amount").alias("total_revenue_usd"),
        mean_half_up("fare_amount").alias("avg_fare_usd"),
        mean_half_up("trip_distance").alias("avg_distance_km"),
        mean_half_up("passenger_count").alias("avg_passengers"),
        mean_half_up("tip_amount").alias("avg_tip_usd"),
    )


def dm_performance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Day by pickup-zone performance mart with zone names."""
    return join_zones(day_zone_totals(trips), zones).select(
        "day",
        "zone_id",
        "zone_name",
        "borough",
        "nb_trips",
        "total_revenue_usd",
        "avg_fare_usd",
        "avg_distance_km",
        "avg_passengers",
        "avg_tip_usd",
    )


def api_export(performance: DataFrame) -> DataFrame:
    """Day by zone export for the API: the trip count and mean fare columns of the mart."""
    return performance.select("day", "zone_id", "zone_name", "borough", "nb_trips", "avg_fare_usd")


def dm_weather_impact(daily: DataFrame, weather_by_day: DataFrame, unknown_label: str | None = None) -> DataFrame:
    """Daily trip KPIs beside the day's rounded weather, with rain and temperature labels.

    Days without weather keep their row with null measures and are labelled from the null
    values (``Sec`` and ``Doux`` unless ``unknown_label`` is given). Both sides hold one row
    per day, so the join is small at any scale; the planner picks its strategy.
    """
    joined = daily.select("day", "nb_trips", "avg_fare_usd", "total_revenue_usd").join(weather_by_day, "day", "left")
    return joined.select(
        "day",
        "nb_trips",
        "avg_fare_usd",
        "total_revenue_usd",
        "avg_temp_c",
        "min_temp_c",
        "max_temp_c",
        "total_precip_mm",
        "avg_wind_kmh",
        weather_condition(F.col("total_precip_mm"), unknown_label).alias("weather_condition"),
        temp_category(F.col("avg_temp_c"), unknown_label).alias("temp_category"),
    )


# Shared pre-aggregate -------------------------------------------------------------------
#
# The three trip marts are all sums and means over pickup day and zone. One pass over the
# trips builds exact decimal sums and counts per day and zone; the marts are then
# re-aggregations of that small table, so a job scans the trips once instead of once per
# mart, and the rounded means are identical to averaging the trips directly.

_MEASURES = {"fare": "fare_amount", "dist": "trip_distance", "pass": "passenger_count", "tip": "tip_amount"}


#: The sums as stored, one part per monthly trip file.
DAY_ZONE_SUMS_SCHEMA = (
    "day date, zone_id bigint, nb_trips bigint, "
    + "".join(f"{short}_sum decimal(38,12), {short}_n bigint, " for short in _MEASURES)
    + "source_month string"
)


def day_zone_sums(trips: DataFrame, *also_by: str) -> DataFrame:
    """Per pickup day, zone id and the columns ``also_by``: trip count and exact sums and counts of each measure."""
    aggs = [F.count(F.lit(1)).alias("nb_trips")]
    for short, column in _MEASURES.items():
        aggs.append(decimal_sum(column).alias(f"{short}_sum"))
        aggs.append(decimal_count(column).alias(f"{short}_n"))
    return trips.groupBy(_pickup_day(trips).alias("day"), F.col("PULocationID").alias("zone_id"), *also_by).agg(*aggs)


def merge_day_zone_sums(sums: DataFrame) -> DataFrame:
    """One row per pickup day and zone id from sums kept apart by further columns."""
    parts = [f"{short}_{kind}" for short in _MEASURES for kind in ("sum", "n")]
    return sums.groupBy("day", "zone_id").agg(*[F.sum(c).alias(c) for c in ("nb_trips", *parts)])


def kpi_daily_from_sums(sums: DataFrame) -> DataFrame:
    """:func:`kpi_daily` from :func:`day_zone_sums`, by day."""
    return (
        sums.groupBy("day")
        .agg(
            F.sum("nb_trips").alias("nb_trips"),
            mean_of_sums_half_up("dist_sum", "dist_n").alias("avg_distance_km"),
            mean_of_sums_half_up("fare_sum", "fare_n").alias("avg_fare_usd"),
            F.expr("CAST(round(sum(fare_sum), 2) AS DOUBLE)").alias("total_revenue_usd"),
            mean_of_sums_half_up("pass_sum", "pass_n").alias("avg_passengers"),
        )
        .orderBy("day")
    )


def kpi_zone_from_sums(sums: DataFrame, zones: DataFrame) -> DataFrame:
    """:func:`kpi_zone` from :func:`day_zone_sums`, by trip count descending."""
    totals = sums.groupBy("zone_id").agg(
        F.sum("nb_trips").alias("nb_trips"),
        mean_of_sums_half_up("fare_sum", "fare_n").alias("avg_fare_usd"),
        mean_of_sums_half_up("dist_sum", "dist_n").alias("avg_distance_km"),
        F.expr("CAST(round(sum(fare_sum), 2) AS DOUBLE)").alias("total_revenue_usd"),
    )
    return (
        join_zones(totals, zones)
        .select(
            "zone_id",
            "zone_name",
            "borough",
            "service_zone",
            "nb_trips",
            "avg_fare_usd",
            "avg_distance_km",
            "total_revenue_usd",
        )
        .orderBy(F.desc("nb_trips"))
    )


def dm_performance_from_sums(sums: DataFrame, zones: DataFrame) -> DataFrame:
    """:func:`dm_performance` from :func:`day_zone_sums` (one row per day and zone already)."""
    rounded = sums.select(
        "day",
        "zone_id",
        "nb_trips",
        round_decimal_half_up("fare_sum").alias("total_revenue_usd"),
        F.expr(half_up_quotient("fare_sum", "fare_n")).alias("avg_fare_usd"),
        F.expr(half_up_quotient("dist_sum", "dist_n")).alias("avg_distance_km"),
        F.expr(half_up_quotient("pass_sum", "pass_n")).alias("avg_passengers"),
        F.expr(half_up_quotient("tip_sum", "tip_n")).alias("avg_tip_usd"),
    )
    return join_zones(rounded, zones).select(
        "day",
        "zone_id",
        "zone_name",
        "borough",
        "nb_trips",
        "total_revenue_usd",
        "avg_fare_usd",
        "avg_distance_km",
        "avg_passengers",
        "avg_tip_usd",
    )
