"""Summaries behind the API and the dashboard: period comparisons, top zones, trends."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.labels import DRY, MONTH_LABELS, month_label, weather_condition
from ridelake.functions.rounding import mean_half_up, sum_half_up
from ridelake.operators.trips import filter_date_range, in_pickup_window
from ridelake.operators.zones import join_zones

COMPARISON_YEARS = (2024, 2025)
COMPARISON_MONTHS = (1, 2, 3)


def comparison_window(
    trips: DataFrame, years: Sequence[int] = COMPARISON_YEARS, months: Sequence[int] = COMPARISON_MONTHS
) -> DataFrame:
    """Raw trips picked up from the first to the last of the given months in one of the given years.

    One range on the raw pickup time for each year, so that the scan skips what lies between them.
    """
    ends = [(dt.date(y, min(months), 1), dt.date(y + max(months) // 12, max(months) % 12 + 1, 1) - dt.timedelta(days=1)) for y in years]
    return trips.filter(reduce(Column.__or__, [in_pickup_window(first, last) for first, last in ends]))


def comparison_period_days(
    daily: DataFrame, years: Sequence[int] = COMPARISON_YEARS, months: Sequence[int] = COMPARISON_MONTHS
) -> DataFrame:
    """Daily KPIs of the given months of the given years, labelled by year and month, by day."""
    return (
        daily.filter(F.year("day").isin(list(years)) & F.month("day").isin(list(months)))
        .withColumns(
            {
                "year": F.year("day").cast("string"),
                "month_num": F.month("day"),
            }
        )
        .withColumn("month_lbl", month_label(F.col("month_num")))
        .orderBy("day")
    )


def period_kpis(days: DataFrame) -> DataFrame:
    """Headline KPIs over comparison days: trips, mean daily fare and distance, revenue in millions.

    Means are unweighted means of the rounded daily values; nothing is rounded further.
    """
    return days.agg(
        F.coalesce(F.sum("nb_trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.avg("avg_fare_usd").alias("avg_fare_usd"),
        F.avg("avg_distance_km").alias("avg_distance_km"),
        (F.coalesce(F.sum("total_revenue_usd"), F.lit(0.0)) / 1e6).alias("revenue_millions"),
    )


def monthly_comparison(days: DataFrame) -> DataFrame:
    """Per year and month of the comparison days: trips, revenue, mean daily fare and distance."""
    return (
        days.groupBy("year", "month_num", "month_lbl")
        .agg(
            F.sum("nb_trips").cast("bigint").alias("nb_trips"),
            F.sum("total_revenue_usd").alias("total_revenue"),
            F.avg("avg_fare_usd").alias("avg_fare"),
            F.avg("avg_distance_km").alias("avg_distance"),
        )
        .orderBy("month_num", "year")
    )


def daily_overlay(days: DataFrame) -> DataFrame:
    """Daily trip counts of each year keyed by ``2000-MM-dd``, so years overlay and 29 February keeps its key."""
    return days.select("year", F.date_format("day", "'2000'-MM-dd").alias("day_key"), "nb_trips")


def top_zones(zone_kpis: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` zones with the highest fare revenue, ties by smaller zone id, with short labels.

    The label is the first 25 characters of the zone name as stored (the id as text when the
    name is null); revenue is in thousands.
    """
    top = zone_kpis.orderBy(F.desc("total_revenue_usd"), F.asc("zone_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_revenue_usd"), F.asc("zone_id")))
    return top.select(
        rank.alias("rank"),
        "zone_id",
        F.coalesce(F.substring("zone_name", 1, 25), F.col("zone_id").cast("string")).alias("label"),
        (F.col("total_revenue_usd") / 1000).alias("revenue_k"),
    )


def weather_demand_pairs(daily: DataFrame, hours: DataFrame) -> DataFrame:
    """Each trip day with that day's unrounded mean temperature and total precipitation.

    Only days that have weather hours (inner match on date). Month labels run Jan to Avr.
    """
    weather = hours.groupBy(F.col("date").alias("day")).agg(
        F.avg("temperature_2m").alias("avg_temp"),
        F.sum("precipitation").alias("total_precip"),
    )
    pairs = daily.select("day", "nb_trips").join(weather, "day", "inner")
    return pairs.select(
        "day",
        "nb_trips",
        "avg_temp",
        "total_precip",
        F.year("day").cast("string").alias("year"),
        F.month("day").alias("month_num"),
        month_label(F.month("day"), MONTH_LABELS).alias("month_lbl"),
    )


def demand_trend(pairs: DataFrame, x: str) -> DataFrame:
    """Per year, the least-squares line ``nb_trips = intercept + slope * x`` and its r².

    Slope, intercept and r² are null with fewer than two pairs or a constant ``x``.
    """
    y = F.col("nb_trips").cast("double")
    xv = F.col(x)
    return pairs.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, xv).alias("slope"),
        F.regr_intercept(y, xv).alias("intercept"),
        F.regr_r2(y, xv).alias("r2"),
    )


def weather_condition_demand(impact: DataFrame) -> DataFrame:
    """Per rain and temperature class: days, mean daily trips, mean daily fare, total revenue."""
    return impact.groupBy("weather_condition", "temp_category").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("nb_trips").alias("avg_nb_trips"),
        F.avg("avg_fare_usd").alias("avg_fare_usd"),
        F.sum("total_revenue_usd").alias("total_revenue_usd"),
    )


def zone_weather_performance(trips: DataFrame, zones: DataFrame, weather_by_day: DataFrame) -> DataFrame:
    """Per pickup zone and daily rain class: days served, trips, trips per day and mean fare.

    Trips are first reduced to one row per day and zone; each such row takes the rain class
    of the day's rounded precipitation (``Sec`` when the day has no weather), the class the
    weather impact mart gives that day, then rows are summed per zone and class. The trips
    are scanned once.
    """
    per_day = trips.groupBy(
        F.col("pickup_date").alias("day"), F.col("PULocationID").alias("zone_id")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_sum"),
        F.count("fare_amount").alias("fare_n"),
    )
    condition = weather_by_day.select("day", weather_condition(F.col("total_precip_mm")).alias("weather_condition"))
    labelled = per_day.join(condition, "day", "left").withColumn(
        "weather_condition", F.coalesce(F.col("weather_condition"), F.lit(DRY))
    )
    totals = labelled.groupBy("zone_id", "weather_condition").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("trips").cast("bigint").alias("nb_trips"),
        (F.sum("fare_sum") / F.sum("fare_n")).alias("avg_fare_usd"),
    )
    return join_zones(totals, zones).select(
        "zone_id",
        "zone_name",
        "weather_condition",
        "days",
        "nb_trips",
        (F.col("nb_trips") / F.col("days")).alias("trips_per_day"),
        "avg_fare_usd",
    )


def trips_summary(
    daily: DataFrame, date_from: dt.date | str | None = None, date_to: dt.date | str | None = None
) -> DataFrame:
    """Trip summary over an optional day range: total trips, days, means of daily means, revenue.

    Means are unweighted means of the rounded daily values and, like the revenue, rounded
    half up to two decimals. An empty range gives zero trips and revenue and null means.
    """
    days = filter_date_range(daily, "day", date_from, date_to)
    return days.agg(
        F.coalesce(F.sum("nb_trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.count(F.lit(1)).alias("days_count"),
        mean_half_up("avg_distance_km").alias("avg_distance_km"),
        mean_half_up("avg_fare_usd").alias("avg_fare_usd"),
        F.coalesce(sum_half_up("total_revenue_usd"), F.lit(0.0)).alias("total_revenue_usd"),
    )


def daily_fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup day: exact trip count and approximate median and 90th percentile fare.

    ``percentile_approx`` keeps a mergeable sketch per day whose rank error is at most
    ``1 / accuracy`` of the day's count; sketches are combined map-side, so a busy day does
    not gather its fares in one task.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (
        trips.groupBy(F.col("pickup_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("nb_trips"), q.alias("_q"))
        .select("day", "nb_trips", F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"))
    )
