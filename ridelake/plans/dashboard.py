"""Dashboard and API summaries over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import reports, weather
from ridelake.plans import sqlparts
from ridelake.plans.inputs import Inputs


def comparison_period_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs of the first quarters of 2024 and 2025, labelled by year and month."""
    return Inputs(spark, folder).comparison_days()


def period_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs over the comparison quarters."""
    return reports.period_kpis(Inputs(spark, folder).comparison_days())


def monthly_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and month of the comparison quarters."""
    return reports.monthly_comparison(Inputs(spark, folder).comparison_days())


def daily_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trip counts of each comparison year on a common calendar key."""
    return reports.daily_overlay(Inputs(spark, folder).comparison_days())


def top_zones(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The ``k`` pickup zones with the highest fare revenue over the mart window."""
    return reports.top_zones(Inputs(spark, folder).zone_kpis(), k)


def weather_demand_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip day with its unrounded daily mean temperature and total precipitation."""
    src = Inputs(spark, folder)
    return reports.weather_demand_pairs(src.daily(), src.hours())


def temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the least-squares line of daily trips on daily mean temperature."""
    return reports.demand_trend(weather_demand_pairs(spark, folder), "avg_temp")


def precipitation_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the least-squares line of daily trips on daily total precipitation."""
    return reports.demand_trend(weather_demand_pairs(spark, folder), "total_precip")


def weather_condition_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Demand under each rain and temperature class."""
    return reports.weather_condition_demand(Inputs(spark, folder).impact())


def zone_weather_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup zone and daily rain class: days, trips, trips per day and mean fare."""
    src = Inputs(spark, folder)
    return reports.zone_weather_performance(src.mart_trips(), src.zones(), src.weather_by_day())


def trips_summary(
    spark: SparkSession, folder: str, date_from: dt.date | str | None = None, date_to: dt.date | str | None = None
) -> DataFrame:
    """Trip summary for the API over an optional day range."""
    return reports.trips_summary(Inputs(spark, folder).daily(), date_from, date_to)


def weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Weather summary for the API over all silver weather hours."""
    return weather.weather_summary(Inputs(spark, folder).hours())


def approx_daily_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup day."""
    return reports.daily_fare_quantiles(Inputs(spark, folder).mart_trips())


# DuckDB SQL stating what the queries above return, over the source tables as views.
_P = sqlparts
_DAILY = (_P.CLEAN_TRIPS, _P.KPI_DAILY)
COMPARISON_PERIOD_DAYS_SQL = _P.with_ctes(*_DAILY, _P.COMPARISON_DAYS) + "\nSELECT * FROM comparison ORDER BY day"
PERIOD_KPIS_SQL = _P.with_ctes(*_DAILY, _P.COMPARISON_DAYS) + """
SELECT CAST(COALESCE(sum(nb_trips), 0) AS BIGINT) AS total_trips, avg(avg_fare_usd) AS avg_fare_usd,
       avg(avg_distance_km) AS avg_distance_km, COALESCE(sum(total_revenue_usd), 0) / 1e6 AS revenue_millions
FROM comparison"""
MONTHLY_COMPARISON_SQL = _P.with_ctes(*_DAILY, _P.COMPARISON_DAYS) + """
SELECT year, month_num, month_lbl, CAST(sum(nb_trips) AS BIGINT) AS nb_trips,
       sum(total_revenue_usd) AS total_revenue, avg(avg_fare_usd) AS avg_fare, avg(avg_distance_km) AS avg_distance
FROM comparison GROUP BY year, month_num, month_lbl ORDER BY month_num, year"""
DAILY_OVERLAY_SQL = _P.with_ctes(*_DAILY, _P.COMPARISON_DAYS) + """
SELECT year, '2000-' || strftime(day, '%m-%d') AS day_key, nb_trips FROM comparison"""
TOP_ZONES_SQL = _P.with_ctes(_P.CLEAN_TRIPS, _P.ZONES, _P.ZONE_KPIS) + """
SELECT CAST(row_number() OVER (ORDER BY total_revenue_usd DESC, zone_id) AS INTEGER) AS rank, zone_id,
       COALESCE(substr(zone_name, 1, 25), CAST(zone_id AS VARCHAR)) AS label, total_revenue_usd / 1000 AS revenue_k
FROM zone_kpis ORDER BY total_revenue_usd DESC, zone_id LIMIT 15"""
WEATHER_DEMAND_PAIRS_SQL = _P.with_ctes(*_DAILY, _P.WEATHER_HOURS, _P.PAIRS) + "\nSELECT * FROM pairs"
_TREND = """
SELECT year, count(*) AS n, regr_slope(nb_trips, {x}) AS slope, regr_intercept(nb_trips, {x}) AS intercept,
       regr_r2(nb_trips, {x}) AS r2
FROM pairs GROUP BY year"""
TEMPERATURE_TREND_SQL = _P.with_ctes(*_DAILY, _P.WEATHER_HOURS, _P.PAIRS) + _TREND.format(x="avg_temp")
PRECIPITATION_TREND_SQL = _P.with_ctes(*_DAILY, _P.WEATHER_HOURS, _P.PAIRS) + _TREND.format(x="total_precip")
WEATHER_CONDITION_DEMAND_SQL = _P.with_ctes(*_DAILY, _P.WEATHER_HOURS, _P.WEATHER_DAILY, _P.IMPACT) + """
SELECT weather_condition, temp_category, count(*) AS days, avg(nb_trips) AS avg_nb_trips,
       avg(avg_fare_usd) AS avg_fare_usd, sum(total_revenue_usd) AS total_revenue_usd
FROM impact GROUP BY weather_condition, temp_category"""
ZONE_WEATHER_PERFORMANCE_SQL = _P.with_ctes(*_DAILY, _P.ZONES, _P.WEATHER_HOURS, _P.WEATHER_DAILY, _P.IMPACT) + """
SELECT t.PULocationID AS zone_id, z.zone_name, COALESCE(i.weather_condition, 'Sec') AS weather_condition,
       count(DISTINCT t.day) AS days, count(*) AS nb_trips, count(*) / count(DISTINCT t.day) AS trips_per_day,
       avg(t.fare_amount) AS avg_fare_usd
FROM mart t LEFT JOIN impact i ON t.day = i.day LEFT JOIN zones z ON t.PULocationID = z.zone_id
GROUP BY t.PULocationID, z.zone_name, COALESCE(i.weather_condition, 'Sec')"""
TRIPS_SUMMARY_SQL = _P.with_ctes(*_DAILY) + f"""
SELECT CAST(COALESCE(sum(nb_trips), 0) AS BIGINT) AS total_trips, count(*) AS days_count,
       {_P.hu_mean('avg_distance_km')} AS avg_distance_km, {_P.hu_mean('avg_fare_usd')} AS avg_fare_usd,
       COALESCE({_P.hu_sum('total_revenue_usd')}, 0) AS total_revenue_usd
FROM daily"""
WEATHER_SUMMARY_SQL = _P.with_ctes(_P.WEATHER_HOURS) + f"""
SELECT {_P.hu_mean('temperature_2m')} AS avg_temperature_c, {_P.hu_min('temperature_2m')} AS min_temperature_c,
       {_P.hu_max('temperature_2m')} AS max_temperature_c, {_P.hu_sum('precipitation')} AS total_precipitation_mm,
       count(*) AS records_count
FROM hours"""
