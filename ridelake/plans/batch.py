"""Batch queries over a folder of source tables: cleaning, weather, zones, marts and the star schema.

Each function takes a Spark session and the folder holding the source tables and returns
a lazy DataFrame. The jobs that write these tables live in :mod:`ridelake.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import disclosure, flows, forecast, marts, star, trips, weather, zones
from ridelake.plans import sqlparts
from ridelake.plans.inputs import Inputs
from ridelake.sources.schemas import TRIP_COLUMNS


def kpi_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trip KPIs over the mart window, by day."""
    return Inputs(spark, folder).daily(ordered=True)


def kpi_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup zone KPIs with zone names, by trip count descending."""
    return Inputs(spark, folder).zone_kpis(ordered=True)


def dm_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Day by pickup-zone performance mart."""
    return Inputs(spark, folder).performance()


def api_export(spark: SparkSession, folder: str) -> DataFrame:
    """Day by pickup-zone export for the API."""
    return marts.api_export(Inputs(spark, folder).performance())


def weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather aggregates of all silver weather hours."""
    return Inputs(spark, folder).weather_by_day()


def dm_weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trip KPIs beside the day's weather and labels."""
    return Inputs(spark, folder).impact()


def zones_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Zone lookup renamed, ids listed more than once rejected."""
    return Inputs(spark, folder).zones()


def zone_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Zone ids listed more than once."""
    return zones.zone_rejects(Inputs(spark, folder).zone_lookup())


def weather_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Weather hour positions that silver weather drops, with the reason."""
    return weather.weather_rejects(Inputs(spark, folder).weather_docs())


def filter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips passing the alternative distance and total-amount rule."""
    return trips.filter_outliers(Inputs(spark, folder).trips())


def impute_missing(spark: SparkSession, folder: str, column: str = "passenger_count", value: float = 0) -> DataFrame:
    """Raw trips with missing values of one column filled with a constant."""
    return trips.impute_missing(Inputs(spark, folder).trips(), column, value)


def trip_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips that silver cleaning drops, with the first failed rule."""
    return trips.trip_rejects(Inputs(spark, folder).trips())


def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips (all pickup dates)."""
    return Inputs(spark, folder).clean_trips()


def silver_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Silver weather hours."""
    return Inputs(spark, folder).hours()


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension: one row per day with trips."""
    return star.dim_date(Inputs(spark, folder).daily())


def dim_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Zone dimension without names."""
    return star.dim_zone(marts.zone_totals(Inputs(spark, folder).mart_trips()))


def dim_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather dimension, one row per day with trips."""
    return star.dim_weather(Inputs(spark, folder).impact())


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trip fact keyed by date."""
    return star.fact_trips(Inputs(spark, folder).daily())


def star_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse copy of the performance mart without zone names."""
    return star.star_performance(marts.day_zone_totals(Inputs(spark, folder).mart_trips()))


def star_weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse copy of the weather impact mart, column subset."""
    return star.star_weather_impact(Inputs(spark, folder).impact())


def restated_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mart days that a monthly trip file still changes after their own month was delivered."""
    return trips.restated_days(Inputs(spark, folder).mart_trips())


def zone_demand_forecast(
    spark: SparkSession, folder: str, train_from: dt.date = trips.MART_DATE_FROM, train_to: dt.date = dt.date(2025, 2, 28), until: dt.date = trips.MART_DATE_TO
) -> DataFrame:
    """Daily trips of each pickup zone in the month after the training days, predicted and as they were."""
    return forecast.zone_demand_forecast(Inputs(spark, folder, train_from, until).mart_trips(), train_from, train_to, until)


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup zone, how many silver trips their hour and route still single out."""
    return disclosure.reidentification_risk(Inputs(spark, folder).clean_trips())


def zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips between each pair of zones beside the flow back."""
    return flows.zone_flows(Inputs(spark, folder).mart_trips())


def zone_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each pickup zone's share of the day's fare revenue."""
    return flows.zone_revenue_share(Inputs(spark, folder).mart_trips())


def trip_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of each monthly trip file: missing values and the range and middle of numbers."""
    return flows.file_profile(Inputs(spark, folder).trips())


# DuckDB SQL stating what the queries above return, over the source tables as views.
_P = sqlparts
KPI_DAILY_SQL = _P.with_ctes(_P.CLEAN_TRIPS, _P.KPI_DAILY) + "\nSELECT * FROM daily ORDER BY day"
KPI_ZONE_SQL = _P.with_ctes(_P.CLEAN_TRIPS, _P.ZONES, _P.ZONE_KPIS) + "\nSELECT * FROM zone_kpis ORDER BY nb_trips DESC"
DM_PERFORMANCE_SQL = _P.with_ctes(_P.CLEAN_TRIPS, _P.ZONES, _P.PERFORMANCE) + "\nSELECT * FROM performance"
API_EXPORT_SQL = (
    _P.with_ctes(_P.CLEAN_TRIPS, _P.ZONES, _P.PERFORMANCE)
    + "\nSELECT day, zone_id, zone_name, borough, nb_trips, avg_fare_usd FROM performance"
)
WEATHER_DAILY_SQL = _P.with_ctes(_P.WEATHER_HOURS, _P.WEATHER_DAILY) + "\nSELECT * FROM weather_by_day"
DM_WEATHER_IMPACT_SQL = (
    _P.with_ctes(_P.CLEAN_TRIPS, _P.KPI_DAILY, _P.WEATHER_HOURS, _P.WEATHER_DAILY, _P.IMPACT) + "\nSELECT * FROM impact"
)
ZONES_CLEAN_SQL = _P.with_ctes(_P.ZONES) + "\nSELECT CAST(zone_id AS INTEGER) AS zone_id, borough, zone_name, service_zone FROM zones"
WEATHER_REJECTS_SQL = _P.with_ctes(_P.WEATHER_HOURS) + """
SELECT month, CAST(position AS INTEGER) AS position, datetime,
       CASE WHEN date IS NULL THEN 'bad_time' ELSE 'null_value' END AS reason
FROM positions
WHERE date IS NULL OR temperature_2m IS NULL OR precipitation IS NULL OR windspeed_10m IS NULL OR weathercode IS NULL
UNION ALL
SELECT month, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), 'no_data' FROM weather_docs
WHERE hourly IS NULL OR hourly.time IS NULL"""
FILTER_OUTLIERS_SQL = """
SELECT * FROM trip_records
WHERE trip_distance > 0 AND trip_distance < 100 AND NOT isnan(trip_distance)
  AND total_amount > 0 AND NOT isnan(total_amount)"""
IMPUTE_MISSING_SQL = """
SELECT * REPLACE (CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 0.0
                       ELSE passenger_count END AS passenger_count)
FROM trip_records"""
TRIP_REJECTS_SQL = """
WITH labelled AS (
  SELECT *,
    CASE
      WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
           OR PULocationID IS NULL OR DOLocationID IS NULL THEN 'null_key'
      WHEN NOT COALESCE(fare_amount > 0 AND fare_amount < 500 AND NOT isnan(fare_amount), false) THEN 'fare'
      WHEN NOT COALESCE(trip_distance > 0 AND trip_distance < 200 AND NOT isnan(trip_distance), false) THEN 'distance'
      WHEN NOT COALESCE(passenger_count > 0 AND passenger_count <= 8 AND NOT isnan(passenger_count), false) THEN 'passengers'
    END AS reason
  FROM trip_records
),
repeats AS (
  SELECT * EXCLUDE (reason),
         row_number() OVER (PARTITION BY """ + ", ".join(TRIP_COLUMNS) + """) AS copy_no
  FROM labelled WHERE reason IS NULL
)
SELECT * FROM labelled WHERE reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (copy_no), 'duplicate' AS reason FROM repeats WHERE copy_no > 1"""
SILVER_TRIPS_SQL = _P.with_ctes(_P.CLEAN_TRIPS) + """
SELECT * EXCLUDE (VendorID), CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       sha256(CAST(VendorID AS VARCHAR)) AS vendor_pseudo
FROM clean"""
SILVER_WEATHER_SQL = _P.with_ctes(_P.WEATHER_HOURS) + "\nSELECT * FROM hours"
DIM_DATE_SQL = _P.with_ctes(_P.CLEAN_TRIPS, _P.KPI_DAILY) + """
SELECT day AS date_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(day(day) AS INTEGER) AS day_of_month, CAST(dayofweek(day) + 1 AS INTEGER) AS day_of_week
FROM daily"""
DIM_ZONE_SQL = (
    _P.with_ctes(_P.CLEAN_TRIPS, _P.ZONES, _P.ZONE_KPIS)
    + "\nSELECT zone_id, nb_trips, avg_fare_usd, total_revenue_usd FROM zone_kpis"
)
DIM_WEATHER_SQL = _P.with_ctes(_P.CLEAN_TRIPS, _P.KPI_DAILY, _P.WEATHER_HOURS, _P.WEATHER_DAILY, _P.IMPACT) + """
SELECT day AS date_id, avg_temp_c, min_temp_c, max_temp_c, total_precip_mm, avg_wind_kmh,
       weather_condition, temp_category
FROM impact"""
FACT_TRIPS_SQL = _P.with_ctes(_P.CLEAN_TRIPS, _P.KPI_DAILY) + """
SELECT day AS date_id, nb_trips, avg_distance_km, avg_fare_usd, total_revenue_usd, avg_passengers FROM daily"""
STAR_PERFORMANCE_SQL = _P.with_ctes(_P.CLEAN_TRIPS, _P.ZONES, _P.PERFORMANCE) + """
SELECT day, zone_id, nb_trips, total_revenue_usd, avg_fare_usd, avg_distance_km, avg_passengers, avg_tip_usd
FROM performance"""
STAR_WEATHER_IMPACT_SQL = _P.with_ctes(_P.CLEAN_TRIPS, _P.KPI_DAILY, _P.WEATHER_HOURS, _P.WEATHER_DAILY, _P.IMPACT) + """
SELECT day, nb_trips, avg_fare_usd, total_revenue_usd, avg_temp_c, total_precip_mm, weather_condition, temp_category
FROM impact"""

RESTATED_DAYS_SQL = _P.with_ctes(_P.CLEAN_TRIPS) + f"""
SELECT source_month AS month, day, count(*) AS late_trips, {_P.hu_sum('fare_amount')} AS late_revenue_usd
FROM mart WHERE strftime(day, '%Y-%m') < source_month GROUP BY source_month, day"""
#: Zones, days and actual trips of the forecast; the predictions are checked against an error bound instead.
ZONE_DEMAND_SQL = _P.with_ctes(_P.CLEAN_TRIPS) + """,
zones AS (SELECT DISTINCT PULocationID AS zone_id FROM mart WHERE day <= DATE '2025-02-28'),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-03-01', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, z.zone_id, (SELECT count(*) FROM mart m WHERE m.day = d.day AND m.PULocationID = z.zone_id) AS actual_trips
FROM zones z, days d"""
REIDENTIFICATION_RISK_SQL = _P.with_ctes(_P.CLEAN_TRIPS) + """,
sized AS (SELECT PULocationID AS zone_id, count(*) OVER (PARTITION BY date_trunc('hour', tpep_pickup_datetime), PULocationID, DOLocationID) AS n FROM clean)
SELECT zone_id, count(*) AS trips, count(*) FILTER (WHERE n = 1) AS unique_trips, count(*) FILTER (WHERE n < 5) AS exposed_trips,
       count(*) FILTER (WHERE n < 5) / count(*) AS exposed_share
FROM sized GROUP BY zone_id"""
ZONE_FLOWS_SQL = _P.with_ctes(_P.CLEAN_TRIPS) + f""",
flows AS (
  SELECT PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id, count(*) AS nb_trips,
         {_P.hu_mean('fare_amount')} AS avg_fare_usd, {_P.hu_mean('trip_distance')} AS avg_distance_km
  FROM mart GROUP BY ALL
)
SELECT f.pickup_zone_id, f.dropoff_zone_id, f.nb_trips, COALESCE(b.nb_trips, 0) AS return_trips, f.avg_fare_usd, f.avg_distance_km
FROM flows f LEFT JOIN flows b ON b.pickup_zone_id = f.dropoff_zone_id AND b.dropoff_zone_id = f.pickup_zone_id"""
ZONE_REVENUE_SHARE_SQL = _P.with_ctes(_P.CLEAN_TRIPS) + f"""
SELECT day, PULocationID AS zone_id, {_P.hu_sum('fare_amount')} AS total_revenue_usd,
       sum(fare_amount) / sum(sum(fare_amount)) OVER (PARTITION BY day) AS revenue_share
FROM mart GROUP BY day, PULocationID"""
