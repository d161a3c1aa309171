"""Shared pieces of the DuckDB SQL that states what the queries return.

The SQL reads the source tables as views named ``trip_records``, ``weather_docs``,
``zone_lookup``, ``landing_log`` and ``ride_messages``. Rounded measures are computed from
integer cents, which is exact for inputs with at most two decimals: the mean of ``n``
values summing to ``s`` cents rounds half up to ``(2|s| + n) div 2n`` cents.
"""

from __future__ import annotations


def cents(x: str) -> str:
    return f"CAST(round({x} * 100) AS HUGEINT)"


def hu_mean(x: str) -> str:
    c = cents(x)
    return (
        f"(CASE WHEN count({x}) > 0 THEN CAST(sign(sum({c})) * "
        f"((2 * abs(sum({c})) + count({x})) // (2 * count({x}))) AS DOUBLE) / 100 END)"
    )


def hu_sum(x: str) -> str:
    return f"(CAST(sum({cents(x)}) AS DOUBLE) / 100)"


def hu_min(x: str) -> str:
    return f"(CAST(min({cents(x)}) AS DOUBLE) / 100)"


def hu_max(x: str) -> str:
    return f"(CAST(max({cents(x)}) AS DOUBLE) / 100)"


CLEAN_TRIPS = """
clean AS (
  SELECT DISTINCT * FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND fare_amount > 0 AND fare_amount < 500 AND NOT isnan(fare_amount)
    AND trip_distance > 0 AND trip_distance < 200 AND NOT isnan(trip_distance)
    AND passenger_count > 0 AND passenger_count <= 8 AND NOT isnan(passenger_count)
),
mart AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS day FROM clean
  WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
)"""

ZONES = """
zones AS (
  SELECT LocationID AS zone_id, any_value(Borough) AS borough, any_value(Zone) AS zone_name,
         any_value(service_zone) AS service_zone
  FROM zone_lookup GROUP BY LocationID HAVING count(*) = 1
)"""

WEATHER_HOURS = """
exploded AS (
  SELECT month, hourly, unnest(hourly.time) AS datetime, generate_subscripts(hourly.time, 1) AS pos
  FROM weather_docs
),
positions AS (
  SELECT month, pos - 1 AS position, datetime,
         hourly.temperature_2m[pos] AS temperature_2m, hourly.precipitation[pos] AS precipitation,
         hourly.windspeed_10m[pos] AS windspeed_10m, hourly.weathercode[pos] AS weathercode,
         COALESCE(TRY_CAST(datetime AS DATE), CAST(TRY_CAST(datetime AS TIMESTAMP) AS DATE)) AS date
  FROM exploded
),
hours AS (
  SELECT datetime, temperature_2m, precipitation, windspeed_10m, weathercode, date FROM positions
  WHERE datetime IS NOT NULL AND temperature_2m IS NOT NULL AND precipitation IS NOT NULL
    AND windspeed_10m IS NOT NULL AND weathercode IS NOT NULL AND date IS NOT NULL
)"""

KPI_DAILY = f"""
daily AS (
  SELECT day, count(*) AS nb_trips,
         {hu_mean('trip_distance')} AS avg_distance_km,
         {hu_mean('fare_amount')} AS avg_fare_usd,
         {hu_sum('fare_amount')} AS total_revenue_usd,
         {hu_mean('passenger_count')} AS avg_passengers
  FROM mart GROUP BY day
)"""

WEATHER_DAILY = f"""
weather_by_day AS (
  SELECT date AS day,
         {hu_mean('temperature_2m')} AS avg_temp_c,
         {hu_min('temperature_2m')} AS min_temp_c,
         {hu_max('temperature_2m')} AS max_temp_c,
         {hu_sum('precipitation')} AS total_precip_mm,
         {hu_mean('windspeed_10m')} AS avg_wind_kmh
  FROM hours GROUP BY date
)"""

IMPACT = """
impact AS (
  SELECT d.day, d.nb_trips, d.avg_fare_usd, d.total_revenue_usd,
         w.avg_temp_c, w.min_temp_c, w.max_temp_c, w.total_precip_mm, w.avg_wind_kmh,
         CASE WHEN w.total_precip_mm > 5 THEN 'Pluie forte'
              WHEN w.total_precip_mm > 0 THEN 'Pluie légère' ELSE 'Sec' END AS weather_condition,
         CASE WHEN w.avg_temp_c < 0 THEN 'Gel' WHEN w.avg_temp_c < 5 THEN 'Froid'
              WHEN w.avg_temp_c < 15 THEN 'Frais' ELSE 'Doux' END AS temp_category
  FROM daily d LEFT JOIN weather_by_day w ON d.day = w.day
)"""

PERFORMANCE = f"""
performance AS (
  SELECT t.day, t.PULocationID AS zone_id, z.zone_name, z.borough, count(*) AS nb_trips,
         {hu_sum('t.fare_amount')} AS total_revenue_usd,
         {hu_mean('t.fare_amount')} AS avg_fare_usd,
         {hu_mean('t.trip_distance')} AS avg_distance_km,
         {hu_mean('t.passenger_count')} AS avg_passengers,
         {hu_mean('t.tip_amount')} AS avg_tip_usd
  FROM mart t LEFT JOIN zones z ON t.PULocationID = z.zone_id
  GROUP BY t.day, t.PULocationID, z.zone_name, z.borough
)"""

ZONE_KPIS = f"""
zone_kpis AS (
  SELECT t.PULocationID AS zone_id, z.zone_name, z.borough, z.service_zone, count(*) AS nb_trips,
         {hu_mean('t.fare_amount')} AS avg_fare_usd,
         {hu_mean('t.trip_distance')} AS avg_distance_km,
         {hu_sum('t.fare_amount')} AS total_revenue_usd
  FROM mart t LEFT JOIN zones z ON t.PULocationID = z.zone_id
  GROUP BY t.PULocationID, z.zone_name, z.borough, z.service_zone
)"""

COMPARISON_DAYS = """
comparison AS (
  SELECT *, CAST(year(day) AS VARCHAR) AS year, CAST(month(day) AS INTEGER) AS month_num,
         CASE month(day) WHEN 1 THEN 'Jan' WHEN 2 THEN 'Fev' WHEN 3 THEN 'Mar' END AS month_lbl
  FROM daily WHERE year(day) IN (2024, 2025) AND month(day) IN (1, 2, 3)
)"""

PAIRS = """
pairs AS (
  SELECT d.day, d.nb_trips, w.avg_temp, w.total_precip, CAST(year(d.day) AS VARCHAR) AS year,
         CAST(month(d.day) AS INTEGER) AS month_num,
         CASE month(d.day) WHEN 1 THEN 'Jan' WHEN 2 THEN 'Fev' WHEN 3 THEN 'Mar' WHEN 4 THEN 'Avr' END AS month_lbl
  FROM daily d JOIN (
    SELECT date AS day, avg(temperature_2m) AS avg_temp, sum(precipitation) AS total_precip
    FROM hours GROUP BY date) w ON d.day = w.day
)"""

# Served ride events: well-formed JSON objects whose eight required fields are JSON
# numbers (whole ones for taxi_id and speed), one per (topic, partition, offset).
SERVED_EVENTS = """
messages AS (SELECT DISTINCT * FROM ride_messages),
typed AS (
  SELECT *, COALESCE(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS well_formed
  FROM messages
),
docs AS (SELECT *, CASE WHEN well_formed THEN value END AS doc FROM typed),
served AS (
  SELECT topic, msg_partition, msg_offset, broker_ts, value,
         CAST(json_extract(doc, '$.taxi_id') AS BIGINT) AS taxi_id,
         CAST(json_extract(doc, '$.pickup_lat') AS DOUBLE) AS pickup_lat,
         CAST(json_extract(doc, '$.pickup_lon') AS DOUBLE) AS pickup_lon,
         CAST(json_extract(doc, '$.dropoff_lat') AS DOUBLE) AS dropoff_lat,
         CAST(json_extract(doc, '$.dropoff_lon') AS DOUBLE) AS dropoff_lon,
         CAST(json_extract(doc, '$.speed') AS INTEGER) AS speed,
         CAST(json_extract(doc, '$.fare') AS DOUBLE) AS fare,
         CAST(json_extract(doc, '$.timestamp') AS DOUBLE) AS "timestamp",
         json_extract_string(doc, '$.total_amount') AS total_amount,
         json_extract_string(doc, '$.trip_distance') AS trip_distance,
         json_extract_string(doc, '$.passenger_count') AS passenger_count,
         json_extract_string(doc, '$.pickup_borough') AS pickup_borough,
         json_extract_string(doc, '$.payment_type') AS payment_type
  FROM docs
  WHERE json_type(doc, '$.taxi_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND CAST(json_extract(doc, '$.taxi_id') AS DOUBLE) = floor(CAST(json_extract(doc, '$.taxi_id') AS DOUBLE))
    AND json_type(doc, '$.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND CAST(json_extract(doc, '$.speed') AS DOUBLE) = floor(CAST(json_extract(doc, '$.speed') AS DOUBLE))
    AND json_type(doc, '$.pickup_lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(doc, '$.pickup_lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(doc, '$.dropoff_lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(doc, '$.dropoff_lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(doc, '$.fare') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(doc, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)"""


def read_number(x: str) -> str:
    """A finite decimal number read from JSON text after trimming whitespace, else null."""
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
