"""Real-time API and dashboard queries over the ride-event messages, read as a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import events as ev
from ridelake.operators.deliveries import serving_history
from ridelake.plans import sqlparts
from ridelake.plans.inputs import Inputs


_LATEST = ["taxi_id", "timestamp", "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon", "speed", "fare"]


def decode_ride_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed event rows, one per distinct message, marking messages that are not JSON objects."""
    return ev.decode_ride_events(Inputs(spark, folder).messages())


def decode_ride_events_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The optional fields of each message as text, numbers with the characters they were sent with."""
    return ev.optional_fields_as_sent(Inputs(spark, folder).messages())


def ride_event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be served, with the reason."""
    return ev.ride_event_rejects(Inputs(spark, folder).messages())


def archive_ride_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed message under its UTC arrival date."""
    return ev.archive_rows(Inputs(spark, folder).messages())


def serving_events(spark: SparkSession, folder: str) -> DataFrame:
    """Served form of each valid ride event."""
    return ev.serving_events(Inputs(spark, folder).messages())


def latest_events(spark: SparkSession, folder: str, n: int | None = 10) -> DataFrame:
    """The most recent served events by event time."""
    return ev.latest_events(Inputs(spark, folder).served(_LATEST), n)


def events_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of served events."""
    return ev.events_count(Inputs(spark, folder).served([]))


def realtime_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and total passenger amount and mean distance over served events."""
    return ev.realtime_kpis(Inputs(spark, folder).served(["total_amount", "trip_distance"]))


def flag_anomalies(spark: SparkSession, folder: str, threshold: float = ev.ANOMALY_THRESHOLD) -> DataFrame:
    """Each served event flagged when its amount exceeds the threshold."""
    return ev.flag_anomalies(Inputs(spark, folder).served(["total_amount"]), threshold)


def amount_histogram(spark: SparkSession, folder: str, bins: int = 15) -> DataFrame:
    """Served event amounts in equal-width bins from the minimum to the maximum."""
    return ev.amount_histogram(Inputs(spark, folder).served(["total_amount"]), bins)


def trips_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Served events per pickup borough, largest first."""
    return ev.trips_by_borough(Inputs(spark, folder).served(["pickup_borough"]))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of served events per payment type."""
    return ev.payment_mix(Inputs(spark, folder).served(["payment_type"]))


def revenue_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Mean passenger amount per pickup borough, lowest first."""
    return ev.revenue_by_borough(Inputs(spark, folder).served(["pickup_borough", "total_amount"]))


def coerce_event_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric amount, distance and passenger count of each served event."""
    return ev.coerce_event_numbers(Inputs(spark, folder).served(["total_amount", "trip_distance", "passenger_count"]))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles, 90th and 99th percentiles of served event amounts."""
    return ev.amount_quantiles(Inputs(spark, folder).served(["total_amount"]))


def approx_active_taxis_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct taxis sending served events per UTC day."""
    return ev.active_taxis_daily(Inputs(spark, folder).served(["timestamp", "taxi_id"]))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour, how far broker time runs behind event time, to size stream watermarks."""
    return ev.late_arrival_profile(Inputs(spark, folder).served(["broker_ts", "timestamp"]))


def events_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Served events, fares and late events per event-time hour (batch form)."""
    return ev.events_by_hour(Inputs(spark, folder).served(["event_time", "fare", "broker_ts"]))


def serving_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Served events as many consumer runs stored them: one row per message, from its earliest delivery."""
    src = Inputs(spark, folder)
    return serving_history(src.messages(), src.deliveries())


# DuckDB SQL stating what the queries above return, over the source tables as views.
_P = sqlparts
_SERVED = _P.with_ctes(_P.SERVED_EVENTS)
_AMOUNT = _P.read_number("total_amount")
EVENTS_COUNT_SQL = _SERVED + "\nSELECT count(*) AS events_count FROM served"
REALTIME_KPIS_SQL = _SERVED + f"""
SELECT avg({_AMOUNT}) AS avg_total_amount, COALESCE(sum({_AMOUNT}), 0) AS sum_total_amount,
       avg({_P.read_number('trip_distance')}) AS avg_trip_distance
FROM served"""
FLAG_ANOMALIES_SQL = _SERVED + f"""
SELECT msg_partition AS source_partition, msg_offset AS source_offset, {_AMOUNT} AS amount,
       COALESCE({_AMOUNT} > 55, false) AS is_anomaly
FROM served"""
TRIPS_BY_BOROUGH_SQL = _SERVED + """
SELECT pickup_borough AS borough, count(*) AS events FROM served
WHERE pickup_borough IS NOT NULL GROUP BY pickup_borough ORDER BY events DESC"""
PAYMENT_MIX_SQL = _SERVED + """
SELECT payment_type, count(*) AS events,
       count(*) / (SELECT count(*) FROM served WHERE payment_type IS NOT NULL) AS share,
       (SELECT count(*) FROM served) AS all_events
FROM served WHERE payment_type IS NOT NULL GROUP BY payment_type"""
REVENUE_BY_BOROUGH_SQL = _SERVED + f"""
SELECT pickup_borough AS borough, avg({_AMOUNT}) AS avg_total_amount FROM served
WHERE pickup_borough IS NOT NULL GROUP BY pickup_borough ORDER BY avg_total_amount"""
COERCE_EVENT_NUMBERS_SQL = _SERVED + f"""
SELECT msg_partition AS source_partition, msg_offset AS source_offset, {_AMOUNT} AS total_amount,
       {_P.read_number('trip_distance')} AS trip_distance, {_P.read_number('passenger_count')} AS passenger_count
FROM served"""
AMOUNT_HISTOGRAM_SQL = _SERVED + f"""
, amounts AS (SELECT {_AMOUNT} AS amount FROM served WHERE {_AMOUNT} IS NOT NULL),
bounds AS (SELECT min(amount) AS lo, max(amount) AS hi FROM amounts),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1
              ELSE LEAST(GREATEST(CAST(floor((amount - lo) * 15 / (hi - lo)) AS INTEGER) + 1, 1), 15) END AS bin,
         lo, hi
  FROM amounts, bounds
)
SELECT bin, lo + (bin - 1) * ((hi - lo) / 15) AS bin_lo, lo + bin * ((hi - lo) / 15) AS bin_hi, count(*) AS count
FROM binned GROUP BY bin, lo, hi ORDER BY bin"""
LATEST_EVENTS_SQL = _SERVED + """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, msg_partition, msg_offset) AS INTEGER) AS rank,
       msg_partition AS source_partition, msg_offset AS source_offset, taxi_id, "timestamp",
       round_even(pickup_lat, 2) AS pickup_lat, round_even(pickup_lon, 2) AS pickup_lon,
       round_even(dropoff_lat, 2) AS dropoff_lat, round_even(dropoff_lon, 2) AS dropoff_lon, speed, fare
FROM served ORDER BY "timestamp" DESC, msg_partition, msg_offset LIMIT 10"""
RIDE_EVENT_REJECTS_SQL = _SERVED + """
SELECT t.msg_partition, t.msg_offset, t.value,
       CASE WHEN t.well_formed THEN 'missing_field' ELSE 'malformed' END AS reason
FROM typed t ANTI JOIN served s
  ON t.topic = s.topic AND t.msg_partition = s.msg_partition AND t.msg_offset = s.msg_offset"""
ARCHIVE_RIDE_EVENTS_SQL = _SERVED + """
SELECT msg_partition, msg_offset, value AS payload,
       strftime(timezone('UTC', broker_ts), '%Y') AS year, strftime(timezone('UTC', broker_ts), '%m') AS month,
       strftime(timezone('UTC', broker_ts), '%d') AS day
FROM typed WHERE well_formed"""
APPROX_ACTIVE_TAXIS_DAILY_SQL = _SERVED + """
SELECT CAST(to_timestamp(floor("timestamp" / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS events, count(DISTINCT taxi_id) AS taxis
FROM served GROUP BY 1"""

_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _typed_field(name: str, sql_type: str) -> str:
    number = f"TRY_CAST(json_extract(doc, '$.{name}') AS DOUBLE)"
    return (
        f"CASE WHEN json_type(doc, '$.{name}') IN {_NUM} {'' if sql_type == 'DOUBLE' else f'AND {number} = floor({number}) '}"
        f"THEN TRY_CAST(json_extract(doc, '$.{name}') AS {sql_type}) END"
    )


DECODE_RIDE_EVENTS_SQL = _P.with_ctes(_P.SERVED_EVENTS) + f"""
SELECT msg_partition, msg_offset, timezone('UTC', broker_ts) AS broker_ts,
  {_typed_field('taxi_id', 'BIGINT')} AS taxi_id,
  {_typed_field('pickup_lat', 'DOUBLE')} AS pickup_lat,
  {_typed_field('pickup_lon', 'DOUBLE')} AS pickup_lon,
  {_typed_field('dropoff_lat', 'DOUBLE')} AS dropoff_lat,
  {_typed_field('dropoff_lon', 'DOUBLE')} AS dropoff_lon,
  {_typed_field('speed', 'INTEGER')} AS speed,
  {_typed_field('fare', 'DOUBLE')} AS fare,
  {_typed_field('timestamp', 'DOUBLE')} AS "timestamp",
  make_timestamp(CAST(floor({_typed_field('timestamp', 'DOUBLE')} * 1000000) AS BIGINT)) AS event_time,
  json_extract_string(doc, '$.total_amount') AS total_amount,
  json_extract_string(doc, '$.trip_distance') AS trip_distance,
  json_extract_string(doc, '$.passenger_count') AS passenger_count,
  json_extract_string(doc, '$.pickup_borough') AS pickup_borough,
  json_extract_string(doc, '$.payment_type') AS payment_type,
  NOT well_formed AS malformed
FROM docs"""

HISTORY = """
history AS (
  SELECT topic, msg_partition, msg_offset, count(*) AS deliveries, count(DISTINCT run_id) AS runs,
         arg_min(run_id, (delivered_at, delivery_id)) AS stored_run, min(delivered_at) AS stored_at
  FROM run_deliveries GROUP BY ALL
)"""
SERVING_TABLE_HISTORY_SQL = _P.with_ctes(_P.SERVED_EVENTS, HISTORY) + """
SELECT topic, msg_partition AS source_partition, msg_offset AS source_offset,
       sha256(concat_ws('/', topic, msg_partition, msg_offset)) AS event_id, taxi_id, "timestamp", fare,
       stored_run, timezone('UTC', stored_at) AS stored_at, deliveries, runs
FROM served JOIN history USING (topic, msg_partition, msg_offset)"""
STREAM_RECONCILIATION_SQL = _P.with_ctes(_P.SERVED_EVENTS, HISTORY) + """
SELECT m.topic, m.msg_partition, CAST(timezone('UTC', m.broker_ts) AS DATE) AS arrival_date, count(*) AS messages,
       count(*) FILTER (WHERE h.deliveries IS NOT NULL AND s.topic IS NOT NULL) AS served,
       count(*) FILTER (WHERE h.deliveries IS NOT NULL AND s.topic IS NULL) AS rejected,
       count(*) FILTER (WHERE h.deliveries IS NULL) AS lost, count(*) FILTER (WHERE h.deliveries > 1) AS redelivered
FROM messages m
LEFT JOIN history h ON h.topic = m.topic AND h.msg_partition = m.msg_partition AND h.msg_offset = m.msg_offset
LEFT JOIN served s ON s.topic = m.topic AND s.msg_partition = m.msg_partition AND s.msg_offset = m.msg_offset
GROUP BY ALL"""
#: Every delay of the late-arrival profile, from which its quantiles can be ranked.
ARRIVAL_DELAYS_SQL = _SERVED + """
SELECT CAST(epoch(broker_ts) AS BIGINT) - CAST(epoch(broker_ts) AS BIGINT) % 3600 AS hour, epoch_us(broker_ts) / 1e6 - "timestamp" AS delay
FROM served"""
