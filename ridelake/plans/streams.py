"""Streaming jobs over the stored ride-event messages, read as a stream.

Each function starts a checkpointed streaming query over the ``ride_messages`` files of a
folder, lets it process everything available, and returns the table the query wrote.
Run again with the same ``lake_root``, a query resumes from its checkpoint and adds nothing
for messages it has already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans import sqlparts
from ridelake.plans.inputs import MESSAGES
from ridelake.plans.storage import Lake, lake_for
from ridelake.sources.tables import table_path
from ridelake.streaming import aggregates as agg
from ridelake.streaming.fleet_status import read_fleet_status, start_fleet_status
from ridelake.streaming.ride_stream import StreamSinks, read_serving, start_ride_stream
from ridelake.streaming.source import read_stored_messages


#: Files of stored messages in one micro-batch, so that a long history is read in many.
FILES_PER_BATCH = 64


def stream_sinks(lake: Lake) -> StreamSinks:
    return StreamSinks(
        archive=lake.stream("archive"),
        serving=lake.stream("serving"),
        rejects=lake.stream("rejects"),
        keys=lake.stream("keys"),
        checkpoint=lake.checkpoint("ride_stream"),
    )


def _stored_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_stored_messages(spark, table_path(folder, MESSAGES), FILES_PER_BATCH)


def ride_stream_job(spark: SparkSession, folder: str, lake_root: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Run the ride stream over what is there of ``messages`` and return the serving table it wrote.

    ``messages`` is a stream, for example of a live topic; the stored messages by default.
    """
    lake = lake_for(spark, lake_root, "ride_stream")
    sinks = stream_sinks(lake)
    start_ride_stream(_stored_messages(spark, folder) if messages is None else messages, sinks, available_now=True).awaitTermination()
    return read_serving(spark, sinks.serving)


def fleet_status_job(spark: SparkSession, folder: str, lake_root: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Bring the table of every taxi's latest event up to date with what is there of ``messages``, and return it.

    ``messages`` is a stream, for example of a live topic; the stored messages by default.
    """
    lake = lake_for(spark, lake_root, "fleet_status")
    path = lake.stream("fleet_status")
    stream = _stored_messages(spark, folder) if messages is None else messages
    start_fleet_status(stream, path, lake.checkpoint("fleet_status"), available_now=True).awaitTermination()
    return read_fleet_status(spark, path)


def _run_aggregate(spark: SparkSession, folder: str, lake_root: str | None, name: str, running: agg.Running) -> DataFrame:
    lake = lake_for(spark, lake_root, name)
    path = lake.stream(name)
    agg.start_aggregate(_stored_messages(spark, folder), running, path, lake.checkpoint(name), available_now=True).awaitTermination()
    return agg.read_running(spark, running, path)


def stream_events_count(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Running count of served events."""
    return _run_aggregate(spark, folder, lake_root, "events_count", agg.EVENTS_COUNT)


def stream_realtime_kpis(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Running mean and total amount and mean distance."""
    return _run_aggregate(spark, folder, lake_root, "realtime_kpis", agg.REALTIME_KPIS)


def stream_anomaly_count(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Running count of events and of events above the alert threshold."""
    return _run_aggregate(spark, folder, lake_root, "anomaly_count", agg.ANOMALY_COUNT)


def stream_trips_by_borough(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Running events per pickup borough."""
    return _run_aggregate(spark, folder, lake_root, "trips_by_borough", agg.TRIPS_BY_BOROUGH)


def stream_payment_counts(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Running events per payment type."""
    return _run_aggregate(spark, folder, lake_root, "payment_counts", agg.PAYMENT_COUNTS)


def stream_revenue_by_borough(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Running events and mean amount per pickup borough."""
    return _run_aggregate(spark, folder, lake_root, "revenue_by_borough", agg.REVENUE_BY_BOROUGH)


def ride_events_hourly(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Running events, fares and late events per event-time hour, late events included."""
    return _run_aggregate(spark, folder, lake_root, "events_hourly", agg.EVENTS_BY_HOUR)


# DuckDB SQL stating the final result of each stream over the whole message table.
_P = sqlparts
_SERVED = _P.with_ctes(_P.SERVED_EVENTS)
_AMOUNT = _P.read_number("total_amount")
STREAM_EVENTS_COUNT_SQL = _SERVED + "\nSELECT count(*) AS events FROM served"
STREAM_REALTIME_KPIS_SQL = _SERVED + f"""
SELECT avg({_AMOUNT}) AS avg_total_amount, COALESCE(sum({_AMOUNT}), 0) AS sum_total_amount,
       avg({_P.read_number('trip_distance')}) AS avg_trip_distance
FROM served"""
STREAM_ANOMALY_COUNT_SQL = _SERVED + f"""
SELECT count(*) AS events, count(*) FILTER (WHERE {_AMOUNT} > 55) AS anomalies FROM served"""
STREAM_TRIPS_BY_BOROUGH_SQL = _SERVED + """
SELECT pickup_borough AS borough, count(*) AS events FROM served
WHERE pickup_borough IS NOT NULL GROUP BY pickup_borough"""
STREAM_PAYMENT_COUNTS_SQL = _SERVED + """
SELECT payment_type, count(*) AS events FROM served WHERE payment_type IS NOT NULL GROUP BY payment_type"""
STREAM_REVENUE_BY_BOROUGH_SQL = _SERVED + f"""
SELECT pickup_borough AS borough, count(*) AS events, avg({_AMOUNT}) AS avg_total_amount FROM served
WHERE pickup_borough IS NOT NULL GROUP BY pickup_borough"""
RIDE_EVENTS_HOURLY_SQL = _SERVED + """
SELECT make_timestamp(CAST(floor("timestamp" / 3600) * 3600000000 AS BIGINT)) AS window_start, count(*) AS events,
       sum(fare) AS fare_sum,
       count(*) FILTER (WHERE broker_ts > to_timestamp("timestamp") + INTERVAL 10 MINUTE) AS late_events
FROM served GROUP BY 1"""

FLEET_STATUS_SQL = _SERVED + """,
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY taxi_id) AS events,
         row_number() OVER (PARTITION BY taxi_id ORDER BY "timestamp" DESC, topic, msg_partition, msg_offset) AS place
  FROM served
)
SELECT taxi_id, events, "timestamp" AS last_seen, topic, msg_partition AS source_partition, msg_offset AS source_offset,
       round_even(pickup_lat, 2) AS pickup_lat, round_even(pickup_lon, 2) AS pickup_lon,
       round_even(dropoff_lat, 2) AS dropoff_lat, round_even(dropoff_lon, 2) AS dropoff_lon, speed, fare
FROM ranked WHERE place = 1"""
