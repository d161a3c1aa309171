"""Deliveries of many consumer runs, and the table of every taxi's latest event."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ridelake.operators import events as ev
from ridelake.operators.deliveries import message_outcomes, reconcile, serving_history
from ridelake.plans import jobs, streams
from ridelake.plans.inputs import Inputs
from ridelake.plans.storage import Lake
from ridelake.sources.schemas import MESSAGE_KEY, MESSAGE_SCHEMA
from ridelake.streaming.fleet_status import read_fleet_status, start_fleet_status
from ridelake.streaming.source import read_message_files
from tests.compare import assert_same_rows

NOON = dt.datetime(2025, 1, 5, 12, tzinfo=dt.timezone.utc)


def message(offset, taxi=1, time=100.0, **fields):
    """A ride message made up for the test."""
    body = {"taxi_id": taxi, "pickup_lat": 1.005, "pickup_lon": 2, "dropoff_lat": 3, "dropoff_lon": 4, "speed": 5, "fare": 6, "timestamp": time} | fields
    return (offset, 0, "rides", NOON, json.dumps(body))


def deliveries(spark, rows):
    rows = [(i, run, "rides", 0, offset, NOON + dt.timedelta(minutes=minute)) for i, (run, offset, minute) in enumerate(rows)]
    return spark.createDataFrame(rows, "delivery_id long, run_id long, topic string, msg_partition int, msg_offset long, delivered_at timestamp")


def test_the_first_delivery_decides_and_replays_only_count(spark):
    stored = spark.createDataFrame([message(1), message(1), message(2, fare="6"), message(3), message(4, speed=None)], MESSAGE_SCHEMA)
    received = [(8, 1, 5), (7, 1, 5), (7, 1, 9), (9, 2, 1), (9, 2, 2), (9, 50, 1)]
    before = serving_history(stored, deliveries(spark, received)).collect()
    assert [(r.source_offset, r.stored_run, r.deliveries, r.runs) for r in before] == [(1, 8, 3, 2)]
    after = serving_history(stored, deliveries(spark, [*received, (10, 1, 60), (10, 3, 61)])).orderBy("source_offset").collect()
    assert after[0].stored_at == before[0].stored_at and (after[0].deliveries, after[0].runs) == (4, 3)
    counts = reconcile(message_outcomes(stored, deliveries(spark, received))).drop("topic", "msg_partition").collect()
    assert [tuple(r) for r in counts] == [(dt.date(2025, 1, 5), 4, 1, 1, 2, 2)]


def test_lost_messages_are_written_for_replay(spark, medium, lake_root):
    counts = jobs.stream_reconciliation_job(spark, medium, lake_root).collect()
    assert all(r.messages == r.served + r.rejected + r.lost for r in counts) and sum(r.lost for r in counts) > 0
    replay = spark.read.parquet(Lake(lake_root).stream("replay")).select(*MESSAGE_SCHEMA.names)
    src = Inputs(spark, medium)
    lost = src.messages().dropDuplicates().join(src.deliveries(), list(MESSAGE_KEY), "left_anti").select(*MESSAGE_SCHEMA.names)
    assert replay.count() == sum(r.lost for r in counts) and replay.exceptAll(lost).isEmpty()


def status(spark, rows):
    stored = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return [tuple(r) for r in ev.fleet_status(ev.served_events(stored)).collect()]


def test_any_order_replays_and_restarts_give_the_same_fleet(spark, lake_root):
    """Late events, ties, copies, a restart, and a new stream that reads everything again."""
    parts = [[message(5, time=300), message(6, 2, 50)], [message(1, time=200), message(5, time=300)], [message(3, time=300), message(7, 2, 60.5)], [message(8, fare=None)]]
    topic, table = f"{lake_root}/topic", f"{lake_root}/fleet"
    for n, part in enumerate(parts):
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        start_fleet_status(read_message_files(spark, topic), table, f"{lake_root}/check", available_now=True).awaitTermination()
        so_far = [row for p in parts[: n + 1] for row in p]
        assert_same_rows([tuple(r) for r in read_fleet_status(spark, table).collect()], status(spark, so_far))
    assert read_fleet_status(spark, table).where("taxi_id = 1").first()[1:6] == (3, 300.0, "rides", 0, 3)
    start_fleet_status(read_message_files(spark, topic, max_files_per_trigger=1), table, f"{lake_root}/new", available_now=True).awaitTermination()
    assert_same_rows([tuple(r) for r in read_fleet_status(spark, table).collect()], status(spark, so_far))


def test_a_batch_that_failed_before_it_was_logged_counts_once(spark, lake_root, monkeypatch):
    from ridelake.streaming import fleet_status

    topic, table = f"{lake_root}/topic", f"{lake_root}/fleet"
    spark.createDataFrame([message(1), message(2, 2)], MESSAGE_SCHEMA).write.parquet(topic)
    run = lambda check: start_fleet_status(read_message_files(spark, topic), table, f"{lake_root}/{check}", available_now=True).awaitTermination()
    with monkeypatch.context() as broken:
        broken.setattr(fleet_status, "_write_log", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division"):
            run("a")
    assert read_fleet_status(spark, table).count() == 0
    run("b")
    run("a")
    assert [r.events for r in read_fleet_status(spark, table).collect()] == [1, 1]


def test_streams_read_a_table_of_many_files_and_an_empty_one(spark, small, lake_root):
    stored = Inputs(spark, small).messages()
    stored.repartition(3).write.parquet(f"{lake_root}/many/ride_messages.parquet")
    stored.limit(0).write.parquet(f"{lake_root}/none/ride_messages.parquet")
    for job in (streams.ride_stream_job, streams.fleet_status_job, streams.stream_events_count, streams.ride_events_hourly):
        one, many = ([tuple(r) for r in job(spark, folder).drop("ingested_at").collect()] for folder in (small, f"{lake_root}/many"))
        assert_same_rows(many, one)
        empty = job(spark, f"{lake_root}/none")
        assert empty.count() == (1 if job is streams.stream_events_count else 0)
    assert streams.stream_events_count(spark, f"{lake_root}/none").agg(F.sum("events")).first()[0] == 0
