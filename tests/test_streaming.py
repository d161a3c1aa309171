"""Streams from files: the fan-out job equals the batch result and a restart adds nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ridelake.operators import events as ev
from ridelake.plans import streams
from ridelake.plans.inputs import Inputs
from ridelake.plans.storage import Lake
from ridelake.streaming.ride_stream import read_archive, read_rejects
from tests.compare import assert_same_rows

STABLE = [c for c in ev.SERVING_COLUMNS if c != "ingested_at"]


def test_stream_equals_batch_and_restart_adds_no_rows(spark, medium, lake_root):
    served = streams.ride_stream_job(spark, medium, lake_root)
    batch = ev.serving_events(Inputs(spark, medium).messages())
    assert_same_rows(
        [tuple(r) for r in served.select(*STABLE).collect()], [tuple(r) for r in batch.select(*STABLE).collect()]
    )
    assert served.select("event_id").distinct().count() == served.count()
    again = streams.ride_stream_job(spark, medium, lake_root)
    assert again.count() == served.count()

    lake = Lake(lake_root)
    archive = read_archive(spark, lake.stream("archive"))
    assert archive.count() == ev.archive_rows(Inputs(spark, medium).messages()).count()
    rejects = read_rejects(spark, lake.stream("rejects"))
    assert rejects.count() == ev.ride_event_rejects(Inputs(spark, medium).messages()).count()
    assert any(name.startswith("year=") for name in os.listdir(lake.stream("archive")))


def test_streaming_counts_equal_batch(spark, medium, lake_root):
    src = Inputs(spark, medium)
    count = streams.stream_events_count(spark, medium, lake_root).first().events
    assert count == ev.events_count(src.served([])).first()[0]
    boroughs = {r.borough: r.events for r in streams.stream_trips_by_borough(spark, medium, lake_root).collect()}
    assert boroughs == {r.borough: r.events for r in ev.trips_by_borough(src.served(["pickup_borough"])).collect()}
    again = streams.stream_events_count(spark, medium, lake_root).first().events
    assert again == count


def test_hourly_windows_keep_late_events(spark, odd, lake_root):
    hourly = streams.ride_events_hourly(spark, odd, lake_root)
    batch = ev.events_by_hour(Inputs(spark, odd).served(["event_time", "fare", "broker_ts"]))
    assert_same_rows([tuple(r) for r in hourly.collect()], [tuple(r) for r in batch.collect()])
    assert hourly.agg({"late_events": "sum"}).first()[0] > 0


def test_replayed_batch_replaces_only_its_own_output(spark, small, lake_root):
    from ridelake.streaming.ride_stream import fan_out, read_serving

    lake = Lake(lake_root)
    sinks = streams.stream_sinks(lake)
    messages = Inputs(spark, small).messages().dropDuplicates(["topic", "msg_partition", "msg_offset"])
    first = messages.filter("msg_partition = 0")
    second = messages.filter("msg_partition = 1")
    write = fan_out(sinks)
    write(first, 7)
    write(second, 8)
    write(first, 7)
    served = read_serving(spark, sinks.serving)
    expected = ev.serving_events(first.unionByName(second)).count()
    assert served.count() == expected
    assert served.select("event_id").distinct().count() == expected
    archive = read_archive(spark, lake.stream("archive"))
    assert archive.count() == ev.archive_rows(first.unionByName(second)).count()


def test_late_partitions_copies_and_new_checkpoints_lose_nothing(spark, small, lake_root):
    """A partition that lags by days is served whole, later copies add nothing, and a new checkpoint keeps earlier output."""
    from ridelake.streaming.ride_stream import StreamSinks, read_serving, start_ride_stream
    from ridelake.streaming.source import read_message_files

    messages = Inputs(spark, small).messages().dropDuplicates(["topic", "msg_partition", "msg_offset"])
    lagging = messages.filter("msg_partition = 0").withColumn("broker_ts", F.expr("broker_ts - interval 3 days"))
    newest = messages.filter("msg_partition = 1")
    served, folder = [], f"{lake_root}/topic"
    for run, (part, checkpoint) in enumerate([(newest, "a"), (lagging, "a"), (newest, "a"), (lagging.unionByName(newest), "b")]):
        part.write.mode("append").parquet(folder)
        sinks = StreamSinks(*(f"{lake_root}/{x}" for x in ("archive", "serving", "rejects", "keys")), f"{lake_root}/check-{checkpoint}")
        start_ride_stream(read_message_files(spark, folder, max_files_per_trigger=1), sinks, available_now=True).awaitTermination()
        served.append(read_serving(spark, sinks.serving).count())
    first, both = ev.serving_events(newest).count(), ev.serving_events(newest.unionByName(lagging)).count()
    assert served == [first, both, both, both]
