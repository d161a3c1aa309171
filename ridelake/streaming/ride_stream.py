"""The ride-event stream job: decode, archive, serve and quarantine each micro-batch.

One checkpointed streaming query fans every micro-batch out to three sinks:

* the **archive** - each well-formed payload as a JSON row under its UTC arrival date
  (``year=/month=/day=``), including events that serving rejects;
* the **serving table** - valid events with a stable ``event_id`` and coordinates
  generalised to two decimals;
* the **rejects table** - malformed or incomplete messages with the reason, for replay.

``foreachBatch`` is at-least-once: after a failure the same batch is replayed with the same messages. Each sink
therefore overwrites only the partition of its own stream and batch, so a replay replaces the earlier attempt, and a
new checkpoint, which starts a new stream, leaves earlier output alone. A fourth table holds the keys of accepted
messages, so that copies are served once, whenever they arrive, and no message is too late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.time import utc_date
from ridelake.operators import events as ev
from ridelake.sources.schemas import MESSAGE_SCHEMA
from ridelake.sources.sinks import write_partitions
from ridelake.streaming.first_deliveries import BATCH_KEY, accept, first_deliveries, prepare, stream_id, tagged
from ridelake.streaming.source import start


@dataclass(frozen=True)
class StreamSinks:
    """Locations of the three sinks, the accepted keys and the query checkpoint."""

    archive: str
    serving: str
    rejects: str
    keys: str
    checkpoint: str


def _archive_batch(decoded: DataFrame) -> DataFrame:
    day = utc_date(F.col("broker_ts"))
    return decoded.filter(~F.col("malformed")).select(
        "msg_partition",
        "msg_offset",
        F.col("value").alias("payload"),
        F.date_format(day, "yyyy").alias("year"),
        F.date_format(day, "MM").alias("month"),
        F.date_format(day, "dd").alias("day"),
    )


def _rejects_batch(decoded: DataFrame) -> DataFrame:
    return decoded.filter(~F.col("servable")).select(
        "msg_partition",
        "msg_offset",
        "value",
        F.when(F.col("malformed"), F.lit("malformed")).otherwise(F.lit("missing_field")).alias("reason"),
    )


def fan_out(sinks: StreamSinks):
    """The ``foreachBatch`` function writing one micro-batch to the three sinks."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, batch_id, sinks.keys)
        decoded = ev.decode_events(fresh, keep_value=True).persist()
        tag = lambda df: tagged(df, stream_id(batch), batch_id)
        try:
            write_partitions(tag(_archive_batch(decoded)), sinks.archive, ["year", "month", "day", *BATCH_KEY], fmt="json")
            write_partitions(tag(ev.serving_rows(decoded.filter(F.col("servable")))), sinks.serving, list(BATCH_KEY))
            write_partitions(tag(_rejects_batch(decoded)), sinks.rejects, list(BATCH_KEY))
            accept(decoded, batch_id, sinks.keys)
        finally:
            decoded.unpersist()

    return write_batch


def start_ride_stream(
    messages: DataFrame,
    sinks: StreamSinks,
    available_now: bool = False,
    processing_time: str | None = "30 seconds",
) -> StreamingQuery:
    """Start the fan-out query over a stream of messages.

    With ``available_now`` the query processes what is there and stops; otherwise it runs
    continuously with the given trigger interval.
    """
    prepare(messages.sparkSession, sinks.archive, sinks.serving, sinks.rejects)
    return start(messages, fan_out(sinks), sinks.checkpoint, available_now, processing_time)


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    """The serving table written by the stream, in its published column order."""
    served = ev.serving_rows(ev.decode_events(spark.createDataFrame([], MESSAGE_SCHEMA)))
    return spark.read.schema(served.schema).parquet(path).select(*ev.SERVING_COLUMNS)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive written by the stream."""
    return spark.read.schema(
        "msg_partition int, msg_offset bigint, payload string, year string, month string, day string, stream_id string, batch_id bigint"
    ).json(path)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejects table written by the stream."""
    return spark.read.schema("msg_partition int, msg_offset bigint, value string, reason string").parquet(path)
