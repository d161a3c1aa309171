"""The latest ride event of every taxi, kept current in a table with one row for each taxi.

A micro-batch merges its own events into the last version of the table and writes the result as the next version.
Versions take turns in a few folders, so the version that readers use is never the one being replaced. A batch counts
once its row is in the log: a batch that fails before is done anew, by a restart from the checkpoint as well as by a new
stream that reads the messages again, and neither loses an event nor counts one twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators import events as ev
from ridelake.sources.sinks import write_parquet, write_partitions
from ridelake.streaming.first_deliveries import BATCH_KEY, accept, first_deliveries, prepare, stream_id, tagged
from ridelake.streaming.source import start

#: Folders that versions of the table take turns in; a reader has as many batches less one to finish.
FOLDERS = 3
_LOG = "version bigint, stream_id string, batch_id bigint"


def _version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """A version of the table; version 0 is empty."""
    if not version:
        return spark.createDataFrame([], ev.FLEET_STATUS_SCHEMA)
    return spark.read.schema(ev.FLEET_STATUS_SCHEMA).parquet(f"{path}/versions/{version % FOLDERS}")


def start_fleet_status(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str | None = "30 seconds") -> StreamingQuery:
    """Keep the status of every taxi in a table at ``path``, from a stream of messages."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, stream = batch.sparkSession, stream_id(batch)
        log = _log(spark, path).where((F.col("stream_id") != stream) | (F.col("batch_id") != batch_id))
        last = log.agg(F.max("version")).first()[0] or 0
        fresh = first_deliveries(batch, batch_id, f"{path}/keys", counted=log.select(*BATCH_KEY)).persist()
        try:
            status = ev.fleet_status(ev.decode_events(fresh).filter(F.col("servable")))
            write_parquet(ev.merge_fleet_status(_version(spark, path, last), status), f"{path}/versions/{(last + 1) % FOLDERS}")
            accept(fresh, batch_id, f"{path}/keys")
            _write_log(spark, path, last + 1, stream, batch_id)
        finally:
            fresh.unpersist()

    prepare(messages.sparkSession, f"{path}/log")
    return start(messages, write, checkpoint, available_now, processing_time)


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LOG).parquet(f"{path}/log")


def _write_log(spark: SparkSession, path: str, version: int, stream: str, batch_id: int) -> None:
    """One row in one file, which appears whole or not at all."""
    write_partitions(tagged(spark.range(1).select(F.lit(version).cast("long").alias("version")), stream, batch_id), f"{path}/log", list(BATCH_KEY))


def read_fleet_status(spark: SparkSession, path: str) -> DataFrame:
    """The current table: one row for each taxi."""
    return _version(spark, path, _log(spark, path).agg(F.max("version")).first()[0] or 0)
