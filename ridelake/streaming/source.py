"""Streaming sources of ride-event messages, and starting a query over them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.sources.schemas import MESSAGE_SCHEMA

def read_message_files(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages stored as Parquet files in ``folder``, read as a stream with the declared schema.

    New files are picked up as they arrive; the stream's offsets are the files seen.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_stored_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored message table, read as a stream: a folder of Parquet files or a single one."""
    parent, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.schema(MESSAGE_SCHEMA).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rpartition("/")[2] == name
    return read_message_files(spark, parent if single else path, name if single else "*.parquet", max_files_per_trigger)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Messages of a Kafka topic in the same shape as the stored messages.

    Needs the Spark Kafka connector on the classpath. A new query starts at the latest
    offsets; afterwards progress is kept in the query's checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("topic"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("value"),
    )


def start(
    messages: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, processing_time: str | None
) -> StreamingQuery:
    """Run ``write`` on every micro-batch: on what is there, then stop, or continuously at the given interval."""
    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
