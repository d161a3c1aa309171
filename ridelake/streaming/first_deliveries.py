"""Exactly one delivery of every message, however late it comes and however often it is repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import utc_date
from ridelake.sources.schemas import MESSAGE_KEY
from ridelake.sources.sinks import write_partitions

#: Every sink keeps the output of a micro-batch under the stream and the number of the batch.
BATCH_KEY = ("stream_id", "batch_id")
_KEY_TABLE = "topic string, msg_partition int, msg_offset bigint, day date, stream_id string, batch_id bigint"


def stream_id(batch: DataFrame) -> str:
    """Id of the running stream. Spark keeps it with the checkpoint, so restarts have the same and a new checkpoint a new one."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "no-stream"


def tagged(df: DataFrame, stream: str, batch_id: int) -> DataFrame:
    """``df`` with the two columns that its sink is partitioned by."""
    return df.withColumns({"stream_id": F.lit(stream), "batch_id": F.lit(int(batch_id)).cast("long")})


def prepare(spark: SparkSession, *tables: str) -> None:
    """Create the tables of a stream that do not exist, so that they can be read before the first batch."""
    for path in tables:
        write_partitions(tagged(spark.range(0), "", 0), path, list(BATCH_KEY))


def first_deliveries(batch: DataFrame, batch_id: int, keys: str, counted: DataFrame | None = None) -> DataFrame:
    """Messages of a micro-batch that no other batch has accepted, one row for each.

    Accepted keys are a table partitioned by arrival date. Copies of a message carry the same broker time, so only the
    dates in the batch are read. A replayed batch ignores the keys it stored itself. With ``counted``, only keys of the
    batches listed there count as accepted.
    """
    spark, stream = batch.sparkSession, stream_id(batch)
    distinct = batch.dropDuplicates(list(MESSAGE_KEY))
    write_partitions(tagged(distinct.limit(0).select(*MESSAGE_KEY, utc_date(F.col("broker_ts")).alias("day")), stream, batch_id), keys, ["day", *BATCH_KEY])
    days = [r[0] for r in batch.select(utc_date(F.col("broker_ts"))).distinct().collect()]
    known = spark.read.schema(_KEY_TABLE).parquet(keys).where(F.col("day").isin(days))
    others = known.where((F.col("stream_id") != stream) | (F.col("batch_id") != batch_id))
    if counted is not None:
        others = others.join(counted, list(BATCH_KEY), "left_semi")
    return distinct.join(others.select(*MESSAGE_KEY), list(MESSAGE_KEY), "left_anti").select(*batch.columns)


def accept(messages: DataFrame, batch_id: int, keys: str) -> None:
    """Store the keys of a batch's messages; to be called after all its output is written."""
    rows = messages.select(*MESSAGE_KEY, utc_date(F.col("broker_ts")).alias("day"))
    write_partitions(tagged(rows, stream_id(messages), batch_id), keys, ["day", *BATCH_KEY])
