"""Landing of staged source months into the bronze layer.

Monthly trip files and weather documents arrive staged. A month is landed at most once:
``select_new_months`` decides which requested months are new and published, and the
``land_*`` writers store them by month with dynamic partition overwrite, so landing a month
again replaces that month instead of adding a copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.sources.schemas import TRIP_SCHEMA, WEATHER_DOC_SCHEMA
from ridelake.sources.sinks import write_partitions
from ridelake.sources.tables import conform

ALREADY_EXISTS = "already_exists"
NOT_AVAILABLE = "not_available"
INGESTED = "ingested"


def default_month(as_of: dt.date | None = None, lag: int = 2) -> str:
    """The month ``lag`` months before ``as_of`` (today by default), as ``yyyy-MM``."""
    day = as_of or dt.date.today()
    index = day.year * 12 + (day.month - 1) - lag
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def requested_months(
    spark: SparkSession, months: Sequence[str] | None = None, as_of: dt.date | None = None, lag: int = 2
) -> DataFrame:
    """The distinct requested months as a one-column DataFrame ``month``."""
    wanted = sorted(set(months)) if months else [default_month(as_of, lag)]
    return spark.createDataFrame([(m,) for m in wanted], T.StructType([T.StructField("month", T.StringType())]))


def select_new_months(
    staged_trips: DataFrame,
    landing_log: DataFrame,
    months: Sequence[str] | None = None,
    as_of: dt.date | None = None,
    lag: int = 2,
) -> DataFrame:
    """Status of each requested month: ``already_exists``, ``not_available`` or ``ingested``.

    A month is ``already_exists`` when the log has a taxi landing for it, otherwise
    ``not_available`` when no staged trip carries that source month, otherwise ``ingested``.
    ``staged_rows`` counts the staged trips of the month. Month text is compared exactly.
    """
    spark = staged_trips.sparkSession
    wanted = requested_months(spark, months, as_of, lag)
    names = sorted(set(months)) if months else [default_month(as_of, lag)]
    staged = (
        staged_trips.filter(F.col("source_month").isin(names))
        .groupBy(F.col("source_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("staged_rows"))
    )
    landed = (
        landing_log.filter((F.col("dataset") == "taxi") & F.col("month").isin(names))
        .select("month")
        .distinct()
        .withColumn("landed", F.lit(True))
    )
    return (
        wanted.join(landed, "month", "left")
        .join(staged, "month", "left")
        .select(
            "month",
            F.when(F.col("landed"), F.lit(ALREADY_EXISTS))
            .when(F.col("staged_rows").isNull(), F.lit(NOT_AVAILABLE))
            .otherwise(F.lit(INGESTED))
            .alias("status"),
            F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint").alias("staged_rows"),
        )
    )


def land_trips(staged: DataFrame, path: str, months: Sequence[str] | None = None) -> DataFrame:
    """Store staged trips by source month and return ``month, rows`` for the stored months.

    Rows without a pickup or drop-off time are dropped; repeated rows are kept and no other
    check applies. Columns are cast to the declared types. Only the given months (all
    staged months by default) are replaced in the store.
    """
    rows = conform(staged, TRIP_SCHEMA).filter(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
    )
    if months is not None:
        rows = rows.filter(F.col("source_month").isin(list(months)))
    write_partitions(rows, path, "source_month")
    stored = staged.sparkSession.read.schema(TRIP_SCHEMA).parquet(path)
    stored = stored.join(rows.select("source_month").distinct(), "source_month", "left_semi")
    return stored.groupBy(F.col("source_month").cast("string").alias("month")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def land_weather(docs: DataFrame, path: str, months: Sequence[str] | None = None) -> DataFrame:
    """Store weather documents by requested month and return ``month, documents, hours``.

    Documents are stored unchanged as JSON lines; a month landed again is replaced.
    ``hours`` sums the length of ``hourly.time``, counting 0 for a missing array.
    """
    docs = conform(docs, WEATHER_DOC_SCHEMA)
    if months is not None:
        docs = docs.filter(F.col("month").isin(list(months)))
    write_partitions(docs, path, "month", fmt="json")
    stored = docs.sparkSession.read.schema(WEATHER_DOC_SCHEMA).json(path)
    present = docs.select("month").distinct()
    stored = stored.join(present, "month", "left_semi")
    return stored.groupBy("month").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.coalesce(F.array_size("hourly.time"), F.lit(0))).cast("bigint").alias("hours"),
    )


def landing_entries(
    spark: SparkSession, dataset: str, months: Sequence[str], object_prefix: str
) -> DataFrame:
    """New landing-log rows for ``months`` of ``dataset``, stamped with the current time."""
    rows = [(dataset, m, f"{object_prefix.rstrip('/')}/{m}") for m in months]
    base = spark.createDataFrame(rows, "dataset string, month string, object_key string")
    return base.select("dataset", "month", F.current_timestamp().alias("landed_at"), "object_key")
