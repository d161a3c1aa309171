"""Running aggregates over served ride events, kept current as messages arrive.

Every micro-batch stores its own sums and counts under its stream and batch number; the running result adds them
up. A replayed batch replaces what it stored, late events count like any other, and readers always find a whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.numbers import read_decimal
from ridelake.operators import events as ev
from ridelake.sources.sinks import write_partitions
from ridelake.streaming.first_deliveries import BATCH_KEY, accept, first_deliveries, prepare, stream_id, tagged
from ridelake.streaming.source import start

@dataclass(frozen=True)
class Running:
    """An aggregate whose parts add up: ``part`` of one batch, keyed by ``by``, and ``result`` columns over the sums.

    ``schema`` describes the columns of a part.
    """

    part: Callable[[DataFrame], DataFrame]
    schema: str
    result: Callable[[], Sequence[Column]]
    by: tuple[str, ...] = ()


def _count(name: str) -> Column:
    """Sum of a count over all parts, 0 without any."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def _sums(events: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Events, and sum and count of their amounts and distances."""
    amount, distance = read_decimal(F.col("total_amount")), read_decimal(F.col("trip_distance"))
    return events.groupBy(*by).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(amount).alias("amount"),
        F.count(amount).alias("amounts"),
        F.sum(distance).alias("distance"),
        F.count(distance).alias("distances"),
        F.count_if(F.coalesce(amount > F.lit(ev.ANOMALY_THRESHOLD), F.lit(False))).alias("anomalies"),
    )


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.sum(total), F.sum(count))


_SUMS = "events bigint, amount double, amounts bigint, distance double, distances bigint, anomalies bigint"

EVENTS_COUNT = Running(_sums, _SUMS, lambda: [_count("events")])
REALTIME_KPIS = Running(
    _sums,
    _SUMS,
    lambda: [
        _mean("amount", "amounts").alias("avg_total_amount"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("sum_total_amount"),
        _mean("distance", "distances").alias("avg_trip_distance"),
    ],
)
ANOMALY_COUNT = Running(_sums, _SUMS, lambda: [_count("events"), _count("anomalies")])
TRIPS_BY_BOROUGH = Running(
    lambda events: _sums(events.where("pickup_borough is not null"), [F.col("pickup_borough").alias("borough")]),
    "borough string, " + _SUMS, lambda: [_count("events")], ("borough",),
)
PAYMENT_COUNTS = Running(
    lambda events: _sums(events.where("payment_type is not null"), [F.col("payment_type")]),
    "payment_type string, " + _SUMS, lambda: [_count("events")], ("payment_type",),
)
REVENUE_BY_BOROUGH = Running(
    TRIPS_BY_BOROUGH.part, TRIPS_BY_BOROUGH.schema, lambda: [_count("events"), _mean("amount", "amounts").alias("avg_total_amount")], ("borough",)
)
EVENTS_BY_HOUR = Running(
    ev.events_by_hour,
    "window_start timestamp, events bigint, fare_sum double, late_events bigint",
    lambda: [_count("events"), F.sum("fare_sum").alias("fare_sum"), _count("late_events")],
    ("window_start",),
)


def start_aggregate(
    messages: DataFrame, running: Running, path: str, checkpoint: str, available_now: bool = False, processing_time: str | None = "30 seconds"
) -> StreamingQuery:
    """Keep the parts of a running aggregate in a table at ``path``, beside the keys of accepted messages."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, batch_id, f"{path}/keys").persist()
        try:
            part = running.part(ev.decode_events(fresh).filter(F.col("servable")))
            write_partitions(tagged(part, stream_id(batch), batch_id), f"{path}/parts", list(BATCH_KEY))
            accept(fresh, batch_id, f"{path}/keys")
        finally:
            fresh.unpersist()

    prepare(messages.sparkSession, f"{path}/parts")
    return start(messages, write, checkpoint, available_now, processing_time)


def read_running(spark: SparkSession, running: Running, path: str) -> DataFrame:
    """The running result: the sum of all parts stored so far."""
    parts = spark.read.schema(running.schema).parquet(f"{path}/parts")
    return parts.groupBy(*running.by).agg(*running.result())
