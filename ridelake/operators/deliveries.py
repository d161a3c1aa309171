"""What the consumer runs received of the ride-event topic: first deliveries, replays and lost messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.ids import message_id
from ridelake.functions.time import utc_date
from ridelake.operators.events import decode_events, one_per_message, served_events
from ridelake.sources.schemas import MESSAGE_KEY


def delivery_history(deliveries: DataFrame) -> DataFrame:
    """One row for each delivered message: its earliest delivery, and how many deliveries and runs had it.

    Of deliveries at the same time the one with the smallest id is first. Deliveries are counted by run before they
    meet by message, so a message that is replayed very often is reduced inside each task.
    """
    earliest = F.min(F.struct("delivered_at", "delivery_id", "run_id")).alias("first")
    by_run = deliveries.groupBy(*MESSAGE_KEY, "run_id").agg(earliest, F.count(F.lit(1)).alias("deliveries"))
    history = by_run.groupBy(*MESSAGE_KEY).agg(F.min("first").alias("first"), F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("runs"))
    return history.select(*MESSAGE_KEY, F.col("first.run_id").alias("stored_run"), F.col("first.delivered_at").alias("stored_at"), "deliveries", "runs")


def serving_history(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each served message as its earliest delivery stored it. A later replay only raises the two counts."""
    served = served_events(messages, ["taxi_id", "timestamp", "fare"])
    return served.join(delivery_history(deliveries), list(MESSAGE_KEY)).select(
        "topic", F.col("msg_partition").alias("source_partition"), F.col("msg_offset").alias("source_offset"),
        message_id(F.col("topic"), F.col("msg_partition"), F.col("msg_offset")).alias("event_id"),
        "taxi_id", "timestamp", "fare", "stored_run", "stored_at", "deliveries", "runs",
    )


def message_outcomes(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every distinct message with its ``arrival_date`` and its ``outcome``: ``served``, ``rejected`` or ``lost``."""
    decoded = one_per_message(decode_events(messages, keep_value=True).select(*MESSAGE_KEY, "broker_ts", "value", "servable"))
    history = delivery_history(deliveries).select(*MESSAGE_KEY, "deliveries")
    outcome = F.when(F.col("deliveries").isNull(), "lost").when(F.col("servable"), "served").otherwise("rejected")
    return decoded.join(history, list(MESSAGE_KEY), "left").withColumns({"arrival_date": utc_date(F.col("broker_ts")), "outcome": outcome})


def reconcile(outcomes: DataFrame) -> DataFrame:
    """Messages by outcome for each topic, partition and arrival date; ``messages`` is the sum of the three outcomes."""
    counts = [F.count_if(F.col("outcome") == name).alias(name) for name in ("served", "rejected", "lost")]
    redelivered = F.count_if(F.coalesce(F.col("deliveries") > 1, F.lit(False))).alias("redelivered")
    return outcomes.groupBy("topic", "msg_partition", "arrival_date").agg(F.count(F.lit(1)).alias("messages"), *counts, redelivered)
