"""Forecast of each pickup zone's daily trips from its level and its weekly pattern."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Recent days whose mean counts as much as the mean of all days.
RECENT_DAYS = 56
#: Trips on a weekday from which a zone's own weekly pattern outweighs that of all zones.
PATTERN_TRIPS = 50


def zone_demand_forecast(trips: DataFrame, train_from: dt.date, train_to: dt.date, until: dt.date) -> DataFrame:
    """Trips of every zone for each day after ``train_to`` up to ``until``, predicted and as they were.

    ``trips`` are clean trips with ``pickup_date`` and ``PULocationID``. A zone's level is the mean of its daily trips over
    all training days and over the last ``RECENT_DAYS``; days without trips count as 0. The level is multiplied by the
    weekday's factor: how many of the zone's trips fell on it against an even week, drawn toward the factor of all zones
    as if the zone had ``PATTERN_TRIPS`` more trips there. Only zones with a training trip are forecast.
    """
    days = [train_from + dt.timedelta(n) for n in range((train_to - train_from).days + 1)]
    on_weekday = F.create_map(*[F.lit(x) for k in range(7) for x in (k, sum(day.weekday() == k for day in days))])
    recent = min(RECENT_DAYS, len(days))

    training = trips.where(F.col("pickup_date").between(F.lit(train_from), F.lit(train_to)))
    is_recent = F.col("pickup_date") > F.lit(train_to - dt.timedelta(recent))
    counted = training.groupBy(F.col("PULocationID").alias("zone_id"), F.weekday("pickup_date").alias("weekday"))
    by_weekday = counted.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_recent).alias("recent"))
    pattern = F.map_from_entries(F.collect_list(F.struct("weekday", "n"))).alias("pattern")
    zones = by_weekday.groupBy("zone_id").agg(F.sum("n").alias("total"), F.sum("recent").alias("recent"), pattern)
    week = by_weekday.groupBy("weekday").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0)))
    week = week.select("weekday", (share * len(days) / on_weekday[F.col("weekday")]).alias("usual"))

    future = F.sequence(F.lit(train_to + dt.timedelta(1)), F.lit(until))
    ahead = zones.withColumn("day", F.explode(future)).withColumn("weekday", F.weekday("day")).join(week, "weekday", "left")
    own = F.coalesce(F.try_element_at("pattern", F.col("weekday")), F.lit(0))
    even = F.col("total") * on_weekday[F.col("weekday")] / len(days)
    factor = (own + PATTERN_TRIPS * F.coalesce("usual", F.lit(0.0))) / (even + PATTERN_TRIPS)
    level = (F.col("total") / len(days) + F.col("recent") / recent) / 2

    actual = trips.where((F.col("pickup_date") > F.lit(train_to)) & (F.col("pickup_date") <= F.lit(until)))
    actual = actual.groupBy(F.col("PULocationID").alias("zone_id"), F.col("pickup_date").alias("day")).agg(F.count(F.lit(1)).alias("actual_trips"))
    return ahead.join(actual, ["zone_id", "day"], "left").select("day", "zone_id", F.coalesce("actual_trips", F.lit(0)).alias("actual_trips"), (level * factor).alias("predicted_trips"))
