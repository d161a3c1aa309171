"""How far single trips can be told apart, and a release of counts in which none can."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.rounding import decimal_count, decimal_sum, mean_of_sums_half_up

#: Fewest trips that may share what is published about them.
LEAST_GROUP = 5


def _pickup_hour() -> Column:
    """``yyyy-MM-dd HH`` on the wall clock, whatever the session's time zone."""
    return F.substring(F.col("tpep_pickup_datetime").cast("timestamp_ntz").cast("string"), 1, 13).alias("hour")


def reidentification_risk(trips: DataFrame, k: int = LEAST_GROUP) -> DataFrame:
    """Per pickup zone: trips alone in their pickup hour and route, and trips that share them with fewer than ``k - 1`` others."""
    groups = trips.groupBy(F.col("PULocationID").alias("zone_id"), "DOLocationID", _pickup_hour()).agg(F.count(F.lit(1)).alias("n"))
    exposed = F.sum(F.when(F.col("n") < k, F.col("n")).otherwise(0))
    return groups.groupBy("zone_id").agg(
        F.sum("n").alias("trips"),
        F.count_if(F.col("n") == 1).alias("unique_trips"),
        exposed.alias("exposed_trips"),
        (exposed / F.sum("n")).alias("exposed_share"),
    )


def release_groups(trips: DataFrame, k: int = LEAST_GROUP) -> DataFrame:
    """Trip counts and mean fares in the finest groups that hold at least ``k`` trips, and what no group can hold.

    A trip is counted by pickup hour and both zones, else by date and both zones, else by date and pickup zone, else by month and
    pickup zone: each level groups the trips that no finer one published. ``level`` is 1 to 4, or 0 for trips to be withheld.
    Trips are counted per hour and route first; all levels then share one shuffle by month and pickup zone.
    """
    routes = trips.groupBy(
        _pickup_hour(),
        F.col("PULocationID").alias("pickup_zone_id"),
        F.col("DOLocationID").cast("string").alias("dropoff"),
    ).agg(F.count(F.lit(1)).alias("n"), decimal_sum("fare_amount").alias("fare_sum"), decimal_count("fare_amount").alias("fare_n"))
    left = routes.withColumns({"date": F.substring("hour", 1, 10), "month": F.substring("hour", 1, 7)})
    left = left.repartition("month", "pickup_zone_id").withColumn("level", F.when(F.col("n") >= k, 1).otherwise(0))
    coarser = ((2, ["date", "dropoff"]), (3, ["date"]), (4, []))
    for level, keys in coarser:
        open_trips = F.sum(F.when(F.col("level") == 0, F.col("n"))).over(Window.partitionBy("month", "pickup_zone_id", *keys))
        left = left.withColumn("open_trips", open_trips)
        left = left.withColumn("level", F.when((F.col("level") == 0) & (F.col("open_trips") >= k), level).otherwise(F.col("level")))
    level = F.col("level")
    period = F.when(level == 1, F.col("hour")).when(level.isin(2, 3), F.col("date")).otherwise(F.col("month"))
    dropoff = F.when(level.isin(1, 2), F.col("dropoff")).otherwise("*")
    return left.groupBy("level", period.alias("pickup_period"), "pickup_zone_id", dropoff.alias("dropoff_zone")).agg(
        F.sum("n").alias("trips"), mean_of_sums_half_up("fare_sum", "fare_n").alias("avg_fare_usd")
    )
