"""Where trips go between zones, how a day's revenue spreads over them, and what each monthly file holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.rounding import decimal_sum, mean_half_up, round_decimal_half_up

#: Ranks of approximate medians are off by at most this part of the values.
MEDIAN_ACCURACY = 1_000


def zone_flows(trips: DataFrame) -> DataFrame:
    """Trips from each zone to each other beside the trips back, with mean fare and distance.

    Both directions of a pair meet in a window of at most two rows, so the counted flows are not joined with themselves.
    """
    start, end = F.col("PULocationID"), F.col("DOLocationID")
    flows = trips.groupBy(start.alias("pickup_zone_id"), end.alias("dropoff_zone_id")).agg(
        F.count(F.lit(1)).alias("nb_trips"), mean_half_up("fare_amount").alias("avg_fare_usd"), mean_half_up("trip_distance").alias("avg_distance_km")
    )
    start, end = F.col("pickup_zone_id"), F.col("dropoff_zone_id")
    both = F.sum("nb_trips").over(Window.partitionBy(F.least(start, end), F.greatest(start, end)))
    back = F.when(start == end, F.col("nb_trips")).otherwise(both - F.col("nb_trips"))
    return flows.select("pickup_zone_id", "dropoff_zone_id", "nb_trips", back.alias("return_trips"), "avg_fare_usd", "avg_distance_km")


def zone_revenue_share(trips: DataFrame) -> DataFrame:
    """Fare revenue of each pickup zone and day, and its share of the day's."""
    zones = trips.groupBy(F.col("pickup_date").alias("day"), F.col("PULocationID").alias("zone_id")).agg(decimal_sum("fare_amount").alias("revenue"))
    of_day = F.sum("revenue").over(Window.partitionBy("day"))
    share = F.col("revenue").cast("double") / of_day.cast("double")
    return zones.select("day", "zone_id", round_decimal_half_up("revenue").alias("total_revenue_usd"), share.alias("revenue_share"))


def file_profile(trips: DataFrame, month: str = "source_month") -> DataFrame:
    """Per monthly file and column: rows, missing values (null or NaN) and, for numbers, least, middle and greatest value.

    All columns are profiled in one pass, with mergeable sketches for the medians; the few resulting rows are then turned to one per column.
    """
    fields = [f for f in trips.schema.fields if f.name != month]
    aggs, profiles = [F.count(F.lit(1)).alias("row_count")], []
    for i, field in enumerate(fields):
        value = F.col(f"`{field.name}`")
        numeric = isinstance(field.dataType, T.NumericType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(~F.isnan(value), value)
        aggs.append(F.count(value).alias(f"present_{i}"))
        statistics = {"min_value": F.min, "median_value": lambda v: F.percentile_approx(v, 0.5, MEDIAN_ACCURACY), "max_value": F.max}
        aggs += [of(value.cast("double")).alias(f"{name}_{i}") for name, of in statistics.items() if numeric]
        shown = [(F.col(f"{name}_{i}") if numeric else F.lit(None).cast("double")).alias(name) for name in statistics]
        profiles.append(F.struct(F.lit(field.name).alias("column_name"), "row_count", (F.col("row_count") - F.col(f"present_{i}")).alias("missing"), *shown))
    return trips.groupBy(F.col(month).alias("month")).agg(*aggs).select("month", F.inline(F.array(*profiles)))
