"""The zone lookup and the join of trips to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zones_clean(zones: DataFrame) -> DataFrame:
    """Zone lookup in mart vocabulary, one row per id listed exactly once.

    Columns ``zone_id, borough, zone_name, service_zone``; text exactly as stored. An id
    listed twice or more is ambiguous and rejected (see :func:`zone_rejects`), so a join to
    this table never multiplies trips.
    """
    return (
        zones.groupBy(F.col("LocationID").alias("zone_id"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.first("Borough").alias("borough"),
            F.first("Zone").alias("zone_name"),
            F.first("service_zone").alias("service_zone"),
        )
        .filter(F.col("_rows") == 1)
        .drop("_rows")
    )


def zone_rejects(zones: DataFrame) -> DataFrame:
    """Ids listed more than once in the lookup, with how many times."""
    return (
        zones.groupBy(F.col("LocationID").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("listings"))
        .filter(F.col("listings") > 1)
    )


def join_zones(facts: DataFrame, zones: DataFrame, key: str = "zone_id") -> DataFrame:
    """Left-join zone names to ``facts`` on ``facts[key] = zones.zone_id``.

    ``zones`` must have unique ids (use :func:`zones_clean`). Unknown ids keep their row
    with null names. No join strategy is forced: the planner broadcasts the lookup when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
    re-plans from the measured size of the lookup once it is built; a lookup too large for
    either is joined by a shuffle.
    """
    lookup = zones.withColumn("zone_id", F.col("zone_id").cast("bigint"))
    if key != "zone_id":
        lookup = lookup.withColumnRenamed("zone_id", key)
    return facts.join(lookup, key, "left")
