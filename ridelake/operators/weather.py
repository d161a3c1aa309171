"""Hourly weather: flattening documents into hours, rejects, daily aggregates and summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.rounding import max_half_up, mean_half_up, min_half_up, sum_half_up

HOUR_FIELDS = ("temperature_2m", "precipitation", "windspeed_10m", "weathercode")
SILVER_WEATHER_COLUMNS = ("datetime", *HOUR_FIELDS, "date")


def flatten_hourly(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per position of ``hourly.time``, with the other arrays at the same position.

    A value past the end of a shorter array is null. A document with a null ``hourly`` or
    empty arrays yields no row. ``position`` is 0-based; ``keep`` names document columns
    to carry along (such as ``month``).
    """
    exploded = docs.select(
        *keep,
        F.posexplode("hourly.time").alias("position", "datetime"),
        *[F.col(f"hourly.{f}").alias(f"_{f}") for f in HOUR_FIELDS],
    )
    return exploded.select(
        *keep,
        "position",
        "datetime",
        *[F.get(F.col(f"_{f}"), F.col("position")).alias(f) for f in HOUR_FIELDS],
        F.try_to_date(F.col("datetime")).alias("date"),
    )


def weather_hours(docs: DataFrame) -> DataFrame:
    """Silver weather hours: flattened hours with any null field dropped; repeats kept.

    Input that is already flat (it has the silver columns) passes through; input that is
    neither nested nor flat raises ``ValueError``. Times are local text and not converted.
    """
    cols = set(docs.columns)
    if "hourly" in cols:
        hours = flatten_hourly(docs)
    elif {"datetime", *HOUR_FIELDS} <= cols:
        hours = docs if "date" in cols else docs.withColumn("date", F.try_to_date(F.col("datetime")))
    else:
        raise ValueError(
            "weather input must hold documents with an 'hourly' struct or flat hours with "
            f"{sorted({'datetime', *HOUR_FIELDS})}; got columns {sorted(cols)}"
        )
    return hours.select(*SILVER_WEATHER_COLUMNS).dropna(how="any")


def weather_rejects(docs: DataFrame) -> DataFrame:
    """Hour positions that silver weather drops, with the reason.

    ``bad_time`` when the time has no valid date, else ``null_value`` when a measure is
    null. A document without hourly data gives one ``no_data`` row with a null position.
    """
    hours = flatten_hourly(docs, keep=("month",))
    measures_null = F.lit(False)
    for f in HOUR_FIELDS:
        measures_null = measures_null | F.col(f).isNull()
    positions = hours.select(
        "month",
        "position",
        "datetime",
        F.when(F.col("date").isNull(), F.lit("bad_time"))
        .when(measures_null, F.lit("null_value"))
        .alias("reason"),
    ).filter(F.col("reason").isNotNull())
    no_data = docs.filter(F.col("hourly").isNull()).select(
        "month",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("datetime"),
        F.lit("no_data").alias("reason"),
    )
    return positions.unionByName(no_data)


def weather_daily(hours: DataFrame) -> DataFrame:
    """Per hour date: mean, min and max temperature, total precipitation, mean wind.

    Rounded half up to two decimals; a repeated hour counts each time it appears.
    """
    return hours.groupBy(F.col("date").alias("day")).agg(
        mean_half_up("temperature_2m").alias("avg_temp_c"),
        min_half_up("temperature_2m").alias("min_temp_c"),
        max_half_up("temperature_2m").alias("max_temp_c"),
        sum_half_up("precipitation").alias("total_precip_mm"),
        mean_half_up("windspeed_10m").alias("avg_wind_kmh"),
    )


def daily_weather_unrounded(hours: DataFrame) -> DataFrame:
    """Per hour date: unrounded mean temperature and total precipitation."""
    return hours.groupBy(F.col("date").alias("day")).agg(
        F.avg("temperature_2m").alias("avg_temp"),
        F.sum("precipitation").alias("total_precip"),
    )


def weather_summary(hours: DataFrame) -> DataFrame:
    """One row over all hours: mean, min and max temperature, total precipitation, hour count.

    A measure whose column is absent from the input is left out.
    """
    cols = set(hours.columns)
    aggs = []
    if "temperature_2m" in cols:
        aggs += [
            mean_half_up("temperature_2m").alias("avg_temperature_c"),
            min_half_up("temperature_2m").alias("min_temperature_c"),
            max_half_up("temperature_2m").alias("max_temperature_c"),
        ]
    if "precipitation" in cols:
        aggs.append(sum_half_up("precipitation").alias("total_precipitation_mm"))
    aggs.append(F.count(F.lit(1)).alias("records_count"))
    return hours.agg(*aggs)
