"""Readers for the raw and layered tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.sources.schemas import (
    MESSAGE_SCHEMA,
    TRIP_SCHEMA,
    WEATHER_DOC_SCHEMA,
    ZONE_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, path: str) -> DataFrame:
    """Read every Parquet file under ``path``; partition directories become columns."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(path)


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Cast declared columns to their declared types and order them first.

    Names match without regard to case. Declared columns missing from ``df`` are added as nulls; other columns follow unchanged
    when ``keep_extra`` is set. Casts are exact widenings or checked casts, so a bad value
    raises rather than being silently changed.
    """
    found = {f.name.lower(): f for f in df.schema.fields}
    declared = [
        (_declared(F.col(f"`{found[f.name.lower()].name}`"), found[f.name.lower()].dataType, f.dataType) if f.name.lower() in found else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    names = {f.name.lower() for f in schema.fields}
    extra = [F.col(f"`{c}`") for c in df.columns if c.lower() not in names] if keep_extra else []
    return df.select(*declared, *extra)


def _declared(value: Column, found: T.DataType, wanted: T.DataType) -> Column:
    """``value`` in its declared type; the fields of a struct are taken by name, not by position, and undeclared ones follow."""
    if not (isinstance(found, T.StructType) and isinstance(wanted, T.StructType)):
        return value.cast(wanted)
    own = {f.name.lower(): f for f in found.fields}
    fields = [
        (_declared(value[own[f.name.lower()].name], own[f.name.lower()].dataType, f.dataType) if f.name.lower() in own else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in wanted.fields
    ]
    names = {f.name.lower() for f in wanted.fields}
    extra = [value[f.name].alias(f.name) for f in found.fields if f.name.lower() not in names]
    return F.when(value.isNotNull(), F.struct(*fields, *extra))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with declared columns in their declared types, then all others that any of its files has."""
    stored = spark.read.option("mergeSchema", True).parquet(path).schema.fields
    names = {f.name.lower() for f in schema.fields}
    return spark.read.schema(T.StructType([*schema.fields, *[f for f in stored if f.name.lower() not in names]])).parquet(path)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trips with declared column types; undeclared columns pass through."""
    return conform(read_parquet_table(spark, path), TRIP_SCHEMA)


def union_parquet_parts(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType = TRIP_SCHEMA
) -> DataFrame:
    """Read monthly files one by one and concatenate them by column name, keeping repeats.

    Files written separately may disagree on a column's type (an integer in one month and a
    double in the next) or on the column set. Reading them as one table with a merged schema
    fails for such files, so each file is read alone, its declared columns are cast to the
    declared types, and the parts are unioned by name; a column absent from a file is null.
    """
    if not paths:
        raise ValueError("no trip files given")
    parts = [conform(read_parquet_table(spark, p), schema) for p in paths]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_weather_docs(spark: SparkSession, path: str) -> DataFrame:
    """Weather documents stored as Parquet, with the declared nested schema."""
    return conform(read_parquet_table(spark, path), WEATHER_DOC_SCHEMA)


def read_weather_json(spark: SparkSession, path: str, measures: Sequence[str] = ()) -> DataFrame:
    """Weather documents stored as JSON lines, one document per line, parsed with the declared schema.

    ``measures`` names further hourly measures to read, such as ``relative_humidity_2m``.
    """
    hourly = T.StructType([*WEATHER_DOC_SCHEMA["hourly"].dataType.fields, *[T.StructField(m, T.ArrayType(T.DoubleType())) for m in measures]])
    schema = T.StructType([T.StructField(f.name, hourly) if f.name == "hourly" else f for f in WEATHER_DOC_SCHEMA.fields])
    return spark.read.schema(schema).json(path)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup stored as Parquet."""
    return conform(read_parquet_table(spark, path), ZONE_SCHEMA, keep_extra=False)


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup stored as CSV with a header row, parsed with the declared schema."""
    return spark.read.schema(ZONE_SCHEMA).option("header", True).csv(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Ride-event messages as read from the topic (batch view)."""
    return conform(read_parquet_table(spark, path), MESSAGE_SCHEMA, keep_extra=False)


def read_landing_log(spark: SparkSession, path: str) -> DataFrame:
    """The log of landed source months."""
    return read_parquet_table(spark, path)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL as temporary views under the given names.

    For example ``register_views({"taxi": silver, "zones": zones})`` lets
    ``spark.sql("SELECT ... FROM taxi JOIN zones ...")`` run against them.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
