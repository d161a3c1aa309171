"""Readers and sinks: JSON weather, CSV zones, drifting month files, partition overwrite, warehouse."""

from __future__ import annotations

import datetime as dt
import os

from ridelake.operators import weather
from ridelake.sources import sinks, tables
from ridelake.sources.schemas import TRIP_SCHEMA


def test_weather_json_round_trip(spark, small, lake_root):
    docs = tables.read_weather_docs(spark, tables.table_path(small, "weather_docs"))
    docs.write.json(f"{lake_root}/docs")
    back = tables.read_weather_json(spark, f"{lake_root}/docs")
    assert weather.weather_hours(back).count() == weather.weather_hours(docs).count()


def test_zones_csv_with_header(spark, lake_root):
    path = os.path.join(lake_root, "zones.csv")
    with open(path, "w") as f:
        f.write('LocationID,Borough,Zone,service_zone\n1,Airfield,"Cargo, Gate",Airports\n2,,Quince Heights,\n')
    zones = tables.read_zones_csv(spark, path).collect()
    assert [tuple(r) for r in zones] == [(1, "Airfield", "Cargo, Gate", "Airports"), (2, None, "Quince Heights", None)]


def test_union_of_month_files_with_drifting_types(spark, lake_root):
    base = dict.fromkeys(TRIP_SCHEMA.names)
    a = spark.createDataFrame([(1, 2, "2024-01")], "VendorID int, passenger_count bigint, source_month string")
    b = spark.createDataFrame([(2, 1.5, 3.25, "2024-02")], "VendorID int, passenger_count double, Airport_fee double, source_month string")
    a.write.parquet(f"{lake_root}/m1")
    b.write.parquet(f"{lake_root}/m2")
    out = tables.union_parquet_parts(spark, [f"{lake_root}/m1", f"{lake_root}/m2"])
    assert out.columns[: len(base)] == TRIP_SCHEMA.names
    rows = sorted((r.VendorID, r.passenger_count, r.Airport_fee) for r in out.collect())
    assert rows == [(1, 2.0, None), (2, 1.5, 3.25)]
    assert dict(out.dtypes)["passenger_count"] == "double"


def test_partition_overwrite_replaces_only_given_partitions(spark, lake_root):
    path = f"{lake_root}/t"
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    sinks.write_partitions(first, path, "k")
    sinks.write_partitions(spark.createDataFrame([("a", 10)], "k string, v int"), path, "k")
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a", 10), ("b", 2)]


def test_declared_types_cast_on_read(spark, lake_root):
    raw = spark.createDataFrame([(1, 5, "2024-01", "x")], "VendorID bigint, PULocationID int, source_month string, extra_col string")
    raw.write.parquet(f"{lake_root}/raw")
    trips = tables.read_trips(spark, f"{lake_root}/raw")
    types = dict(trips.dtypes)
    assert types["VendorID"] == "int" and types["PULocationID"] == "bigint" and types["extra_col"] == "string"
    assert trips.columns[-1] == "extra_col"
