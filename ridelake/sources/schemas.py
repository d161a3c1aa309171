"""Declared schemas of the raw inputs.

Nothing is inferred at read time: Parquet columns are cast to these types, JSON and CSV are
parsed with them, and trip columns that are not declared pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("source_month", T.StringType()),
    ]
)

TRIP_COLUMNS = tuple(f.name for f in TRIP_SCHEMA.fields)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation", T.ArrayType(T.DoubleType())),
        T.StructField("windspeed_10m", T.ArrayType(T.DoubleType())),
        T.StructField("weathercode", T.ArrayType(T.LongType())),
    ]
)

WEATHER_DOC_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("generationtime_ms", T.DoubleType()),
        T.StructField("hourly", HOURLY_SCHEMA),
    ]
)

#: Flat silver weather hour.
WEATHER_HOUR_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.StringType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("windspeed_10m", T.DoubleType()),
        T.StructField("weathercode", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

#: One message read from the ride-event topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

MESSAGE_KEY = ("topic", "msg_partition", "msg_offset")

#: Required payload fields of a ride event and their types. A field counts only when it is
#: a JSON number of that kind (a quoted number is missing).
EVENT_FIELDS = T.StructType(
    [
        T.StructField("taxi_id", T.LongType()),
        T.StructField("pickup_lat", T.DoubleType()),
        T.StructField("pickup_lon", T.DoubleType()),
        T.StructField("dropoff_lat", T.DoubleType()),
        T.StructField("dropoff_lon", T.DoubleType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

REQUIRED_EVENT_FIELDS = tuple(f.name for f in EVENT_FIELDS.fields)

#: Optional fields some devices send for the dashboard; kept as text.
OPTIONAL_EVENT_FIELDS = (
    "total_amount",
    "trip_distance",
    "passenger_count",
    "pickup_borough",
    "payment_type",
)

COORDINATE_FIELDS = ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")

LANDING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("object_key", T.StringType()),
    ]
)
