"""Small tables with results worked out by hand, and inputs that readers must take as they are."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelake.functions.rounding import mean_half_up
from ridelake.operators import events as ev
from ridelake.operators import marts
from ridelake.sources.schemas import MESSAGE_SCHEMA, TRIP_SCHEMA, WEATHER_DOC_SCHEMA
from ridelake.sources.tables import conform
from tests.test_trips import T0, frame, trip


def decoded(spark, values):
    rows = [(i, 0, "t", T0, v) for i, v in enumerate(values)]
    return ev.decode_events(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("msg_offset").collect()


def test_only_single_json_objects_are_well_formed(spark):
    bad = ["{'taxi_id': 1}", '{"taxi_id": 1} x', '{"taxi_id": 1}{"taxi_id": 2}', '{"taxi_id": 1}, "b": {}', '{"fare": NaN}', "[1]", "5", "", None]
    assert [r.malformed for r in decoded(spark, [*bad, ' {"taxi_id": 1}\n', "{}"])] == [True] * len(bad) + [False, False]


def test_numbers_keep_the_text_they_were_sent_with(spark):
    sent = ["1.50", "1e2", "7", '"2.0"', '" x "', "null"]
    rows = decoded(spark, [f'{{"total_amount": {x}}}' for x in sent])
    assert [r.total_amount for r in rows] == ["1.50", "1e2", "7", "2.0", " x ", None]


def test_amounts_on_an_edge_open_the_next_bin(spark):
    events = spark.createDataFrame([(x,) for x in ("5.85", "65.85", "155.85")], "total_amount string")
    assert [r.bin for r in ev.amount_histogram(events).collect()] == [1, 7, 15]


def test_a_mean_just_under_a_tie_is_rounded_down(spark):
    assert spark.createDataFrame([(2.0049999999,)], "x double").agg(mean_half_up("x").alias("m")).first().m == 2.0


def test_day_and_zone_sums_of_three_trips(spark):
    """Fares 10, 20 and 31 average 20.333; tips 2 and NaN average 2."""
    rows = [trip(fare_amount=10.0, tip_amount=2.0), trip(fare_amount=20.0, tip_amount=float("nan")), trip(fare_amount=31.0, tip_amount=None)]
    sums = marts.day_zone_sums(frame(spark, rows))
    day = marts.kpi_daily_from_sums(sums).first()
    assert (day.nb_trips, day.avg_fare_usd, day.total_revenue_usd, day.avg_distance_km) == (3, 20.33, 61.0, 2.5)
    assert sums.first().tip_n == 1


def test_columns_are_taken_by_name(spark):
    other = spark.createDataFrame([(1.25, "kept")], "airport_fee double, note string")
    row = conform(other, TRIP_SCHEMA).first()
    assert (row.Airport_fee, row.note) == (1.25, "kept")
    hourly = F.struct(F.array(F.lit(9.0)).alias("windspeed_10m"), F.array(F.lit(1.0)).alias("precipitation"))
    hour = conform(spark.range(1).select(hourly.alias("hourly")), WEATHER_DOC_SCHEMA).first().hourly
    assert (hour.precipitation, hour.windspeed_10m, hour.time) == ([1.0], [9.0], None)
