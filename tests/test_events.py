"""Ride events: decoding, serving rules, rejects, archive dates and the real-time analytics."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ridelake.operators import events as ev
from ridelake.sources.schemas import MESSAGE_SCHEMA

UTC = dt.timezone.utc
BASE = {
    "taxi_id": 1234,
    "pickup_lat": 40.755,
    "pickup_lon": -73.98751,
    "dropoff_lat": 40.70123,
    "dropoff_lon": -74.0,
    "speed": 30,
    "fare": 20.5,
    "timestamp": 1736035200.25,
}


def event(**kw):
    body = dict(BASE)
    for k, v in kw.items():
        if v is ...:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body)


def messages(spark, values, start=0, broker=dt.datetime(2025, 1, 5, 0, 0, 30, tzinfo=UTC)):
    rows = [(start + i, 0, "ride-events", broker, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# The payloads below are made up for the tests: they mimic device messages, including
# truncated and non-event JSON.
def test_decode_marks_malformed_and_quoted_numbers(spark):
    values = [
        event(),
        event(fare="20.5"),
        event(pickup_lat=...),
        event(fare="NaN"),
        '{"taxi_id": 7290, "status": "heartbeat"}',
        event()[:40],
        None,
        "[1, 2]",
        event(taxi_id=12.5),
        event(driver_note="x" * 5000, total_amount=35.1, pickup_borough=" Northbank"),
    ]
    out = {r.msg_offset: r for r in ev.decode_events(messages(spark, values)).collect()}
    assert out[0].servable and not out[0].malformed and out[0].event_time is not None
    assert out[1].fare is None and not out[1].servable and not out[1].malformed
    assert out[2].pickup_lat is None and not out[2].servable
    assert out[3].fare is None and not out[3].servable
    assert not out[4].malformed and not out[4].servable and out[4].taxi_id == 7290
    assert out[5].malformed and out[6].malformed and out[7].malformed
    assert out[8].taxi_id is None and not out[8].servable
    assert out[9].servable and out[9].total_amount == "35.1" and out[9].pickup_borough == " Northbank"


def test_served_events_count_redelivered_copies_once(spark):
    df = messages(spark, [event(), event(), event(taxi_id=5)])
    copies = df.unionByName(df.filter(F.col("msg_offset") == 0))
    served = ev.served_events(copies)
    assert served.count() == 3
    assert ev.events_count(ev.served_events(copies, [])).first()[0] == 3


def test_rejects_and_archive(spark):
    values = [event(), event(fare=...), "{not json"]
    df = messages(spark, values, broker=dt.datetime(2025, 1, 31, 23, 59, 59, tzinfo=UTC))
    rejects = sorted((r.msg_offset, r.reason) for r in ev.ride_event_rejects(df).collect())
    assert rejects == [(1, "missing_field"), (2, "malformed")]
    archive = sorted((r.msg_offset, r.year, r.month, r.day) for r in ev.archive_rows(df).collect())
    assert archive == [(0, "2025", "01", "31"), (1, "2025", "01", "31")]


def test_serving_rows_generalise_and_keep_ids_stable(spark):
    df = messages(spark, [event(pickup_lat=40.755, pickup_lon=-73.98751, dropoff_lat=40.745)])
    a = ev.serving_events(df).first()
    b = ev.serving_events(df).first()
    assert a.event_id == b.event_id and len(a.event_id) == 64
    assert (a.pickup_lat, a.pickup_lon, a.dropoff_lat) == (40.76, -73.99, 40.74)
    assert list(a.asDict()) == list(ev.SERVING_COLUMNS)


def test_amounts_anomalies_and_kpis(spark):
    values = [
        event(total_amount="55"),
        event(total_amount="55.01"),
        event(total_amount="n/a"),
        event(total_amount="NaN"),
        event(total_amount=None),
        event(total_amount=60),
        event(),
        event(total_amount=" 10.00 ", trip_distance="3"),
    ]
    served = ev.served_events(messages(spark, values))
    flags = {r.source_offset: (r.amount, r.is_anomaly) for r in ev.flag_anomalies(served).collect()}
    assert flags == {
        0: (55.0, False),
        1: (55.01, True),
        2: (None, False),
        3: (None, False),
        4: (None, False),
        5: (60.0, True),
        6: (None, False),
        7: (10.0, False),
    }
    kpis = ev.realtime_kpis(served).first()
    assert kpis.avg_total_amount == pytest.approx((55 + 55.01 + 60 + 10) / 4)
    assert kpis.sum_total_amount == pytest.approx(180.01)
    assert kpis.avg_trip_distance == 3.0


def test_histogram_matches_brute_force(spark):
    amounts = [1.0, 2.5, 3.0, 7.75, 10.0, 10.0, 4.2]
    served = ev.served_events(messages(spark, [event(total_amount=a) for a in amounts]))
    got = {r.bin: r["count"] for r in ev.amount_histogram(served, bins=4).collect()}
    lo, hi = min(amounts), max(amounts)
    w = (hi - lo) / 4
    expect = {}
    for a in amounts:
        b = min(int((a - lo) // w) + 1, 4)
        expect[b] = expect.get(b, 0) + 1
    assert got == expect
    same = ev.served_events(messages(spark, [event(total_amount=5), event(total_amount=5)]))
    assert [(r.bin, r["count"]) for r in ev.amount_histogram(same).collect()] == [(1, 2)]
    none = ev.served_events(messages(spark, [event()]))
    assert ev.amount_histogram(none).count() == 0


def test_latest_events_rank_all_matches_sorting(spark):
    stamps = [5.0, 1.0, 5.0, 3.0, 9.0, 2.0, 7.0]
    df = messages(spark, [event(timestamp=1736035200 + s) for s in stamps]).repartition(3)
    served = ev.served_events(df)
    every = [(r.rank, r.source_offset) for r in ev.latest_events(served, None).orderBy("rank").collect()]
    expect = sorted(range(len(stamps)), key=lambda i: (-stamps[i], i))
    assert every == [(k + 1, off) for k, off in enumerate(expect)]
    top = [(r.rank, r.source_offset) for r in ev.latest_events(served, 3).collect()]
    assert top == every[:3]


def test_borough_and_payment_texts_are_exact(spark):
    values = [
        event(pickup_borough="Northbank", payment_type="card"),
        event(pickup_borough=" northbank", payment_type="card"),
        event(pickup_borough="Northbank", payment_type=None, total_amount="4"),
        event(pickup_borough=None, payment_type="cash", total_amount="8"),
    ]
    served = ev.served_events(messages(spark, values))
    boroughs = {r.borough: r.events for r in ev.trips_by_borough(served).collect()}
    assert boroughs == {"Northbank": 2, " northbank": 1}
    mix = {r.payment_type: (r.events, r.share, r.all_events) for r in ev.payment_mix(served).collect()}
    assert mix == {"card": (2, 2 / 3, 4), "cash": (1, 1 / 3, 4)}
    revenue = {r.borough: r.avg_total_amount for r in ev.revenue_by_borough(served).collect()}
    assert revenue == {"Northbank": 4.0, " northbank": None}


def test_active_taxis_and_hours(spark):
    values = [event(taxi_id=t, timestamp=1736035200 + 60 * t) for t in range(50)] + [event(taxi_id=1, timestamp=1736121600.0)]
    served = ev.served_events(messages(spark, values, broker=dt.datetime(2025, 1, 6, 0, 5, tzinfo=UTC)))
    days = {r.day: (r.events, r.taxis) for r in ev.active_taxis_daily(served).collect()}
    assert days == {dt.date(2025, 1, 5): (50, 50), dt.date(2025, 1, 6): (1, 1)}
    hours = {r.window_start.replace(tzinfo=None): (r.events, r.late_events) for r in ev.events_by_hour(served).collect()}
    assert sum(v[0] for v in hours.values()) == 51
    assert sum(v[1] for v in hours.values()) == 50


def test_quantiles_within_rank_error(spark, medium):
    from ridelake.plans.inputs import Inputs

    served = Inputs(spark, medium).served(["total_amount"])
    got = {r.p: r.amount for r in ev.amount_quantiles(served).collect()}
    amounts = sorted(r.a for r in served.select(ev.read_decimal(F.col("total_amount")).alias("a")).collect() if r.a is not None)
    n = len(amounts)
    for p, value in got.items():
        ranks = [i + 1 for i, v in enumerate(amounts) if v == value]
        assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n


def test_amount_column_is_an_argument(spark):
    served = ev.served_events(messages(spark, [event(fare=60.0), event(fare=20.5)]))
    flags = sorted((r.amount, r.is_anomaly) for r in ev.flag_anomalies(served, amount_col="fare").collect())
    assert flags == [(20.5, False), (60.0, True)]
    assert ev.realtime_kpis(served, amount_col="fare").first().sum_total_amount == 80.5


def test_full_ranking_matches_a_sort_on_real_messages(spark, medium):
    from ridelake.plans.inputs import Inputs

    served = Inputs(spark, medium).served(["taxi_id", "timestamp", "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon", "speed", "fare"])
    ranked = [(r.rank, r.source_partition, r.source_offset) for r in ev.latest_events(served, None).collect()]
    rows = [(r.timestamp, r.msg_partition, r.msg_offset) for r in served.select("timestamp", "msg_partition", "msg_offset").collect()]
    expect = sorted(rows, key=lambda t: (-t[0], t[1], t[2]))
    assert sorted(ranked) == [(i + 1, p, o) for i, (_, p, o) in enumerate(expect)]


def test_members_of_nested_values_do_not_count(spark):
    plain = event(total_amount=3)
    values = [
        plain[:-1] + ', "x": {"payment_type": 1, "a": [{"b": "}"}]}, "payment_type": "1.0"}',
        plain[:-1] + ', "payment_type": 1.50, "x": {"payment_type": 1.5}}',
        plain[:-1] + ', "payment_type": 7, "payment_type" : 1e2, "trip_distance": -0, "note": "\\"payment_type\\": 2.0,"}',
        plain[:-1] + ', "payment_type": {"payment_type": 2.0}, "pickup_borough": true, "trip_distance": " 1.0 "}',
        plain + " x",
        None,
    ]
    sent = ev.optional_fields_as_sent(messages(spark, values)).orderBy("msg_offset").collect()
    assert [(r.malformed, r.payment_type, r.trip_distance, r.pickup_borough) for r in sent] == [
        (False, "1.0", None, None), (False, "1.50", None, None), (False, "1e2", "-0", None), (False, None, " 1.0 ", None), (True, None, None, None), (True, None, None, None),
    ]
    decoded = ev.decode_events(messages(spark, values)).orderBy("msg_offset").collect()
    assert [r.payment_type for r in decoded[:3]] == ["1.0", "1.50", "1e2"] and decoded[2].trip_distance == "-0"


def test_whole_numbers_may_have_a_fraction_of_zero(spark):
    big = 2**62 + 1
    values = [event(speed=42.0), event(speed=42.5), event(speed="42"), event(taxi_id=big), event(taxi_id=7.0), event(taxi_id=7.5), event(speed=1e12), event(taxi_id="7")]
    rows = ev.decode_events(messages(spark, values)).orderBy("msg_offset").collect()
    assert [(r.taxi_id, r.speed, r.servable) for r in rows] == [
        (1234, 42, True), (1234, None, False), (1234, None, False), (big, 30, True), (7, 30, True), (None, 30, False), (1234, None, False), (None, 30, False),
    ]
