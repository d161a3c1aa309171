"""Physical plans: filters reach the scan, lookups are broadcast, no Python runs per row."""

from __future__ import annotations

from ridelake.plans import batch, dashboard, realtime


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pickup_window_is_pushed_to_the_trip_scan(spark, medium):
    text = plan_text(batch.kpi_daily(spark, medium))
    assert "PushedFilters" in text and "tpep_pickup_datetime" in text.split("PushedFilters")[1][:600]


def test_zone_lookup_is_broadcast_after_aggregation(spark, medium):
    text = plan_text(batch.kpi_zone(spark, medium))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_scan_reads_only_needed_columns(spark, medium):
    text = plan_text(realtime.events_count(spark, medium))
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "value" in schema and "broker_ts" not in schema


def test_no_python_in_the_plans(spark, medium):
    for df in (
        batch.kpi_daily(spark, medium),
        batch.trip_rejects(spark, medium),
        dashboard.zone_weather_performance(spark, medium),
        realtime.serving_events(spark, medium),
        realtime.payment_mix(spark, medium),
    ):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_payload_is_parsed_once_per_schema(spark, medium):
    text = plan_text(realtime.serving_events(spark, medium))
    assert text.count("from_json") <= 2
