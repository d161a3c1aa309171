"""Each query against DuckDB SQL stating its result, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from ridelake.plans import batch, dashboard, jobs, realtime, streams
from ridelake.plans.oracle import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import data_folder, duck_views

QUERIES = {
    "weather_daily": batch.weather_daily,
    "weather_rejects": batch.weather_rejects,
    "filter_outliers": batch.filter_outliers,
    "impute_missing": batch.impute_missing,
    "row_count_audit": jobs.row_count_audit,
    "select_new_months": jobs.select_new_months,
    "comparison_period_days": dashboard.comparison_period_days,
    "period_kpis": dashboard.period_kpis,
    "monthly_comparison": dashboard.monthly_comparison,
    "daily_overlay": dashboard.daily_overlay,
    "top_zones": dashboard.top_zones,
    "weather_demand_pairs": dashboard.weather_demand_pairs,
    "temperature_trend": dashboard.temperature_trend,
    "precipitation_trend": dashboard.precipitation_trend,
    "weather_condition_demand": dashboard.weather_condition_demand,
    "zone_weather_performance": dashboard.zone_weather_performance,
    "trips_summary": dashboard.trips_summary,
    "weather_summary": dashboard.weather_summary,
    "events_count": realtime.events_count,
    "realtime_kpis": realtime.realtime_kpis,
    "flag_anomalies": realtime.flag_anomalies,
    "trips_by_borough": realtime.trips_by_borough,
    "payment_mix": realtime.payment_mix,
    "revenue_by_borough": realtime.revenue_by_borough,
    "coerce_event_numbers": realtime.coerce_event_numbers,
    "amount_histogram": realtime.amount_histogram,
    "latest_events": realtime.latest_events,
    "ride_event_rejects": realtime.ride_event_rejects,
    "decode_ride_events": realtime.decode_ride_events,
    "events_by_hour": realtime.events_by_hour,
    "reidentification_risk": batch.reidentification_risk,
    "zone_flows": batch.zone_flows,
    "zone_revenue_share": batch.zone_revenue_share,
    "trip_release_job": jobs.trip_release_job,
    "restated_days": batch.restated_days,
    "serving_table_history": realtime.serving_table_history,
    "stream_reconciliation_job": jobs.stream_reconciliation_job,
    "fleet_status_job": streams.fleet_status_job,
}

STREAMS = {
    "stream_events_count": streams.stream_events_count,
    "stream_realtime_kpis": streams.stream_realtime_kpis,
    "stream_anomaly_count": streams.stream_anomaly_count,
    "stream_trips_by_borough": streams.stream_trips_by_borough,
    "stream_payment_counts": streams.stream_payment_counts,
    "stream_revenue_by_borough": streams.stream_revenue_by_borough,
    "ride_events_hourly": streams.ride_events_hourly,
}

ORDERED = {"comparison_period_days", "monthly_comparison", "top_zones", "latest_events", "amount_histogram"}


def _check(spark, name, fn, scale):
    folder = data_folder(scale)
    sql = oracle_queries()[name]
    con = duck_views(folder)
    res = con.execute(sql)
    expected_cols = [d[0] for d in res.description]
    expected = res.fetchall()
    df = fn(spark, folder)
    assert df.columns == expected_cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, name):
    _check(spark, name, QUERIES[name], "sf0.01")


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql_on_odd_tables(spark, name):
    _check(spark, name, QUERIES[name], "odd")


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_final_result_matches_sql(spark, name):
    _check(spark, name, STREAMS[name], "sf0.01")
