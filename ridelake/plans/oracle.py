"""DuckDB SQL for the queries whose result it can state, keyed by query name.

Each statement reads the source tables as views named after them and is used by the
tests to compare a query's result with an independent engine.
"""

from __future__ import annotations

from ridelake.plans import batch, dashboard, jobs, realtime, streams


def oracle_queries() -> dict[str, str]:
    return {
        "weather_daily": batch.WEATHER_DAILY_SQL,
        "weather_rejects": batch.WEATHER_REJECTS_SQL,
        "filter_outliers": batch.FILTER_OUTLIERS_SQL,
        "impute_missing": batch.IMPUTE_MISSING_SQL,
        "silver_trips_job": jobs.SILVER_TRIPS_JOB_SQL,
        "silver_weather_job": jobs.SILVER_WEATHER_JOB_SQL,
        "gold_marts_job": jobs.GOLD_MARTS_JOB_SQL,
        "star_load_job": jobs.STAR_LOAD_JOB_SQL,
        "row_count_audit": jobs.ROW_COUNT_AUDIT_SQL,
        "select_new_months": jobs.SELECT_NEW_MONTHS_SQL,
        "land_trips": jobs.LAND_TRIPS_SQL,
        "land_weather": jobs.LAND_WEATHER_SQL,
        "comparison_period_days": dashboard.COMPARISON_PERIOD_DAYS_SQL,
        "period_kpis": dashboard.PERIOD_KPIS_SQL,
        "monthly_comparison": dashboard.MONTHLY_COMPARISON_SQL,
        "daily_overlay": dashboard.DAILY_OVERLAY_SQL,
        "top_zones": dashboard.TOP_ZONES_SQL,
        "weather_demand_pairs": dashboard.WEATHER_DEMAND_PAIRS_SQL,
        "temperature_trend": dashboard.TEMPERATURE_TREND_SQL,
        "precipitation_trend": dashboard.PRECIPITATION_TREND_SQL,
        "weather_condition_demand": dashboard.WEATHER_CONDITION_DEMAND_SQL,
        "zone_weather_performance": dashboard.ZONE_WEATHER_PERFORMANCE_SQL,
        "trips_summary": dashboard.TRIPS_SUMMARY_SQL,
        "weather_summary": dashboard.WEATHER_SUMMARY_SQL,
        "events_count": realtime.EVENTS_COUNT_SQL,
        "realtime_kpis": realtime.REALTIME_KPIS_SQL,
        "flag_anomalies": realtime.FLAG_ANOMALIES_SQL,
        "trips_by_borough": realtime.TRIPS_BY_BOROUGH_SQL,
        "payment_mix": realtime.PAYMENT_MIX_SQL,
        "revenue_by_borough": realtime.REVENUE_BY_BOROUGH_SQL,
        "coerce_event_numbers": realtime.COERCE_EVENT_NUMBERS_SQL,
        "amount_histogram": realtime.AMOUNT_HISTOGRAM_SQL,
        "latest_events": realtime.LATEST_EVENTS_SQL,
        "ride_event_rejects": realtime.RIDE_EVENT_REJECTS_SQL,
        "decode_ride_events": realtime.DECODE_RIDE_EVENTS_SQL,
        "stream_events_count": streams.STREAM_EVENTS_COUNT_SQL,
        "stream_realtime_kpis": streams.STREAM_REALTIME_KPIS_SQL,
        "stream_anomaly_count": streams.STREAM_ANOMALY_COUNT_SQL,
        "stream_trips_by_borough": streams.STREAM_TRIPS_BY_BOROUGH_SQL,
        "stream_payment_counts": streams.STREAM_PAYMENT_COUNTS_SQL,
        "stream_revenue_by_borough": streams.STREAM_REVENUE_BY_BOROUGH_SQL,
        "ride_events_hourly": streams.RIDE_EVENTS_HOURLY_SQL,
        "restated_days": batch.RESTATED_DAYS_SQL,
        "reidentification_risk": batch.REIDENTIFICATION_RISK_SQL,
        "zone_flows": batch.ZONE_FLOWS_SQL,
        "zone_revenue_share": batch.ZONE_REVENUE_SHARE_SQL,
        "trip_release_job": jobs.TRIP_RELEASE_SQL,
        "serving_table_history": realtime.SERVING_TABLE_HISTORY_SQL,
        "stream_reconciliation_job": realtime.STREAM_RECONCILIATION_SQL,
        "catch_up_job": jobs.CATCH_UP_SQL,
        "incremental_refresh_job": jobs.INCREMENTAL_REFRESH_SQL,
        "fleet_status_job": streams.FLEET_STATUS_SQL,
        "events_by_hour": streams.RIDE_EVENTS_HOURLY_SQL,
    }
