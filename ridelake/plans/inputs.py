"""The raw source tables of a folder, and the shared derived inputs the queries start from.

Every query reads the whole of its tables; the derived inputs are lazy DataFrames, so a
query only pays for what it uses and Catalyst prunes columns and pushes filters down to
the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import events as ev
from ridelake.operators import marts
from ridelake.operators.reports import comparison_period_days, comparison_window
from ridelake.operators.trips import MART_DATE_FROM, MART_DATE_TO, clean_trips, pickup_window
from ridelake.operators.weather import weather_daily, weather_hours
from ridelake.operators.zones import zones_clean
from ridelake.sources.tables import (
    read_landing_log,
    read_messages,
    read_parquet_table,
    read_trips,
    read_weather_docs,
    read_zone_lookup,
    table_path,
)

TRIPS = "trip_records"
WEATHER = "weather_docs"
ZONES = "zone_lookup"
LANDING_LOG = "landing_log"
MESSAGES = "ride_messages"
DELIVERIES = "run_deliveries"


@dataclass
class Inputs:
    """Readers over a folder holding ``trip_records``, ``weather_docs``, ``zone_lookup``,
    ``landing_log``, ``ride_messages`` and ``run_deliveries`` as Parquet."""

    spark: SparkSession
    folder: str
    date_from: dt.date = MART_DATE_FROM
    date_to: dt.date = MART_DATE_TO

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    # raw tables
    def trips(self) -> DataFrame:
        return read_trips(self.spark, self.path(TRIPS))

    def weather_docs(self) -> DataFrame:
        return read_weather_docs(self.spark, self.path(WEATHER))

    def zone_lookup(self) -> DataFrame:
        return read_zone_lookup(self.spark, self.path(ZONES))

    def landing_log(self) -> DataFrame:
        return read_landing_log(self.spark, self.path(LANDING_LOG))

    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.path(MESSAGES))

    def deliveries(self) -> DataFrame:
        return read_parquet_table(self.spark, self.path(DELIVERIES))

    # derived inputs
    def clean_trips(self) -> DataFrame:
        """Silver trips (no date window)."""
        return clean_trips(self.trips())

    def mart_trips(self) -> DataFrame:
        """Silver trips with pickup dates in the mart window; the window is applied to the raw
        timestamp before repeats are removed, so it reaches the scan."""
        return clean_trips(pickup_window(self.trips(), self.date_from, self.date_to))

    def zones(self) -> DataFrame:
        return zones_clean(self.zone_lookup())

    def hours(self) -> DataFrame:
        return weather_hours(self.weather_docs())

    def daily(self, ordered: bool = False) -> DataFrame:
        return marts.kpi_daily(self.mart_trips(), ordered=ordered)

    def comparison_days(self) -> DataFrame:
        """Daily KPIs of the comparison quarters, from the trips of these quarters alone."""
        trips = comparison_window(pickup_window(self.trips(), self.date_from, self.date_to))
        return comparison_period_days(marts.kpi_daily(clean_trips(trips), ordered=False))

    def weather_by_day(self) -> DataFrame:
        return weather_daily(self.hours())

    def impact(self) -> DataFrame:
        return marts.dm_weather_impact(self.daily(), self.weather_by_day())

    def zone_kpis(self, ordered: bool = False) -> DataFrame:
        return marts.kpi_zone(self.mart_trips(), self.zones(), ordered=ordered)

    def performance(self) -> DataFrame:
        return marts.dm_performance(self.mart_trips(), self.zones())

    def served(self, columns: list[str] | None = None) -> DataFrame:
        """Served events, one per message, carrying only ``columns`` (all when None)."""
        return ev.served_events(self.messages(), columns)
