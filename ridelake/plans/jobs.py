"""The batch jobs: silver, gold, star schema, quarantine, landing and the monthly refresh.

Each ``run_*`` function works on DataFrames and a :class:`~ridelake.plans.storage.Lake`; the
functions named after a job take a Spark session and the folder of source tables, run the
job into a lake (a new folder under the shared checkpoint folder unless ``lake_root`` is
given) and return what the job reports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators import disclosure, marts, star, trips, weather, zones
from ridelake.operators.deliveries import message_outcomes, reconcile
from ridelake.operators.trips import MART_DATE_FROM, MART_DATE_TO
from ridelake.plans import sqlparts
from ridelake.plans.inputs import Inputs
from ridelake.plans.storage import Lake, lake_for
from ridelake.sources import landing
from ridelake.sources.schemas import LANDING_LOG_SCHEMA, MESSAGE_SCHEMA, TRIP_SCHEMA, WEATHER_DOC_SCHEMA, WEATHER_HOUR_SCHEMA
from ridelake.sources.sinks import Warehouse, write_parquet, write_partitioned, write_partitions
from ridelake.sources.tables import read_stored, read_zones_csv

SILVER_TRIP_COLUMNS = (*[c for c in TRIP_SCHEMA.names if c != "VendorID"], "pickup_date", "vendor_pseudo")
SILVER_TRIP_SCHEMA = T.StructType(
    [f for f in TRIP_SCHEMA.fields if f.name != "VendorID"]
    + [T.StructField("pickup_date", T.DateType()), T.StructField("vendor_pseudo", T.StringType())]
)

#: Late trips of a day lie beside the earlier ones, so that a monthly file replaces only its own part.
SILVER_TRIP_PARTITIONS = ("pickup_date", "source_month")

GOLD_TABLES = ("kpi_daily", "kpi_zone", "dm_performance", "dm_weather_impact", "api_exports")


class EmptyLayerError(ValueError):
    """Raised before writing a layer that would be empty."""


def require_non_empty(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`EmptyLayerError` naming every table that has no row.

    Each check stops at the first row found, so it costs little even on large tables.
    """
    empty = [name for name, df in tables.items() if df.isEmpty()]
    if empty:
        raise EmptyLayerError(f"empty tables: {', '.join(empty)}")


def counts_frame(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``table_name, row_count`` for each named DataFrame, as one lazy union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables]
    return reduce(DataFrame.unionByName, parts)


def written_counts(spark: SparkSession, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """``table_name, row_count`` of tables already written as Parquet at the given paths."""
    return counts_frame(spark, [(name, spark.read.parquet(path)) for name, path in tables])


def report_rows(spark: SparkSession, lake: Lake, table: str, rows: int) -> None:
    """Replace the report on how many rows of ``table`` were written."""
    write_parquet(spark.range(1).select(F.lit(table).alias("table_name"), F.lit(rows).cast("bigint").alias("row_count")), lake.report(table))


# ---------------------------------------------------------------- silver

def observed_rows(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter attached; the count is known once ``df`` has been written."""
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def run_silver_trips(raw_trips: DataFrame, lake: Lake) -> int:
    """Clean raw trips, replace the silver trip table (partitioned by pickup date and monthly file), return its rows.

    The table is only replaced when it would not be empty. The check looks for one valid
    row before repeats are removed (removing repeats never empties a table), so it stops
    at the first valid row instead of running the whole cleaning twice. The written row
    count is observed during the write, without another pass.
    """
    require_non_empty({"taxi_clean": trips.valid_trip_rows(raw_trips)})
    clean, observation = observed_rows(trips.clean_trips(raw_trips), "taxi_clean")
    write_partitioned(clean, lake.silver_trips, SILVER_TRIP_PARTITIONS)
    return int(observation.get["rows"])


def read_silver_trips(spark: SparkSession, lake: Lake) -> DataFrame:
    """The silver trip table: published columns in their order, then any others the trips came with."""
    stored = read_stored(spark, lake.silver_trips, SILVER_TRIP_SCHEMA)
    return stored.select(*SILVER_TRIP_COLUMNS, *[c for c in stored.columns if c not in SILVER_TRIP_COLUMNS])


def run_silver_weather(docs: DataFrame, lake: Lake) -> int:
    """Flatten weather documents, replace the silver weather table (unless it would be empty), return its rows."""
    hours = weather.weather_hours(docs)
    require_non_empty({"weather_clean": hours})
    observed, observation = observed_rows(hours, "weather_clean")
    write_parquet(observed, lake.silver_weather)
    return int(observation.get["rows"])


def read_silver_weather(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.schema(WEATHER_HOUR_SCHEMA).parquet(lake.silver_weather)


def silver_trips_job(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Clean raw trips into the silver trip table and return it as written; the report ``taxi_clean`` has its row count."""
    lake = lake_for(spark, lake_root, "silver_trips")
    report_rows(spark, lake, "taxi_clean", run_silver_trips(Inputs(spark, folder).trips(), lake))
    return read_silver_trips(spark, lake)


def silver_weather_job(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Flatten weather documents into the silver weather table and return it as written; the report ``weather_clean`` has its row count."""
    lake = lake_for(spark, lake_root, "silver_weather")
    report_rows(spark, lake, "weather_clean", run_silver_weather(Inputs(spark, folder).weather_docs(), lake))
    return read_silver_weather(spark, lake)


# ---------------------------------------------------------------- gold

def run_gold(
    spark: SparkSession,
    lake: Lake,
    zone_lookup: DataFrame,
    date_from: dt.date = MART_DATE_FROM,
    date_to: dt.date = MART_DATE_TO,
) -> DataFrame:
    """Build the five gold marts from the silver tables and return their written row counts.

    The date window prunes silver partitions. Silver trips are scanned once, into exact
    sums and counts per day, zone and monthly file written as a staging table, from which
    :func:`write_marts` derives the marts.
    """
    silver = trips.filter_date_range(read_silver_trips(spark, lake), "pickup_date", date_from, date_to)
    write_partitioned(marts.day_zone_sums(silver, "source_month"), lake.gold("_day_zone_sums"), "source_month")
    write_marts(spark, lake, zone_lookup)
    return written_counts(spark, [(t, lake.gold(t)) for t in GOLD_TABLES])


def read_day_zone_sums(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.schema(marts.DAY_ZONE_SUMS_SCHEMA).parquet(lake.gold("_day_zone_sums"))


def write_marts(spark: SparkSession, lake: Lake, zone_lookup: DataFrame, days: Sequence[dt.date] | None = None) -> None:
    """Derive the five marts from the stored sums; given ``days``, replace only these in the marts partitioned by day.

    ``dm_weather_impact`` and ``api_exports`` are derived from the written ``kpi_daily`` and ``dm_performance``.
    """
    lookup = zones.zones_clean(zone_lookup)
    sums = read_day_zone_sums(spark, lake)
    write_parquet(marts.kpi_daily_from_sums(sums), lake.gold("kpi_daily"))
    write_parquet(marts.kpi_zone_from_sums(sums, lookup), lake.gold("kpi_zone"))
    write_weather_impact(spark, lake)
    write = write_partitioned if days is None else write_partitions
    chosen = F.lit(True) if days is None else F.col("day").isin(list(days))
    performance = marts.dm_performance_from_sums(marts.merge_day_zone_sums(sums.where(chosen)), lookup)
    write(performance, lake.gold("dm_performance"), "day")
    written = spark.read.parquet(lake.gold("dm_performance")).where(chosen)
    write(marts.api_export(written), lake.gold("api_exports"), "day")


def write_weather_impact(spark: SparkSession, lake: Lake) -> None:
    """Replace ``dm_weather_impact``, one row per day, from the written daily KPIs and silver weather."""
    by_day = weather.weather_daily(read_silver_weather(spark, lake))
    write_parquet(marts.dm_weather_impact(spark.read.parquet(lake.gold("kpi_daily")), by_day), lake.gold("dm_weather_impact"))


def gold_marts_job(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild silver and the five gold marts; return each mart's written row count."""
    lake = lake_for(spark, lake_root, "gold")
    src = Inputs(spark, folder)
    run_silver_trips(src.trips(), lake)
    run_silver_weather(src.weather_docs(), lake)
    return run_gold(spark, lake, src.zone_lookup(), src.date_from, src.date_to)


# ---------------------------------------------------------------- star

def star_tables(spark: SparkSession, lake: Lake) -> list[tuple[str, DataFrame]]:
    """The six warehouse tables, derived from the gold marts."""
    daily = spark.read.parquet(lake.gold("kpi_daily"))
    zone_kpis = spark.read.parquet(lake.gold("kpi_zone"))
    impact = spark.read.parquet(lake.gold("dm_weather_impact"))
    performance = spark.read.parquet(lake.gold("dm_performance"))
    return [
        ("dim_date", star.dim_date(daily)),
        ("dim_zone", star.dim_zone(zone_kpis)),
        ("dim_weather", star.dim_weather(impact)),
        ("fact_trips", star.fact_trips(daily)),
        ("dm_performance", star.star_performance(performance)),
        ("dm_weather_impact", star.star_weather_impact(impact)),
    ]


def run_star(spark: SparkSession, lake: Lake, warehouse: Warehouse | None = None) -> DataFrame:
    """Overwrite the six warehouse tables in turn, read each back and compare counts.

    Returns ``table_name, row_count`` of the tables as read back; a count that differs from
    its source raises ``RuntimeError``.
    """
    target = warehouse or Warehouse.folder(lake.warehouse)
    rows = []
    for name, df in star_tables(spark, lake):
        expected = df.count()
        target.write(df, name)
        stored = target.read(spark, name).count()
        if stored != expected:
            raise RuntimeError(f"warehouse table {name}: wrote {expected} rows, read back {stored}")
        rows.append((name, stored))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def star_load_job(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild silver and gold, then load the star schema; return the warehouse row counts."""
    lake = lake_for(spark, lake_root, "star")
    src = Inputs(spark, folder)
    run_silver_trips(src.trips(), lake)
    run_silver_weather(src.weather_docs(), lake)
    run_gold(spark, lake, src.zone_lookup(), src.date_from, src.date_to)
    return run_star(spark, lake)


# ---------------------------------------------------------------- quarantine

def run_trip_quarantine(raw_trips: DataFrame, lake: Lake) -> DataFrame:
    """Write rejected trips to the quarantine table and return the count per reason."""
    path = lake.quarantine("trip_rejects")
    write_partitioned(trips.trip_rejects(raw_trips), path, "reason")
    return write_reject_counts(raw_trips.sparkSession.read.schema("reason string").parquet(path), lake)


def write_reject_counts(rejects: DataFrame, lake: Lake) -> DataFrame:
    """Replace the report ``trip_rejects``, the number of rejected trips per reason, and return it."""
    write_parquet(rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")), lake.report("trip_rejects"))
    return rejects.sparkSession.read.schema("reason string, rows bigint").parquet(lake.report("trip_rejects"))


def trip_quarantine_job(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Quarantine the raw trips that cleaning drops; return the count per reason."""
    return run_trip_quarantine(Inputs(spark, folder).trips(), lake_for(spark, lake_root, "quarantine"))


# ---------------------------------------------------------------- release

def trip_release_job(spark: SparkSession, folder: str, lake_root: str | None = None, k: int = disclosure.LEAST_GROUP) -> DataFrame:
    """Publish trip counts and fares in groups of at least ``k`` trips; return the release as written.

    The release is the lake's table ``trip_release``; ``trip_release_counts`` beside it reports how many clean trips are published
    and how many are withheld. Groups that are withheld stay in ``quarantine``, from which the others were taken.
    """
    lake = lake_for(spark, lake_root, "release")
    groups = lake.quarantine("trip_release_groups")
    write_parquet(disclosure.release_groups(Inputs(spark, folder).clean_trips(), k), groups)
    stored, published = spark.read.parquet(groups), F.col("level") > 0
    write_parquet(stored.where(published).drop("level"), lake.gold("trip_release"))
    total = lambda of: F.coalesce(F.sum(F.when(of, F.col("trips"))), F.lit(0))
    write_parquet(stored.agg(total(published).alias("published"), total(~published).alias("withheld")), lake.gold("trip_release_counts"))
    return spark.read.parquet(lake.gold("trip_release"))


# ---------------------------------------------------------------- audit

def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every silver, gold and warehouse table the batch writes (``api_exports`` aside).

    Counted from the query definitions in one plan; the shared cleaning of trips is one
    subtree that the planner reuses across the counts.
    """
    src = Inputs(spark, folder)
    mart_trips = src.mart_trips()
    lookup = src.zones()
    daily = marts.kpi_daily(mart_trips, ordered=False)
    impact = marts.dm_weather_impact(daily, src.weather_by_day())
    performance = marts.dm_performance(mart_trips, lookup)
    zone_kpis = marts.kpi_zone(mart_trips, lookup, ordered=False)
    return counts_frame(
        spark,
        [
            ("taxi_clean", src.clean_trips()),
            ("weather_clean", src.hours()),
            ("kpi_daily", daily),
            ("kpi_zone", zone_kpis),
            ("dm_performance", performance),
            ("dm_weather_impact", impact),
            ("dim_date", star.dim_date(daily)),
            ("dim_zone", star.dim_zone(zone_kpis)),
            ("dim_weather", star.dim_weather(impact)),
            ("fact_trips", star.fact_trips(daily)),
            ("star_performance", star.star_performance(performance)),
            ("star_weather_impact", star.star_weather_impact(impact)),
        ],
    )


# ---------------------------------------------------------------- landing

def select_new_months(
    spark: SparkSession, folder: str, months: Sequence[str] | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Status of each requested month (as_of minus two months by default)."""
    src = Inputs(spark, folder)
    return landing.select_new_months(src.trips(), src.landing_log(), months, as_of)


def land_trips(
    spark: SparkSession, folder: str, months: Sequence[str] | None = None, lake_root: str | None = None
) -> DataFrame:
    """Land staged trips by source month into the bronze store; rows stored per month."""
    lake = lake_for(spark, lake_root, "landing")
    return landing.land_trips(Inputs(spark, folder).trips(), lake.bronze_trips, months)


def land_weather(
    spark: SparkSession, folder: str, months: Sequence[str] | None = None, lake_root: str | None = None
) -> DataFrame:
    """Land weather documents by requested month into the bronze store; documents and hours per month."""
    lake = lake_for(spark, lake_root, "landing")
    return landing.land_weather(Inputs(spark, folder).weather_docs(), lake.bronze_weather, months)


def _read_log(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.schema(LANDING_LOG_SCHEMA).parquet(lake.landing_log)


def _log_exists(spark: SparkSession, lake: Lake) -> bool:
    try:
        _read_log(spark, lake).limit(1).collect()
        return True
    except AnalysisException:
        return False


def bootstrap_lake(spark: SparkSession, src: Inputs, lake: Lake) -> None:
    """Give a new lake the months its source landing log lists as landed.

    Every month the log lists is landed into the bronze stores from the staged tables. The log is
    copied last, so a run that fails before leaves no log and the next run lands the months again.
    """
    if _log_exists(spark, lake):
        return
    log = src.landing_log()
    taxi = [r["month"] for r in log.filter(F.col("dataset") == "taxi").select("month").distinct().collect()]
    wx = [r["month"] for r in log.filter(F.col("dataset") == "weather").select("month").distinct().collect()]
    if taxi:
        landing.land_trips(src.trips(), lake.bronze_trips, taxi).collect()
    if wx:
        landing.land_weather(src.weather_docs(), lake.bronze_weather, wx).collect()
    write_parquet(log.select(*LANDING_LOG_SCHEMA.names), lake.landing_log)


REFRESH_SCHEMA = "month string, status string, trips_landed bigint, refreshed boolean"


def monthly_refresh_job(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    month: str | None = None,
    as_of: dt.date | None = None,
    date_from: dt.date = MART_DATE_FROM,
    date_to: dt.date = MART_DATE_TO,
    zones_csv: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Monthly entry point: pick the target month, land it if new and published, rebuild the layers.

    The target is ``month`` or ``as_of`` (today) minus two months. A month not yet published
    ends the run cleanly before any later stage. Otherwise silver, gold and the star schema
    are brought up to date in that order from the bronze store: rebuilt in a new lake or for a month landed
    before, else only where the new month changes them. A failing stage stops the run and
    leaves earlier layers written. Landed months are recorded in the lake's landing log, so
    a second run for the same month reports ``already_exists``. The marts cover the pickup days
    from ``date_from`` to ``date_to``. ``zones_csv`` names a zone lookup as a CSV file with header, to use in place of the
    table; ``warehouse`` a database to load the star schema into.
    """
    lake = lake_for(spark, lake_root, "refresh")
    src = Inputs(spark, folder)
    log = _read_log(spark, lake) if _log_exists(spark, lake) else src.landing_log()
    target = [month] if month else None
    decision = landing.select_new_months(src.trips(), log, target, as_of).first()
    status, name = decision["status"], decision["month"]
    if status == landing.NOT_AVAILABLE:
        return spark.createDataFrame([(name, status, None, False)], REFRESH_SCHEMA)
    bootstrap_lake(spark, src, lake)
    landed = None
    if status == landing.INGESTED:
        per_month = landing.land_trips(src.trips(), lake.bronze_trips, [name]).collect()
        landed = sum(r["rows"] for r in per_month)
        docs = landing.land_weather(src.weather_docs(), lake.bronze_weather, [name]).collect()
        entries = landing.landing_entries(spark, "taxi", [name], lake.bronze_trips)
        if docs:
            entries = entries.unionByName(landing.landing_entries(spark, "weather", [name], lake.bronze_weather))
        entries.select(*LANDING_LOG_SCHEMA.names).write.mode("append").parquet(lake.landing_log)
    lookup = src.zone_lookup() if zones_csv is None else read_zones_csv(spark, zones_csv)
    held = applied_months(spark, lake, date_from, date_to)
    if status == landing.INGESTED and held is not None:
        bring_up_to_date(spark, lake, lookup, held, date_from, date_to, warehouse)
    else:
        rebuild(spark, lake, lookup, date_from, date_to, warehouse)
    return spark.createDataFrame([(name, status, landed, True)], REFRESH_SCHEMA)


def outstanding_months(staged: DataFrame, log: DataFrame, dataset: str, month: str) -> list[str]:
    """Months that ``staged`` has in column ``month`` and the log does not list as landed for ``dataset``."""
    landed = log.where(F.col("dataset") == dataset).select(F.col("month").alias(month)).distinct()
    return sorted(r[0] for r in staged.select(month).distinct().join(landed, month, "left_anti").collect())


def land_outstanding(spark: SparkSession, src: Inputs, lake: Lake) -> DataFrame:
    """Land the trips and weather of every staged month that the lake's log does not list.

    A dataset's months are logged after their landing has succeeded, so months whose landing fails are landed by the
    next run. Returns ``month`` and ``rows`` of the trips landed now.
    """
    bootstrap_lake(spark, src, lake)
    log, landed = _read_log(spark, lake), None
    staged, docs = src.trips(), src.weather_docs()
    stores = (("taxi", staged, "source_month", landing.land_trips, lake.bronze_trips), ("weather", docs, "month", landing.land_weather, lake.bronze_weather))
    counts = []
    for dataset, table, month, land, path in stores:
        months = outstanding_months(table, log, dataset, month)
        if months:
            counts += [(r["month"], r["rows"]) for r in land(table, path, months).collect() if dataset == "taxi"]
            entries = landing.landing_entries(spark, dataset, months, path)
            entries.select(*LANDING_LOG_SCHEMA.names).write.mode("append").parquet(lake.landing_log)
            landed = [*(landed or []), *months] if dataset == "taxi" else landed
    counts += [(m, 0) for m in landed or [] if m not in dict(counts)]
    return spark.createDataFrame(counts, "month string, rows bigint")


def catch_up_job(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    date_from: dt.date = MART_DATE_FROM,
    date_to: dt.date = dt.date(2025, 4, 30),
    zones_csv: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Land every staged month not yet landed, then rebuild silver, gold and the star schema over a date window.

    Returns each staged month with its ``status``, the rows landed now and its trips in the marts. ``zones_csv`` names a
    zone lookup as a CSV file with header, to use in place of the table; ``warehouse`` a database to load the star schema into.
    """
    lake, src = lake_for(spark, lake_root, "catch_up"), Inputs(spark, folder)
    landed = land_outstanding(spark, src, lake)
    rebuild(spark, lake, src.zone_lookup() if zones_csv is None else read_zones_csv(spark, zones_csv), date_from, date_to, warehouse)
    window = trips.filter_date_range(read_silver_trips(spark, lake), "pickup_date", date_from, date_to)
    in_marts = window.groupBy(F.col("source_month").alias("month")).agg(F.count(F.lit(1)).alias("mart_trips"))
    months = src.trips().select(F.col("source_month").alias("month")).distinct()
    status = F.when(F.col("rows").isNull(), landing.ALREADY_EXISTS).otherwise(landing.INGESTED)
    joined = months.join(landed, "month", "left").join(in_marts, "month", "left")
    return joined.select("month", status.alias("status"), F.col("rows").alias("rows_landed"), F.coalesce("mart_trips", F.lit(0)).alias("mart_trips"))


def rebuild(spark: SparkSession, lake: Lake, zone_lookup: DataFrame, date_from: dt.date, date_to: dt.date, warehouse: Warehouse | None = None) -> None:
    """Rebuild silver, gold and the star schema from the landed months."""
    months = logged_months(spark, lake)
    run_silver_trips(read_stored(spark, lake.bronze_trips, TRIP_SCHEMA), lake)
    run_silver_weather(spark.read.schema(WEATHER_DOC_SCHEMA).json(lake.bronze_weather), lake)
    run_gold(spark, lake, zone_lookup, date_from, date_to)
    run_star(spark, lake, warehouse)
    record_applied(spark, lake, months, date_from, date_to)


# ---------------------------------------------------------------- incremental refresh

def logged_months(spark: SparkSession, lake: Lake) -> set[tuple[str, str]]:
    """Dataset and month of every landing in the lake's log."""
    return {(r.dataset, r.month) for r in _read_log(spark, lake).select("dataset", "month").distinct().collect()}


def record_applied(spark: SparkSession, lake: Lake, months: set[tuple[str, str]], date_from: dt.date, date_to: dt.date) -> None:
    """Note the landed months that all layers hold and the pickup days that the marts cover."""
    rows = [(*m, date_from, date_to) for m in sorted(months)]
    write_parquet(spark.createDataFrame(rows, "dataset string, month string, date_from date, date_to date"), lake.applied_months)


def applied_months(spark: SparkSession, lake: Lake, date_from: dt.date, date_to: dt.date) -> set[tuple[str, str]] | None:
    """Landed months that all layers hold, or None where the layers are not built or their marts cover other days."""
    try:
        rows = spark.read.parquet(lake.applied_months).collect()
    except AnalysisException:
        return None
    covered = {(r.date_from, r.date_to) for r in rows}
    return {(r.dataset, r.month) for r in rows} if covered == {(date_from, date_to)} else None


CHANGED_DAYS_SCHEMA = "day date, trips_before bigint, trips_after bigint, total_revenue_usd double"


def apply_trip_months(spark: SparkSession, lake: Lake, zone_lookup: DataFrame, months: Sequence[str], date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Add landed months to silver and bring the marts up to date; return the days that changed.

    Only the months' own parts of silver and of the stored sums are written, and only the changed days of the marts partitioned by
    day. Rows equal in every column share their month, so no other month needs to be read to remove repeats. Doing it again gives
    the same tables, so a run that fails half-way is repeated as it was.
    """
    added = F.col("source_month").isin(list(months))
    raw = read_stored(spark, lake.bronze_trips, TRIP_SCHEMA).where(added)
    write_partitions(trips.clean_trips(raw), lake.silver_trips, SILVER_TRIP_PARTITIONS)
    silver = trips.filter_date_range(read_silver_trips(spark, lake).where(added), "pickup_date", date_from, date_to)
    write_partitions(marts.day_zone_sums(silver, "source_month"), lake.gold("_day_zone_sums"), "source_month")
    before = F.sum(F.when(added, 0).otherwise(F.col("nb_trips"))).alias("trips_before")
    revenue = F.expr("CAST(round(sum(fare_sum), 2) AS DOUBLE)").alias("total_revenue_usd")
    by_day = read_day_zone_sums(spark, lake).groupBy("day").agg(before, F.sum("nb_trips").alias("trips_after"), revenue)
    changed = by_day.where("trips_after > trips_before").collect()  # at most one row per day of the marts
    write_marts(spark, lake, zone_lookup, [r.day for r in changed])
    return spark.createDataFrame(changed, CHANGED_DAYS_SCHEMA)


def bring_up_to_date(
    spark: SparkSession, lake: Lake, zone_lookup: DataFrame, held: set[tuple[str, str]], date_from: dt.date, date_to: dt.date, warehouse: Warehouse | None = None
) -> DataFrame:
    """Bring landed months that are not among ``held`` into every layer; return the days whose trips changed."""
    landed = logged_months(spark, lake)
    changed = spark.createDataFrame([], CHANGED_DAYS_SCHEMA)
    if landed == held:
        return changed
    new_trips = sorted(month for dataset, month in landed - held if dataset == "taxi")
    if any(dataset == "weather" for dataset, _ in landed - held):
        run_silver_weather(spark.read.schema(WEATHER_DOC_SCHEMA).json(lake.bronze_weather), lake)
    if new_trips:
        changed = apply_trip_months(spark, lake, zone_lookup, new_trips, date_from, date_to)
    else:
        write_weather_impact(spark, lake)
    run_star(spark, lake, warehouse)
    record_applied(spark, lake, landed, date_from, date_to)
    return changed


def incremental_refresh_job(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    date_from: dt.date = MART_DATE_FROM,
    date_to: dt.date = MART_DATE_TO,
    zones_csv: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Land every staged month not yet landed and rewrite only the days it changes; return these days.

    A lake whose layers were never built, or whose marts cover other days, is first built from the months already landed. Months that
    an earlier run landed but did not bring into every layer are made up for. With nothing new, no table is written. Marts of one row
    per day or zone and the star schema are small and replaced whole. Names of a changed zone lookup reach only the changed days;
    :func:`catch_up_job` rebuilds all. ``zones_csv`` and ``warehouse`` are as for :func:`monthly_refresh_job`.
    """
    lake, src = lake_for(spark, lake_root, "incremental"), Inputs(spark, folder)
    lookup = src.zone_lookup() if zones_csv is None else read_zones_csv(spark, zones_csv)
    bootstrap_lake(spark, src, lake)
    held = applied_months(spark, lake, date_from, date_to)
    if held is None:
        held = logged_months(spark, lake)
        rebuild(spark, lake, lookup, date_from, date_to, warehouse)
    land_outstanding(spark, src, lake)
    return bring_up_to_date(spark, lake, lookup, held, date_from, date_to, warehouse)


# ---------------------------------------------------------------- ride-event topic

def stream_reconciliation_job(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Balance the messages of the topic with what the consumer runs received; write the lost ones for replay.

    Lost messages are stored as they were sent, by arrival date, in the lake's ``replay`` stream table.
    """
    lake, src = lake_for(spark, lake_root, "reconciliation"), Inputs(spark, folder)
    outcomes = message_outcomes(src.messages(), src.deliveries())
    lost = outcomes.where(F.col("outcome") == "lost").select(*MESSAGE_SCHEMA.names, "arrival_date")
    write_partitioned(lost, lake.stream("replay"), "arrival_date")
    return reconcile(outcomes)


# DuckDB SQL stating what the audit and month selection return, over the source tables as views.
_P = sqlparts
_AUDIT_CTES = (_P.CLEAN_TRIPS, _P.ZONES, _P.KPI_DAILY, _P.ZONE_KPIS, _P.PERFORMANCE, _P.WEATHER_HOURS, _P.WEATHER_DAILY, _P.IMPACT)
ROW_COUNT_AUDIT_SQL = _P.with_ctes(*_AUDIT_CTES) + """
SELECT 'taxi_clean' AS table_name, count(*) AS row_count FROM clean
UNION ALL SELECT 'weather_clean', count(*) FROM hours
UNION ALL SELECT 'kpi_daily', count(*) FROM daily
UNION ALL SELECT 'kpi_zone', count(*) FROM zone_kpis
UNION ALL SELECT 'dm_performance', count(*) FROM performance
UNION ALL SELECT 'dm_weather_impact', count(*) FROM impact
UNION ALL SELECT 'dim_date', count(*) FROM daily
UNION ALL SELECT 'dim_zone', count(*) FROM zone_kpis
UNION ALL SELECT 'dim_weather', count(*) FROM impact
UNION ALL SELECT 'fact_trips', count(*) FROM daily
UNION ALL SELECT 'star_performance', count(*) FROM performance
UNION ALL SELECT 'star_weather_impact', count(*) FROM impact"""
SELECT_NEW_MONTHS_SQL = """
WITH wanted AS (SELECT strftime(current_date - INTERVAL 2 MONTH, '%Y-%m') AS month)
SELECT w.month,
       CASE WHEN EXISTS (SELECT 1 FROM landing_log l WHERE l.dataset = 'taxi' AND l.month = w.month) THEN 'already_exists'
            WHEN NOT EXISTS (SELECT 1 FROM trip_records t WHERE t.source_month = w.month) THEN 'not_available'
            ELSE 'ingested' END AS status,
       (SELECT count(*) FROM trip_records t WHERE t.source_month = w.month) AS staged_rows
FROM wanted w"""
LAND_TRIPS_SQL = """
SELECT source_month AS month, count(*) AS rows FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL GROUP BY source_month"""
LAND_WEATHER_SQL = """
SELECT month, count(*) AS documents, CAST(sum(COALESCE(len(hourly.time), 0)) AS BIGINT) AS hours
FROM weather_docs GROUP BY month"""
SILVER_TRIPS_JOB_SQL = _P.with_ctes(_P.CLEAN_TRIPS) + """
SELECT * EXCLUDE (VendorID), CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       sha256(CAST(VendorID AS VARCHAR)) AS vendor_pseudo
FROM clean"""
SILVER_WEATHER_JOB_SQL = _P.with_ctes(_P.WEATHER_HOURS) + "\nSELECT * FROM hours"
GOLD_MARTS_JOB_SQL = _P.with_ctes(*_AUDIT_CTES) + """
SELECT 'kpi_daily' AS table_name, count(*) AS row_count FROM daily
UNION ALL SELECT 'kpi_zone', count(*) FROM zone_kpis
UNION ALL SELECT 'dm_performance', count(*) FROM performance
UNION ALL SELECT 'dm_weather_impact', count(*) FROM impact
UNION ALL SELECT 'api_exports', count(*) FROM performance"""
STAR_LOAD_JOB_SQL = _P.with_ctes(*_AUDIT_CTES) + """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM daily
UNION ALL SELECT 'dim_zone', count(*) FROM zone_kpis
UNION ALL SELECT 'dim_weather', count(*) FROM impact
UNION ALL SELECT 'fact_trips', count(*) FROM daily
UNION ALL SELECT 'dm_performance', count(*) FROM performance
UNION ALL SELECT 'dm_weather_impact', count(*) FROM impact"""

CATCH_UP_SQL = _P.with_ctes(_P.CLEAN_TRIPS) + """,
landed AS (SELECT DISTINCT month FROM landing_log WHERE dataset = 'taxi')
SELECT t.source_month AS month, CASE WHEN l.month IS NULL THEN 'ingested' ELSE 'already_exists' END AS status,
       CASE WHEN l.month IS NULL THEN count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL) END AS rows_landed,
       (SELECT count(*) FROM clean c WHERE c.source_month = t.source_month
        AND CAST(c.tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-04-30') AS mart_trips
FROM trip_records t LEFT JOIN landed l ON l.month = t.source_month GROUP BY t.source_month, l.month"""

INCREMENTAL_REFRESH_SQL = _P.with_ctes(_P.CLEAN_TRIPS) + f""",
marked AS (
  SELECT *, source_month IN (SELECT month FROM landing_log WHERE dataset = 'taxi') AS old FROM mart
)
SELECT day, count(*) FILTER (WHERE old) AS trips_before, count(*) AS trips_after, {_P.hu_sum('fare_amount')} AS total_revenue_usd
FROM marked GROUP BY day HAVING count(*) FILTER (WHERE NOT old) > 0"""
_LEVELS = (("%Y-%m-%d %H", "CAST(DOLocationID AS VARCHAR)"), ("%Y-%m-%d", "CAST(DOLocationID AS VARCHAR)"), ("%Y-%m-%d", "'*'"), ("%Y-%m", "'*'"))
TRIP_RELEASE_SQL = _P.with_ctes(
    _P.CLEAN_TRIPS,
    "left0 AS (SELECT *, 0 AS n FROM clean)",
    *[
        f"""
left{i} AS (
  SELECT * REPLACE (count(*) OVER (PARTITION BY strftime(tpep_pickup_datetime, '{period}'), PULocationID, {dropoff}) AS n)
  FROM left{i - 1} WHERE n < 5
)"""
        for i, (period, dropoff) in enumerate(_LEVELS, 1)
    ],
) + " UNION ALL ".join(
    f"""
SELECT strftime(tpep_pickup_datetime, '{period}') AS pickup_period, PULocationID AS pickup_zone_id, {dropoff} AS dropoff_zone,
       count(*) AS trips, {_P.hu_mean('fare_amount')} AS avg_fare_usd
FROM left{i} WHERE n >= 5 GROUP BY 1, 2, 3"""
    for i, (period, dropoff) in enumerate(_LEVELS, 1)
)
