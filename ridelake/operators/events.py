"""Ride events: decoding topic messages, serving, rejects, archive rows and the real-time analytics.

A message's ``value`` is a UTF-8 JSON payload. It is parsed twice with declared schemas:
once with every field as text, which never fails on a JSON object and therefore tells a
malformed message (not a JSON object) from a well-formed one, and once with the typed
fields, where a quoted number or a value of the wrong kind becomes null. A *served* event
is a well-formed message whose eight required fields are JSON numbers; redelivered copies
of a message (same topic, partition and offset) count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.ids import message_id
from ridelake.functions.numbers import finite, read_decimal
from ridelake.functions.time import epoch_to_utc_date, utc_date
from ridelake.operators.ranking import rank_rows
from ridelake.sources.schemas import (
    COORDINATE_FIELDS,
    EVENT_FIELDS,
    MESSAGE_KEY,
    OPTIONAL_EVENT_FIELDS,
    REQUIRED_EVENT_FIELDS,
)

_CORRUPT = "_corrupt_record"
#: The optional fields as text, plus the parser's record of text that is not a JSON object.
PAYLOAD_AS_TEXT = T.StructType(
    [T.StructField(f, T.StringType()) for f in ("taxi_id", *OPTIONAL_EVENT_FIELDS)] + [T.StructField(_CORRUPT, T.StringType())]
)
#: Every required field as a number; whole ones such as ``42.0`` may be written with a fraction.
PAYLOAD_TYPED = T.StructType([T.StructField(f.name, T.DoubleType()) for f in EVENT_FIELDS.fields])
#: Parse by the JSON standard, which has no single quotes and no NaN.
STRICT = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: Messages arriving this long after their event time are late.
LATE_AFTER_MINUTES = 10
#: Amount above which an event is an anomaly.
ANOMALY_THRESHOLD = 55.0


def _typed_value(name: str, dtype: T.DataType) -> Column:
    c = F.col(f"_typed.{name}")
    # A quoted "NaN" or "Infinity" is read as a float by the parser; it is not a number here.
    number = F.when(finite(c), c)
    if isinstance(dtype, T.DoubleType):
        return number
    if isinstance(dtype, T.LongType):  # a double does not hold every long; the text does
        number = F.when(number.isNotNull(), F.col(f"_text.{name}").try_cast("decimal(38,6)"))
    return F.when(number == F.floor(number), number.try_cast(dtype))


def is_json_object(text: Column) -> Column:
    """Whether a text holds one JSON object and nothing but white space around it."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(alone & text.rlike(r"\A\s*\{"), F.lit(False))


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
#: Objects and arrays inside a payload are skipped down to this depth; below it, a number has the characters the parser gives it.
_DEPTH = 8


def _member(name: str) -> str:
    """Pattern of the text or number of a payload's own last member of this name, not of one inside a nested value."""
    nested = r'[{\[](?:[^"{}\[\]]++|' + _STRING + r')*+[}\]]'
    for _ in range(_DEPTH - 1):
        nested = r'[{\[](?:[^"{}\[\]]++|' + _STRING + "|" + nested + r')*+[}\]]'
    before = rf'(?:\s*+{_STRING}\s*+:\s*+(?:{_STRING}|{nested}|[^\s,"{{}}\[\]]++)\s*+,){{0,500}}'
    return rf'(?s)\A\s*+\{{{before}\s*+"{name}"\s*+:\s*+("|-?[0-9][0-9.eE+-]*+)'


def _as_sent(field: str) -> Column:
    """The text of a field; a number keeps the characters it has in the message, such as ``1.50`` or ``1e2``."""
    text = F.col(f"_text.{field}")
    digits = F.regexp_extract("value", _member(field), 1)
    # The parser changes only the characters of fractions, exponents and -0.
    changed = (text.rlike("[.eE]") | (text == "0")) & text.try_cast("double").isNotNull()
    return F.when(~changed | digits.isin("", '"'), text).otherwise(digits)


def optional_fields_as_sent(messages: DataFrame) -> DataFrame:
    """The optional fields of each distinct message as text, with ``malformed`` for values that are not one JSON object.

    A string gives its characters, a number the characters it has in the message, and anything else null. Of members with
    the same name the last counts; members of nested objects don't.
    """
    parsed = messages.select(*MESSAGE_KEY, "value", F.inline(F.array(F.struct(F.from_json("value", PAYLOAD_AS_TEXT, STRICT).alias("_text")))))
    ok = is_json_object(F.col("value")) & F.col("_text").isNotNull() & F.col(f"_text.{_CORRUPT}").isNull()
    sent = {f: F.regexp_extract("value", _member(f), 1) for f in OPTIONAL_EVENT_FIELDS}
    fields = [F.when(ok & (sent[f] == '"'), F.col(f"_text.{f}")).when(ok & (sent[f] != ""), sent[f]).alias(f) for f in OPTIONAL_EVENT_FIELDS]
    return one_per_message(parsed.select(*MESSAGE_KEY, (~ok).alias("malformed"), *fields))


def decode_events(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Typed event rows from raw messages, one per message row (copies not removed).

    Adds the required fields in their types (null when absent, null, quoted or of another
    kind; a whole number may have a fraction of 0), ``event_time`` (the instant of ``timestamp``), the optional fields as text (a
    string as is, a number as its JSON text), ``malformed`` (the value is not a JSON
    object) and ``servable`` (well formed with every required field present). Unknown
    fields are ignored.

    Both parses are produced by one generator row (``inline`` of a one-element array), so
    each payload is parsed exactly once per schema however many fields are read later;
    without it the optimizer would inline the parser into every field access.
    """
    parses = F.struct(
        F.from_json("value", PAYLOAD_AS_TEXT, STRICT).alias("_text"),
        F.from_json("value", PAYLOAD_TYPED).alias("_typed"),
    )
    parsed = messages.select(*MESSAGE_KEY, "broker_ts", "value", F.inline(F.array(parses)))
    malformed = ~is_json_object(F.col("value")) | F.col("_text").isNull() | F.col(f"_text.{_CORRUPT}").isNotNull()
    flagged = parsed.withColumn("malformed", malformed)
    ok = ~F.col("malformed")
    typed = [F.when(ok, _typed_value(f.name, f.dataType)).alias(f.name) for f in EVENT_FIELDS.fields]
    optional = [F.when(ok, _as_sent(f)).alias(f) for f in OPTIONAL_EVENT_FIELDS]
    decoded = flagged.select(
        *MESSAGE_KEY,
        "broker_ts",
        *(["value"] if keep_value else []),
        *typed,
        *optional,
        "malformed",
    )
    servable = ok
    for f in REQUIRED_EVENT_FIELDS:
        servable = servable & F.col(f).isNotNull()
    return decoded.withColumns(
        {"event_time": F.timestamp_seconds(F.col("timestamp")), "servable": servable}
    )


def one_per_message(df: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset).

    Redelivered copies of a message are equal in every column, so removing rows equal in
    all (projected) columns keeps exactly one row per message. Grouping on the values
    themselves plans a hash aggregate with a map-side partial step, and only the columns
    projected before this call travel through the shuffle.
    """
    return df.dropDuplicates()


DECODED_COLUMNS = (
    "msg_partition",
    "msg_offset",
    "broker_ts",
    *REQUIRED_EVENT_FIELDS,
    "event_time",
    *OPTIONAL_EVENT_FIELDS,
    "malformed",
)


def decode_ride_events(messages: DataFrame) -> DataFrame:
    """One decoded row per distinct message, with ``malformed`` marking non-objects."""
    return one_per_message(decode_events(messages).select("topic", *DECODED_COLUMNS)).select(*DECODED_COLUMNS)


SERVED_COLUMNS = ("broker_ts", *REQUIRED_EVENT_FIELDS, "event_time", *OPTIONAL_EVENT_FIELDS)


def served_events(messages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Decoded events that can be served, one per distinct message.

    ``columns`` names the event columns the caller reads (all by default); the message key
    is always kept. Rows are filtered and projected before copies are removed, so the
    shuffle carries only those columns.
    """
    wanted = [c for c in (SERVED_COLUMNS if columns is None else columns) if c not in MESSAGE_KEY]
    return one_per_message(decode_events(messages).filter(F.col("servable")).select(*MESSAGE_KEY, *wanted))


def ride_event_rejects(messages: DataFrame) -> DataFrame:
    """Distinct messages that cannot be served, with the raw value and the reason."""
    rejected = decode_events(messages, keep_value=True).filter(~F.col("servable"))
    return one_per_message(
        rejected.select(
            *MESSAGE_KEY,
            "value",
            F.when(F.col("malformed"), F.lit("malformed")).otherwise(F.lit("missing_field")).alias("reason"),
        )
    ).select("msg_partition", "msg_offset", "value", "reason")


def archive_rows(messages: DataFrame) -> DataFrame:
    """Every well-formed message with its payload under the UTC date it arrived.

    Events that serving rejects for a missing field are archived too; the event time
    does not decide the date, so late events sit under their arrival day.
    """
    parsed = decode_events(messages, keep_value=True).filter(~F.col("malformed"))
    day = utc_date(F.col("broker_ts"))
    rows = parsed.select(
        *MESSAGE_KEY,
        F.col("value").alias("payload"),
        F.date_format(day, "yyyy").alias("year"),
        F.date_format(day, "MM").alias("month"),
        F.date_format(day, "dd").alias("day"),
    )
    return one_per_message(rows).drop("topic")


SERVING_COLUMNS = (
    "source_partition",
    "source_offset",
    "event_id",
    "taxi_id",
    "timestamp",
    *COORDINATE_FIELDS,
    "speed",
    "fare",
    *OPTIONAL_EVENT_FIELDS,
    "ingested_at",
)


def generalize_coordinates(events: DataFrame, digits: int = 2) -> DataFrame:
    """Round the four coordinates to ``digits`` decimals, half to even."""
    return events.withColumns({c: F.bround(c, digits) for c in COORDINATE_FIELDS})


def serving_rows(events: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Served form of decoded events: stable id, generalised coordinates, optional fields.

    ``event_id`` hashes topic, partition and offset, so it is the same on every rerun.
    ``ingested_at`` is the processing clock unless a column is given.
    """
    clock = ingested_at if ingested_at is not None else F.current_timestamp()
    return generalize_coordinates(events).select(
        F.col("msg_partition").alias("source_partition"),
        F.col("msg_offset").alias("source_offset"),
        message_id(F.col("topic"), F.col("msg_partition"), F.col("msg_offset")).alias("event_id"),
        "taxi_id",
        "timestamp",
        *COORDINATE_FIELDS,
        "speed",
        "fare",
        *OPTIONAL_EVENT_FIELDS,
        clock.alias("ingested_at"),
    )


def serving_events(messages: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """The served events of ``messages`` in their served form."""
    return serving_rows(served_events(messages), ingested_at)


def _amount(column: str = "total_amount") -> Column:
    """The amount read from ``column``: device text or a number, unreadable values null."""
    return read_decimal(F.col(column))


def coerce_event_numbers(events: DataFrame) -> DataFrame:
    """Amount, distance and passenger count of each served event as doubles (unreadable = null)."""
    return events.select(
        F.col("msg_partition").alias("source_partition"),
        F.col("msg_offset").alias("source_offset"),
        *[read_decimal(F.col(c)).alias(c) for c in ("total_amount", "trip_distance", "passenger_count")],
    )


def events_count(events: DataFrame) -> DataFrame:
    """Number of served events."""
    return events.agg(F.count(F.lit(1)).alias("events_count"))


def realtime_kpis(events: DataFrame, amount_col: str = "total_amount") -> DataFrame:
    """Mean and total passenger amount and mean distance over served events (unrounded)."""
    amount = _amount(amount_col)
    distance = read_decimal(F.col("trip_distance"))
    return events.agg(
        F.avg(amount).alias("avg_total_amount"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("sum_total_amount"),
        F.avg(distance).alias("avg_trip_distance"),
    )


def flag_anomalies(events: DataFrame, threshold: float = ANOMALY_THRESHOLD, amount_col: str = "total_amount") -> DataFrame:
    """Each served event with its amount and whether it exceeds ``threshold`` (missing is false)."""
    amount = _amount(amount_col)
    return events.select(
        F.col("msg_partition").alias("source_partition"),
        F.col("msg_offset").alias("source_offset"),
        amount.alias("amount"),
        F.coalesce(amount > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )


def amount_histogram(
    events: DataFrame,
    bins: int = 15,
    lo: float | None = None,
    hi: float | None = None,
    amount_col: str = "total_amount",
) -> DataFrame:
    """Counts of present amounts in ``bins`` equal-width bins from ``lo`` to ``hi``.

    ``lo`` and ``hi`` default to the minimum and maximum amount, found by one aggregation
    whose two scalars are read back. Bin ``i`` holds ``[lo + (i-1)w, lo + iw)``; ``hi``
    goes to the last bin and every amount to bin 1 when ``lo == hi``. Only bins with
    amounts get a row; no amount gives no row.
    """
    amounts = events.select(_amount(amount_col).alias("amount")).filter(F.col("amount").isNotNull())
    if lo is None or hi is None:
        stats = amounts.agg(F.min("amount").alias("lo"), F.max("amount").alias("hi")).first()
        if stats is None or stats["lo"] is None:
            return amounts.sparkSession.createDataFrame(
                [], "bin int, bin_lo double, bin_hi double, count bigint"
            )
        lo = stats["lo"] if lo is None else lo
        hi = stats["hi"] if hi is None else hi
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    a = F.col("amount")
    if hi == lo:
        bucket = F.lit(1)
    else:
        near = F.floor((a - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)).cast("int") + 1
        # The division may round across an edge, so the published edges decide.
        below, above = a < F.lit(lo) + (near - 1) * F.lit(width), a >= F.lit(lo) + near * F.lit(width)
        bucket = F.least(F.greatest(near - below.cast("int") + above.cast("int"), F.lit(1)), F.lit(bins))
    in_range = (a >= F.lit(lo)) & (a <= F.lit(hi))
    return (
        amounts.filter(in_range)
        .groupBy(bucket.alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
            "count",
        )
        .orderBy("bin")
    )


def trips_by_borough(events: DataFrame) -> DataFrame:
    """Served events per pickup borough text (exact), largest first; null boroughs left out."""
    return (
        events.filter(F.col("pickup_borough").isNotNull())
        .groupBy(F.col("pickup_borough").alias("borough"))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"))
    )


def payment_counts(events: DataFrame) -> DataFrame:
    """Served events per payment type text, nulls included as their own group."""
    return events.groupBy("payment_type").agg(F.count(F.lit(1)).alias("events"))


def payment_mix(events: DataFrame) -> DataFrame:
    """Count and share per non-null payment type, with the number of all served events.

    Events are first reduced to one row per payment type. The totals are a single row, which every task gets, so the
    payment types, free text from devices, are never gathered in one place.
    """
    counts = payment_counts(events).withColumn("_all", F.lit(1))
    totals = counts.groupBy("_all").agg(
        F.sum("events").alias("all_events"), F.sum(F.when(F.col("payment_type").isNotNull(), F.col("events"))).alias("known_events")
    )
    with_totals = counts.join(F.broadcast(totals), "_all")
    return with_totals.filter(F.col("payment_type").isNotNull()).select(
        "payment_type",
        "events",
        (F.col("events") / F.col("known_events")).alias("share"),
        F.col("all_events").cast("bigint").alias("all_events"),
    )


def revenue_by_borough(events: DataFrame, amount_col: str = "total_amount") -> DataFrame:
    """Mean present amount per pickup borough text, lowest first."""
    return (
        events.filter(F.col("pickup_borough").isNotNull())
        .groupBy(F.col("pickup_borough").alias("borough"))
        .agg(F.avg(_amount(amount_col)).alias("avg_total_amount"))
        .orderBy(F.asc_nulls_last("avg_total_amount"))
    )


def borough_revenue_counts(events: DataFrame, amount_col: str = "total_amount") -> DataFrame:
    """Per pickup borough text: served events and mean present amount."""
    return (
        events.filter(F.col("pickup_borough").isNotNull())
        .groupBy(F.col("pickup_borough").alias("borough"))
        .agg(F.count(F.lit(1)).alias("events"), F.avg(_amount(amount_col)).alias("avg_total_amount"))
    )


QUANTILE_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def amount_quantiles(
    events: DataFrame,
    probabilities: tuple[float, ...] = QUANTILE_PROBABILITIES,
    accuracy: int = 10_000,
    amount_col: str = "total_amount",
) -> DataFrame:
    """Approximate quantiles of present amounts, one row per probability; none if no amount.

    The sketch's rank error is at most ``1 / accuracy`` of the number of amounts.
    """
    q = events.agg(F.percentile_approx(_amount(amount_col), list(probabilities), accuracy).alias("q"))
    return q.select(
        F.posexplode(F.col("q")).alias("i", "amount")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        "amount",
    ).filter(F.col("amount").isNotNull())


def late_arrival_profile(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of arrival: served events and how many seconds broker time runs behind event time.

    The quantiles come from mergeable sketches whose rank error is at most ``1 / accuracy`` of the hour's events, fine enough for the
    99th percentile; count and maximum are exact. A device clock that runs ahead gives a negative delay.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("broker_ts") / 3600) * 3600).alias("arrival_hour")
    delay = F.unix_micros("broker_ts") / 1e6 - F.col("timestamp")
    probabilities = {"delay_p50": 0.5, "delay_p90": 0.9, "delay_p99": 0.99}
    sketch = F.percentile_approx(delay, list(probabilities.values()), accuracy).alias("q")
    by_hour = events.groupBy(hour).agg(F.count(F.lit(1)).alias("events"), sketch, F.max(delay).alias("delay_max"))
    return by_hour.select("arrival_hour", "events", *[F.get("q", F.lit(i)).alias(name) for i, name in enumerate(probabilities)], "delay_max")


def active_taxis_daily(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per UTC event day: exact served events and the approximate number of distinct taxis.

    HyperLogLog++ sketches (relative standard deviation ``rsd``) merge map-side, so one
    taxi sending a large share of the events costs no more than any other.
    """
    return events.groupBy(epoch_to_utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("taxi_id", rsd).alias("taxis"),
    )


def late_flag(minutes: int = LATE_AFTER_MINUTES) -> Column:
    """True when the broker appended the message more than ``minutes`` after the event time."""
    return F.col("broker_ts") > F.col("event_time") + F.expr(f"INTERVAL {int(minutes)} MINUTES")


def events_by_hour(events: DataFrame, late_after_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Per UTC event-time hour: events, fare sum and late events. Late events count in their hour."""
    return (
        events.groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("fare").alias("fare_sum"),
            F.count_if(late_flag(late_after_minutes)).alias("late_events"),
        )
        .select(F.col("w.start").alias("window_start"), "events", "fare_sum", "late_events")
    )


def latest_events(events: DataFrame, n: int | None = 10) -> DataFrame:
    """The ``n`` served events with the largest event time (all events when ``n`` is None).

    Ties are broken by smaller partition, then offset. Coordinates are generalised to two
    decimals, half to even.
    """
    order = [F.desc("timestamp"), F.asc("msg_partition"), F.asc("msg_offset")]
    ranked = rank_rows(events.select("msg_partition", "msg_offset", "taxi_id", "timestamp", *COORDINATE_FIELDS, "speed", "fare"), order, n)
    return generalize_coordinates(ranked).select(
        "rank",
        F.col("msg_partition").alias("source_partition"),
        F.col("msg_offset").alias("source_offset"),
        "taxi_id",
        "timestamp",
        *COORDINATE_FIELDS,
        "speed",
        "fare",
    )


FLEET_STATUS_SCHEMA = (
    "taxi_id bigint, events bigint, last_seen double, topic string, source_partition int, source_offset bigint, "
    "pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double, speed int, fare double"
)
_STATUS = ("topic", "source_partition", "source_offset", *COORDINATE_FIELDS, "speed", "fare")


def fleet_status(events: DataFrame) -> DataFrame:
    """One row for each taxi: its number of served events, and the one with the latest event time.

    Of events at the same time the one with the smallest topic, partition and offset counts.
    """
    rows = generalize_coordinates(events).withColumnsRenamed({"msg_partition": "source_partition", "msg_offset": "source_offset"})
    return merge_fleet_status(rows.select("taxi_id", F.lit(1).cast("long").alias("events"), F.col("timestamp").alias("last_seen"), *_STATUS))


def merge_fleet_status(*tables: DataFrame) -> DataFrame:
    """Status tables of separate events as one. The order of the tables does not matter."""
    rows = reduce(DataFrame.unionByName, tables)
    latest = F.min(F.struct((-F.col("last_seen")).alias("before"), *_STATUS)).alias("latest")
    merged = rows.groupBy("taxi_id").agg(F.sum("events").alias("events"), latest)
    return merged.select("taxi_id", "events", (-F.col("latest.before")).alias("last_seen"), *[f"latest.{c}" for c in _STATUS])
