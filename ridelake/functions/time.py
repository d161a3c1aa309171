"""Calendar dates of instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a ``timestamp`` (instant) column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / _MICROS_PER_DAY).cast("int"))


def epoch_to_utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of epoch seconds (with fraction); null when no calendar reaches it."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86_400).try_cast("int"))
