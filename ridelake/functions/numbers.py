"""Reading numbers that devices send as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent. Text such as
# "n/a", "NaN", "inf", hex or suffixed literals is not a number here.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(text: Column) -> Column:
    """Trim leading and trailing whitespace of any kind (tabs, newlines, spaces)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def read_decimal(text: Column) -> Column:
    """Double from a JSON number's text or a numeric string; null when unreadable or not finite."""
    trimmed = strip_space(text)
    value = F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
    return F.when(finite(value), value)


def finite(value: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return (
        value.isNotNull()
        & ~F.isnan(value)
        & (value != F.lit(float("inf")))
        & (value != F.lit(float("-inf")))
    )
