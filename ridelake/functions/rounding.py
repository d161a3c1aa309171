"""Exact half-up rounding for aggregates.

Marts publish means and sums rounded to two decimals, half away from zero, from the
*exact* value. ``ROUND(AVG(double), 2)`` rounds a floating-point mean, which lands on the
wrong side of a tie whenever the binary mean is a hair below it. Here each input is cast to
a decimal (the cast reads a double through its shortest text form, so ``12.35`` becomes
exactly ``12.35``), summed exactly, and the quotient is rounded with integer division.
Everything stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal places kept when a double input is read as a decimal. Inputs with more
#: places are rounded half up at this scale before aggregation.
INPUT_SCALE = 12


def _decimal_sql(expr: str, scale: int) -> str:
    return f"CAST({expr} AS DECIMAL(38, {scale}))"


def mean_half_up(expr: str, digits: int = 2, scale: int = INPUT_SCALE) -> Column:
    """Aggregate: mean of the non-null values of ``expr`` rounded half up to ``digits``.

    ``expr`` is a SQL expression (usually a column name). Null when no value is present.
    """
    value = _decimal_sql(expr, scale)
    return F.expr(half_up_quotient(f"sum({value})", f"count({value})", digits))


def half_up_quotient(total: str, n: str, digits: int = 2) -> str:
    """SQL for ``total / n`` rounded half up to ``digits``, for an exact decimal ``total``.

    ``total`` and ``n`` are SQL expressions (aggregates or columns). Null when ``n`` is 0.
    """
    unit = 10**digits
    # With fewer digits before the point, Spark keeps all places when it multiplies.
    total = f"CAST({total} AS DECIMAL(30, {INPUT_SCALE}))"
    return (
        f"CASE WHEN {n} > 0 THEN sign({total}) * "
        f"((abs({total}) * {2 * unit} + {n}) div (2 * {n})) / {unit}D END"
    )


def mean_of_sums_half_up(sum_col: str, count_col: str, digits: int = 2) -> Column:
    """Aggregate: mean from pre-aggregated exact sums and counts, rounded half up.

    Re-aggregating ``sum(sum_col) / sum(count_col)`` gives the same exact mean as averaging
    the original rows, so coarser marts can be derived from a finer pre-aggregate.
    """
    return F.expr(half_up_quotient(f"sum({sum_col})", f"sum({count_col})", digits))


def decimal_sum(expr: str, scale: int = INPUT_SCALE) -> Column:
    """Aggregate: exact decimal sum of ``expr`` (for later re-aggregation)."""
    return F.expr(f"sum({_decimal_sql(expr, scale)})")


def round_decimal_half_up(col: str, digits: int = 2) -> Column:
    """Round an exact decimal column half up and return it as double."""
    return F.expr(f"CAST(round({col}, {digits}) AS DOUBLE)")


def sum_half_up(expr: str, digits: int = 2, scale: int = INPUT_SCALE) -> Column:
    """Aggregate: exact sum of ``expr`` rounded half up to ``digits`` (null when no value)."""
    return F.expr(f"CAST(round(sum({_decimal_sql(expr, scale)}), {digits}) AS DOUBLE)")


def min_half_up(expr: str, digits: int = 2, scale: int = INPUT_SCALE) -> Column:
    """Aggregate: minimum of ``expr`` rounded half up to ``digits``."""
    return F.expr(f"CAST(round(min({_decimal_sql(expr, scale)}), {digits}) AS DOUBLE)")


def max_half_up(expr: str, digits: int = 2, scale: int = INPUT_SCALE) -> Column:
    """Aggregate: maximum of ``expr`` rounded half up to ``digits``."""
    return F.expr(f"CAST(round(max({_decimal_sql(expr, scale)}), {digits}) AS DOUBLE)")


def decimal_count(expr: str, scale: int = INPUT_SCALE) -> Column:
    """Aggregate: number of values that :func:`decimal_sum` adds up; NaN and null are none."""
    return F.expr(f"count({_decimal_sql(expr, scale)})")


def round_half_up(col: Column, digits: int = 2, scale: int = INPUT_SCALE) -> Column:
    """Row-level half-up rounding of a double column."""
    return F.round(col.cast(f"decimal(38,{scale})"), digits).cast("double")
