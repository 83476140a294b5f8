"""Numeric helpers for sensor values, which may be null, NaN or infinite when a sensor fails."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(column: Column | str) -> Column:
    """Return whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(column) < math.inf


def all_finite(*columns: str) -> Column:
    """Return whether all the columns are finite; false if any is null."""
    return F.expr(
        "("
        + " AND ".join(f"abs(`{name}`) < double('inf')" for name in columns)
        + ") IS TRUE"
    )


def finite_or_null(column: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates and comparisons skip them."""
    value = as_column(column)
    return F.when(is_finite(value), value)


def finite_columns(*names: str) -> list[Column]:
    """Apply ``finite_or_null`` to each column, preserving its name."""
    return [finite_or_null(name).alias(name) for name in names]


def floor_to_multiple(column: Column | str, step: Column | int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    value = as_column(column)
    return value - F.pmod(value, step)


def round_to_hundredths(column: Column | str) -> Column:
    """Round to two decimals as the trucks do: scale in double precision, then round half away from zero."""
    return finite_or_null(F.round(as_column(column) * 100.0) / 100.0)


def sample_variance(column: Column | str) -> Column:
    """Compute a group's sample variance; exactly 0 if there are fewer than two values or all are equal."""
    return F.when(F.min(column) < F.max(column), F.var_samp(column)).otherwise(0.0)


def count_where(condition: Column | str) -> Column:
    """Count the rows in a group for which the condition is true."""
    return F.count(F.when(as_column(condition), True))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a group's non-null values; 0 if there are none."""
    return F.zeroifnull(F.sum(column))
