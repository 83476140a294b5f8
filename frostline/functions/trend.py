"""Least-squares linear regression of temperature on time, with a confidence band.

The line is fitted in one pass from centred moments, which can be merged across partitions and micro-batches.
Predictions are also centred on the mean time: epoch seconds are so large that an intercept would lose most precision.
"""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

CONFIDENCE_LEVEL = 0.95

# Moments measure time from the start of 2025. Any origin gives the same fit, but one near the data is more precise.
_TIME_ORIGIN = 1735689600

# Spark widens decimal sums by ten digits, so this type can sum epoch seconds over 10^18 rows without overflow.
TIME_DECIMAL_TYPE = "decimal(18,0)"

# Student's t is solved numerically up to this many degrees of freedom. Above it, the series is accurate to ten digits.
_MAX_SOLVED_DOF = 100


def regression_moments() -> list[Column]:
    """Return the aggregates needed to regress ``temp_c`` on ``timestamp``, ignoring rows with a null temperature."""
    reading_time = F.when(F.isnotnull("temp_c"), F.col("timestamp"))
    time_offset = reading_time - _TIME_ORIGIN
    return [
        F.count("temp_c").alias("reading_count"),
        F.min(reading_time).alias("first_ts"),
        F.max(reading_time).alias("last_ts"),
        F.min("temp_c").alias("min_temp"),
        F.max("temp_c").alias("max_temp"),
        F.avg(time_offset).alias("mean_time"),
        F.avg("temp_c").alias("mean_temp"),
        F.regr_sxx("temp_c", time_offset).alias("sxx"),
        F.regr_sxy("temp_c", time_offset).alias("sxy"),
        F.regr_syy("temp_c", time_offset).alias("syy"),
    ]


def has_three_distinct_timestamps() -> Column:
    """Return whether a group has at least three distinct ``timestamp`` values, avoiding a distinct count's shuffle.

    The sum of (t - min)(max - t) is positive if and only if some t lies strictly between min and max. The expanded
    form needs only sums, which are exact in decimal arithmetic.
    """
    ts = F.col("timestamp").cast(TIME_DECIMAL_TYPE)
    min_ts, max_ts = F.min(ts), F.max(ts)
    return (min_ts + max_ts) * F.sum(ts) - F.sum(ts * ts) - F.count(
        ts
    ) * min_ts * max_ts > 0


def mean_temperature() -> Column:
    """Return the mean temperature from a row of regression moments; exact if all temperatures are equal."""
    return F.expr("CASE WHEN min_temp = max_temp THEN min_temp ELSE mean_temp END")


def slope() -> Column:
    """Return the regression slope in °C per second; null if all timestamps are equal."""
    return F.expr(
        "CASE WHEN first_ts < last_ts THEN IF(min_temp = max_temp, 0D, try_divide(sxy, sxx)) END"
    )


def predict_temperature(epoch_seconds: Column) -> Column:
    """Predict the temperature at ``epoch_seconds``, falling back to the mean if the slope is null."""
    return mean_temperature() + F.zeroifnull(slope()) * _center_time(epoch_seconds)


def confidence_margin(epoch_seconds: Column) -> Column:
    """Return the half-width of the confidence interval for the mean response at ``epoch_seconds``.

    The result is null if there are fewer than three readings or the slope is undefined.
    """
    count = F.col("reading_count")
    residual_variance = F.when(F.col("min_temp") == F.col("max_temp"), 0.0).otherwise(
        F.try_divide(
            F.greatest(F.col("syy") - slope() * F.col("sxy"), F.lit(0.0)), count - 2
        )
    )
    leverage = F.try_divide(F.lit(1.0), count) + F.try_divide(
        F.pow(_center_time(epoch_seconds), 2), "sxx"
    )
    has_band = (count > 2) & (F.col("first_ts") < F.col("last_ts"))
    return F.when(
        has_band, t_critical_value(count - 2) * F.sqrt(residual_variance * leverage)
    )


def t_critical_value(degrees: Column) -> Column:
    """Return the two-sided critical value of Student's t at ``CONFIDENCE_LEVEL`` for the given degrees of freedom."""
    lookup_values = ", ".join(
        f"{_solve_t_critical_value(dof)!r}D" for dof in range(1, _MAX_SOLVED_DOF + 1)
    )
    series = F.lit(0.0)
    for coefficient in reversed(_series_coefficients()):
        series = F.try_divide(series, degrees) + coefficient
    return F.coalesce(
        F.get(F.expr(f"array({lookup_values})"), (degrees - 1).try_cast("int")), series
    )


def _center_time(epoch_seconds: Column) -> Column:
    return epoch_seconds - _TIME_ORIGIN - F.col("mean_time")


def _series_coefficients() -> list[float]:
    """Return the coefficients of the critical value's power series in 1 / degrees (Abramowitz and Stegun, 26.7.5)."""
    z = NormalDist().inv_cdf((1 + CONFIDENCE_LEVEL) / 2)
    return [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]


@cache
def _solve_t_critical_value(degrees: int) -> float:
    """Solve for t with Newton's method on the angle atan(t / √degrees), whose density is a power of the cosine."""
    scale = (
        2
        * math.exp(math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2))
        / math.sqrt(math.pi)
    )
    nodes, weights = _quadrature()
    angle = 0.0
    for _ in range(12):
        coverage = (
            scale * angle / 2 * float(weights @ np.cos(angle * nodes) ** (degrees - 1))
        )
        angle += (CONFIDENCE_LEVEL - coverage) / (
            scale * math.cos(angle) ** (degrees - 1)
        )
    return math.sqrt(degrees) * math.tan(angle)


@cache
def _quadrature() -> tuple[np.ndarray, np.ndarray]:
    return np.polynomial.legendre.leggauss(24)
