"""Tests for the trend forecasts against a least-squares reference that uses exact rational arithmetic."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from frostline.functions.trend import t_critical_value
from frostline.plans import forecasts
from tests.support import (
    NOON_EPOCH_SECONDS,
    assert_rows_equal,
    make_input_df,
    read_input_rows,
    readings,
    collect_rows,
)


@cache
def critical_t(degrees: int) -> float:
    """Find the two-sided 95% Student's t critical value by bisection on the finite series for integer degrees of freedom."""

    def compute_coverage(angle: float) -> float:
        is_odd = degrees % 2
        term = math.cos(angle) if is_odd else 1.0
        total = 0.0
        for step in range(degrees // 2):
            total += term
            term *= (
                math.cos(angle) ** 2 * (2 * step + 1 + is_odd) / (2 * step + 2 + is_odd)
            )
        return (
            (angle + math.sin(angle) * total) * 2 / math.pi
            if is_odd
            else math.sin(angle) * total
        )

    low, high = 0.0, math.pi / 2
    for _ in range(55):
        middle = (low + high) / 2
        low, high = (middle, high) if compute_coverage(middle) < 0.95 else (low, middle)
    return math.sqrt(degrees) * math.tan(low)


def compute_expected_forecast(
    points: list[tuple[int, float]], start: int
) -> list[tuple]:
    count = len(points)
    mean_x = Fraction(sum(x for x, _ in points), count)
    mean_y = sum(Fraction(y) for _, y in points) / count
    centred = [(x - mean_x, Fraction(y) - mean_y) for x, y in points]
    sum_squares_x = sum(x * x for x, _ in centred)
    slope = sum(x * y for x, y in centred) / sum_squares_x if sum_squares_x else 0
    residual_sum_squares = sum((y - slope * x) ** 2 for x, y in centred)
    rows = []
    for hours_ahead in range(13):
        timestamp = start + 3600 * hours_ahead
        fit = float(mean_y + slope * (timestamp - mean_x))
        confidence_interval = (None, None)
        if count > 2 and sum_squares_x:
            variance = (
                residual_sum_squares
                / (count - 2)
                * (Fraction(1, count) + (timestamp - mean_x) ** 2 / sum_squares_x)
            )
            confidence_interval = tuple(
                fit + sign * critical_t(count - 2) * math.sqrt(variance)
                for sign in (-1, 1)
            )
        rows.append((hours_ahead, timestamp, fit, *confidence_interval))
    return rows


def read_telemetry_with_valid_timestamps(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_input_rows(data_dir, "telemetry")
        if 1 <= (row["timestamp"] or 0) <= 4102444800
    ]


def has_temperature(row: dict) -> bool:
    return row["temp_c"] is not None and math.isfinite(row["temp_c"])


def test_critical_values_match_t_distribution(spark):
    degrees = [*range(1, 130), 500, 20000]
    result_df = spark.tvf.explode(F.lit(degrees)).select(
        "col", t_critical_value(F.col("col"))
    )
    assert_rows_equal(
        result_df, [(dof, critical_t(dof)) for dof in degrees], tolerance=1e-10
    )
    assert (critical_t(1), critical_t(10)) == pytest.approx(
        (12.7062047362, 2.2281388520)
    )


def test_fleet_forecast(spark, data_dir):
    rows = read_telemetry_with_valid_timestamps(data_dir)
    points = [(row["timestamp"], row["temp_c"]) for row in rows if has_temperature(row)]
    expected = (
        compute_expected_forecast(points, max(row["timestamp"] for row in rows))
        if points
        else []
    )
    assert_rows_equal(
        forecasts.fleet_thermal_forecast(spark, data_dir),
        [(*row, len(points)) for row in expected],
    )


def test_device_forecasts(spark, data_dir):
    points_by_device = defaultdict(list)
    for row in filter(has_temperature, read_telemetry_with_valid_timestamps(data_dir)):
        points_by_device[row["device_id"]].append((row["timestamp"], row["temp_c"]))
    expected = [
        (device_id, *row)
        for device_id, points in points_by_device.items()
        if device_id is not None and len({timestamp for timestamp, _ in points}) >= 3
        for row in compute_expected_forecast(points, max(points)[0])
    ]
    assert_rows_equal(
        forecasts.device_thermal_forecast(spark, data_dir), expected, tolerance=1e-8
    )


@pytest.mark.parametrize(
    "points",
    [
        [(NOON_EPOCH_SECONDS, 4.0)],
        [(NOON_EPOCH_SECONDS, 4.0), (NOON_EPOCH_SECONDS + 10, 5.0)],
        [
            (NOON_EPOCH_SECONDS, 4.0),
            (NOON_EPOCH_SECONDS, 5.0),
            (NOON_EPOCH_SECONDS, 9.0),
        ],
    ],
    ids=["one reading", "two readings", "one time"],
)
def test_insufficient_data_returns_fit_without_confidence_interval(spark, points):
    rows = readings(
        *({"timestamp": x, "temp_c": y} for x, y in points),
        {"timestamp": NOON_EPOCH_SECONDS + 99, "temp_c": math.nan},
    )
    expected = [
        (*row, len(points))
        for row in compute_expected_forecast(points, NOON_EPOCH_SECONDS + 99)
    ]
    assert all(row[3] is None for row in expected)
    assert_rows_equal(
        forecasts.forecast_fleet(make_input_df(spark, "telemetry", rows)), expected
    )


def test_constant_temperature_is_forecast_exactly(spark):
    telemetry_df = make_input_df(
        spark, "telemetry", readings(*[{"temp_c": 0.1}] * 77)
    ).repartition(5)
    assert set(
        collect_rows(
            forecasts.forecast_devices(telemetry_df).select("fit", "lwr", "upr")
        )
    ) == {(0.1, 0.1, 0.1)}


@pytest.mark.parametrize("start", [1, NOON_EPOCH_SECONDS, 4102440000])
def test_forecast_is_invariant_to_time_shift(spark, start):
    points = [(7 * step + step % 3, 4 + math.sin(step)) for step in range(200)]
    telemetry_df = make_input_df(
        spark,
        "telemetry",
        readings(*({"timestamp": start + x, "temp_c": y} for x, y in points)),
    )
    expected = [
        (hours_ahead, *values)
        for hours_ahead, _, *values in compute_expected_forecast(points, points[-1][0])
    ]
    assert_rows_equal(
        forecasts.forecast_fleet(telemetry_df).select(
            "hours_ahead", "fit", "lwr", "upr"
        ),
        expected,
        tolerance=1e-8,
    )
