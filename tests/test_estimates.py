"""Tests that the sketch-based jobs stay within their error bounds."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

from frostline.plans.archive import telemetry_clean
from frostline.plans.lag import approx_sync_lag_percentiles
from frostline.plans.thermal import approx_temperature_percentiles
from frostline.streaming.fleet import approx_active_trucks
from tests.support import (
    NOON_EPOCH_SECONDS,
    assert_rows_equal,
    read_input_rows,
    readings,
    collect_rows,
    stop_after_writes,
    write_tables,
)


def assert_quantiles(
    values: list[float], estimates: dict[float, float], relative_error: float
) -> None:
    sorted_values = sorted(values)
    rank_tolerance = relative_error * len(values) + 1
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(values)
            <= max_rank + rank_tolerance
        )


def assert_temperature_percentiles(spark, data_dir: str) -> None:
    temps_by_device = defaultdict(list)
    for row in read_input_rows(data_dir, "telemetry"):
        if (
            row["device_id"] is not None
            and row["temp_c"] is not None
            and math.isfinite(row["temp_c"])
        ):
            temps_by_device[row["device_id"]].append(row["temp_c"])
    result = collect_rows(approx_temperature_percentiles(spark, data_dir))
    exact_stats = [
        (device_id, len(values), min(values), max(values))
        for device_id, values in temps_by_device.items()
    ]
    assert_rows_equal([(*row[:3], row[6]) for row in result], exact_stats, tolerance=0)
    for row in result:
        assert_quantiles(
            temps_by_device[row[0]], dict(zip((0.05, 0.5, 0.95), row[3:6])), 0.01
        )


def assert_lag_percentiles(spark, data_dir: str) -> None:
    lags_by_day = defaultdict(list)
    for processed_time, lag in collect_rows(
        telemetry_clean(spark, data_dir).select("processed_time", "sync_lag").dropna()
    ):
        lags_by_day[processed_time.date()].append(lag)
    result = collect_rows(approx_sync_lag_percentiles(spark, data_dir))
    assert_rows_equal(
        [(*row[:2], row[5]) for row in result],
        [(day, len(lags), max(lags)) for day, lags in lags_by_day.items()],
    )
    for row in result:
        assert_quantiles(
            lags_by_day[row[0]], dict(zip((0.5, 0.95, 0.99), row[2:5])), 0.001
        )


def assert_active_trucks(result_df, rows: list[dict]) -> None:
    device_ids_by_period = defaultdict(list)
    for row in rows:
        timestamp = row["timestamp"] or 0
        if row["device_id"] is not None and 1 <= timestamp <= 4102444800:
            for period in (
                ("hour", timestamp - timestamp % 3600),
                ("day", timestamp - timestamp % 86400),
                ("all", 0),
            ):
                device_ids_by_period[period].append(row["device_id"])
    estimates = collect_rows(result_df)
    assert_rows_equal(
        [row[:3] for row in estimates],
        [(*period, len(ids)) for period, ids in device_ids_by_period.items()],
    )
    for grain, start, _, estimate in estimates:
        exact_count = len(set(device_ids_by_period[grain, start]))
        assert estimate >= 1
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_temperature_percentiles(spark, data_dir):
    assert_temperature_percentiles(spark, data_dir)


def test_lag_percentiles(spark, data_dir):
    assert_lag_percentiles(spark, data_dir)


def test_percentiles_for_large_group_spanning_multiple_files(spark, tmp_path):
    rng = random.Random(5)
    for file_index in range(8):
        rows = (
            {
                "temp_c": rng.gauss(file_index, 2),
                "ingested_at": f"2025-05-12T11:5{file_index}:{rng.uniform(10, 59):.6f}",
            }
            for _ in range(9000)
        )
        write_tables(tmp_path, telemetry=readings(*rows, first_id=9000 * file_index))
    assert_temperature_percentiles(spark, str(tmp_path))
    assert_lag_percentiles(spark, str(tmp_path))


def test_active_trucks(spark, data_dir):
    assert_active_trucks(
        approx_active_trucks(spark, data_dir), read_input_rows(data_dir, "telemetry")
    )


def test_active_trucks_for_large_fleet_after_restart(spark, tmp_path):
    fleet = (
        {"device_id": f"truck_{index % 25000}", "timestamp": NOON_EPOCH_SECONDS + index}
        for index in range(60000)
    )
    rows = readings(*fleet, {"device_id": "", "timestamp": 5})
    data_dir = write_tables(tmp_path / "in", telemetry=rows[::2])
    output_dir = str(tmp_path / "out")
    with stop_after_writes(1):
        approx_active_trucks(spark, data_dir, output_dir)
    write_tables(tmp_path / "in", telemetry=rows[1::2])
    assert_active_trucks(approx_active_trucks(spark, data_dir, output_dir), rows)
