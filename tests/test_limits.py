"""Boundary tests with hand-computed results for rows exactly at and just beyond each job's thresholds."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from frostline.catalog import get_all_jobs
from frostline.functions import trend
from tests.support import NOON_EPOCH_SECONDS, assert_rows_equal, readings, write_tables

SHOCK = {"ml_shock_prediction": "true"}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_all_jobs()[name](
        spark, write_tables(tmp_path, **tables)
    )


def at(second: int, temp_c: float | None = 4.0, **more) -> dict:
    return {"timestamp": NOON_EPOCH_SECONDS + second, "temp_c": temp_c, **more}


def seconds_after_noon(second: int) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(NOON_EPOCH_SECONDS + second, datetime.UTC)


def fix(timestamp: object, latitude: float, device_id: str = "a") -> dict:
    return {
        "device_id": device_id,
        "latitude": latitude,
        "longitude": 8.0,
        "timestamp": str(timestamp),
    }


def moved(accel_x: float | None, accel_z: float, **more) -> dict:
    return {"accel_x": accel_x, "accel_y": 0.0, "accel_z": accel_z, **more}


def make_sensor_ticks(*rows: dict) -> list[dict]:
    defaults = {"run_id": 1, "device_id": "a", "boot_epoch": NOON_EPOCH_SECONDS}
    return [
        {**defaults, "uptime_ms": 100 * index**2, **row}
        for index, row in enumerate(rows)
    ]


def test_excursion_starts_above_eight_degrees(run):
    rows = readings(at(0, 8.0), at(10, 8.01), at(900, 9.0), at(900, 8.0), at(910, 8.5))
    assert_rows_equal(
        run("temperature_excursions", telemetry=rows),
        [
            (
                "a",
                2,
                NOON_EPOCH_SECONDS + 10,
                NOON_EPOCH_SECONDS + 900,
                NOON_EPOCH_SECONDS + 900,
                2,
                9.0,
            ),
            ("a", 5, NOON_EPOCH_SECONDS + 910, NOON_EPOCH_SECONDS + 910, None, 1, 8.5),
        ],
    )


def test_time_in_range_only_carries_temperature_across_intervals_up_to_sixty_seconds(
    run,
):
    rows = readings(
        at(0, 2.0), at(60, 8.0), at(70, 30.0), at(70, 10.0), at(100, 9.0), at(161)
    )
    assert_rows_equal(
        run("time_in_range", telemetry=rows), [("a", 60, 10, 30, 61, 1.0)]
    )


def test_reporting_gap_must_exceed_sixty_seconds(run):
    rows = readings(at(0), at(60, 5.0), at(60, 6.0), at(121, None), at(191))
    assert_rows_equal(
        run("reporting_gaps", telemetry=rows),
        [
            ("a", NOON_EPOCH_SECONDS + 60, NOON_EPOCH_SECONDS + 121, 61, 6, 6.0, None),
            ("a", NOON_EPOCH_SECONDS + 121, NOON_EPOCH_SECONDS + 191, 70, 6, None, 4.0),
        ],
    )


def test_shock_aftermath_window_spans_300_seconds_before_and_after(run):
    rows = readings(
        at(0, 50.0, **SHOCK),
        at(-301, 30.0),
        at(-300, 8.0),
        at(-1),
        at(1),
        at(300, 8.5),
        at(301, 40.0),
    )
    assert_rows_equal(
        run("shock_aftermath", telemetry=rows),
        [(1, "a", NOON_EPOCH_SECONDS, 2, 2, 8.0, 8.5, True)],
    )


def test_time_bucket_end_is_exclusive(run):
    result = run(
        "temperature_trend_levels",
        telemetry=readings(at(0, 8.0), at(59, 9.0), at(60, 1.0)),
    )
    minute_rows = [
        (60, "a", NOON_EPOCH_SECONDS, 2, 8.0, 8.5, 9.0, 1),
        (60, "a", NOON_EPOCH_SECONDS + 60, 1, 1.0, 1.0, 1.0, 0),
    ]
    hour_and_day_rows = [
        (level, "a", start, 3, 1.0, 6.0, 9.0, 1)
        for level, start in (
            (3600, NOON_EPOCH_SECONDS),
            (86400, NOON_EPOCH_SECONDS - 43200),
        )
    ]
    assert_rows_equal(result, minute_rows + hour_and_day_rows)


def test_mean_kinetic_temperature_flags_real_excursions_but_not_probe_spikes(run):
    spike_rows = [
        at(10 * step, {3: 85.0, 6: 40.0, 8: -127.0}.get(step, 5.0))
        for step in range(11)
    ]
    excursion_rows = [
        at(10 * step, 20.0 if step in (3, 4) else 5.0, device_id="b")
        for step in range(11)
    ]
    truck_a, truck_b = sorted(
        run(
            "mean_kinetic_temperature", telemetry=readings(*spike_rows, *excursion_rows)
        ).collect()
    )
    assert truck_a.kinetic_temp > 50 and truck_a.cleaned_kinetic_temp == pytest.approx(
        5.0
    )
    assert [
        (truck.faulty_seconds, truck.above_limit) for truck in (truck_a, truck_b)
    ] == [(30, False), (0, True)]


def test_early_warning_requires_projected_breach_within_twelve_hours(run):
    trends = {
        "a": (5.0, 0.25),
        "too_slow": (4.0, 0.25),
        "too_late": (8.0, 0.25),
        "flat": (8.0, 0.0),
    }
    rows = [
        at(3600 * hour, intercept + slope * hour, device_id=name)
        for name, (intercept, slope) in trends.items()
        for hour in range(3)
    ]
    two_timestamp_rows = [
        at(0, 4.0, device_id="short"),
        at(10, 5.0, device_id="short"),
        at(10, 6.0, device_id="short"),
    ]
    result = run("breach_early_warning", telemetry=readings(*rows, *two_timestamp_rows))
    assert_rows_equal(
        result, [("a", NOON_EPOCH_SECONDS + 7200, 5.5, 8.5, 0.25, 10.0, False)]
    )


def test_backtest_training_set_includes_reading_at_cutoff(run):
    rows = readings(
        at(0, 1.0), at(3600, 2.0), at(7200, 3.0), at(10800, 4.0), at(7200 + 43200, 13.0)
    )
    assert_rows_equal(
        run("forecast_backtest", telemetry=rows),
        [("a", NOON_EPOCH_SECONDS + 7200, 3, 2, 1.0, 6.5)],
    )


def test_trend_sums_have_enough_precision_for_largest_fleet(spark):
    (sum_field,) = (
        spark.range(1).select(F.sum(F.col("id").cast(trend.TIME_DECIMAL_TYPE))).schema
    )
    assert 10**sum_field.dataType.precision > 4102444800 * 10**15


def test_alert_uses_latest_gps_fix_at_or_before_its_timestamp(run):
    location_log = [
        fix(NOON_EPOCH_SECONDS, 47.0),
        fix("2025-05-12T14:00:00+02:00", 48.0),
        fix("2025-05-12T12:00:00.001", 49.0),
    ]
    rows = readings(at(-1, **SHOCK), at(0, **SHOCK), at(0, ml_shock_prediction="True"))
    assert_rows_equal(
        run("alert_last_known_position", telemetry=rows, location_log=location_log),
        [
            (1, "a", NOON_EPOCH_SECONDS - 1, None, None, None, None),
            (2, "a", NOON_EPOCH_SECONDS, seconds_after_noon(0), 48.0, 8.0, 0.0),
        ],
    )


def test_map_markers_are_cross_product_of_tied_fixes_and_readings(run):
    location_log = [
        fix(NOON_EPOCH_SECONDS - 1, 46.0),
        fix(NOON_EPOCH_SECONDS, 47.0),
        fix("2025-05-12T12:00:00Z", 48.0),
        fix(NOON_EPOCH_SECONDS, 1.0, "hired"),
    ]
    rows = readings(at(5, **SHOCK), at(5, ml_spoilage_risk="True"), at(4, **SHOCK))
    colors = {1: "red", 2: "green"}
    markers = [
        ("a", seconds_after_noon(0), latitude, 8.0, n, 4.0, colors[n])
        for latitude in (47.0, 48.0)
        for n in colors
    ]
    unmatched_marker = ("hired", seconds_after_noon(0), 1.0, 8.0, None, None, None)
    assert_rows_equal(
        run("fleet_map_markers", telemetry=rows, location_log=location_log),
        [*markers, unmatched_marker],
    )


def test_safe_view_includes_truck_at_eight_degrees(run):
    rows = readings(
        at(0, 6.0), at(1, 8.0), at(0, 8.01, device_id="b"), at(0, 30.0, device_id=None)
    )
    assert_rows_equal(
        run("status_views", telemetry=rows),
        [
            ("All Trucks", 2, 1, 3, 50000.0, 50.0, 1.0),
            ("Spoiled Only", 1, 1, 1, 50000.0, 100.0, 0.0),
            ("Safe Only", 1, 0, 2, 0.0, 0.0, 2.0),
        ],
    )


def test_report_and_dashboard_loss_definitions_differ(run):
    in_range_rows = [
        at(0, 2.0, ml_spoilage_risk="1"),
        at(1, 2.01, ml_spoilage_risk="TRUE"),
        at(2, 8.0),
    ]
    rows = readings(
        *in_range_rows,
        at(0, 8.01, device_id="b", ml_spoilage_risk="True"),
        at(0, 30.0, device_id=None),
    )
    assert_rows_equal(
        run("loss_definition_comparison", telemetry=rows),
        [
            ("a", 0.0, 2, 100000.0, "dashboard_only", 1),
            ("b", 50000.0, 0, 0.0, "report_only", 0),
            (None, 0.0, 0, 0.0, "neither", 0),
        ],
    )


def test_clock_audit_uses_lower_median_and_treats_equal_timestamps_as_in_order(run):
    times = [(10, 11), (10, 12), (5, 13), (20, 19)]
    rows = readings(
        *(
            at(event_time, ingested_at=f"2025-05-12T12:00:{ingest_time}Z")
            for event_time, ingest_time in times
        )
    )
    assert_rows_equal(
        run("device_clock_audit", telemetry=rows), [("a", 4, -1.0, 1.0, 8.0, 1)]
    )


def test_batch_latency_is_measured_from_earliest_ingestion_time(run):
    later_batch = {"processed_at": "2025-05-12T12:00:40.5"}
    rows = readings(
        {},
        {"ingested_at": "2025-05-12T12:00:11Z", "device_id": None},
        {**later_batch, "ingested_at": "x"},
    )
    assert_rows_equal(
        run("archive_batch_report", telemetry=rows),
        [
            ("2025-05-12T12:00:10", 2, 1, 10.0, 2, None),
            ("2025-05-12T12:00:40.5", 1, 1, None, 3, 30.5),
        ],
    )


def test_reconciles_archive_and_master_log_by_key(run):
    log_entries = [(0, "4"), (1, "4"), (1, "4"), (2, ""), (9, "4")]
    lines = [
        {
            "line_id": line_id,
            "file_id": 1,
            "line": f"a,{temp_c},50,0,Smooth,0,47,8,{NOON_EPOCH_SECONDS + second},x,y",
        }
        for line_id, (second, temp_c) in enumerate(log_entries)
    ]
    rows = readings(*map(at, range(5)))
    assert_rows_equal(
        run("master_log_reconciliation", telemetry=rows, master_log_lines=lines),
        [("a", 2, 1, 3, 1, 1)],
    )


def test_truck_drill_through_uses_dense_rank_with_null_timestamps_last(run):
    points = [(7, 1.0), (7, 3.0), (None, None)]
    rows = [
        {"device_id": name, "timestamp": time, "temp_c": temp_c}
        for name in "bB"
        for time, temp_c in points
    ]
    result = run("truck_drill_through", legacy_readings=rows).select(
        "device_id", "time_rank", "truck_temp_variance"
    )
    assert_rows_equal(result, [("B", 1, 2.0), ("B", 1, 2.0), ("B", 2, 2.0)])


def test_unified_history_fills_missing_columns_with_null(run):
    legacy_rows = [moved(1.0, math.inf, temp_c=math.nan)]
    history_df = run(
        "unified_history",
        telemetry=readings({"ml_shock_prediction": "untrue"}),
        legacy_readings=legacy_rows,
    )
    assert_rows_equal(
        history_df.select(
            "source",
            "temp_c",
            "ml_road_surface",
            "accel_x",
            "accel_z",
            "is_shock",
            "is_spoil",
        ),
        [
            ("current", 4.0, "Smooth", None, None, True, False),
            ("legacy", None, None, 1.0, None, False, None),
        ],
    )


def test_motion_states_change_just_above_thresholds(run):
    expected_states = {
        (0.0, 10.09): "STATIC",
        (0.0, 10.11): "DRIVING",
        (3.1, 9.8): "STATIC",
        (3.2, 9.8): "VIBRATION",
        (1.5, 11.0): "DRIVING",
        (1.51, 11.0): "VIBRATION",
        (0.0, 11.8): "DRIVING",
        (0.0, 11.81): "VIBRATION",
        (0.0, 19.8): "VIBRATION",
        (0.0, 19.81): "SHOCK",
        (16.0, 12.0): "VIBRATION",
        (16.01, 12.0): "SHOCK",
        (None, 9.8): None,
    }
    result = run(
        "motion_state_classification",
        sensor_ticks=make_sensor_ticks(*(moved(*axes) for axes in expected_states)),
    )
    assert [row.ml_label for row in sorted(result.collect())] == list(
        expected_states.values()
    )


def test_motion_time_budget_measures_to_next_tick_and_ignores_duplicates(run):
    rows = make_sensor_ticks(
        moved(0.0, 9.8), moved(None, 9.8), moved(0.0, 9.8), moved(0.0, 30.0)
    )
    assert_rows_equal(
        run("motion_time_budget", sensor_ticks=rows + rows[:1]),
        [
            ("a", "STATIC", 2, 600, 2 / 3),
            ("a", "UNKNOWN", 1, 300, 1 / 3),
            ("a", "SHOCK", 1, 0, 0.0),
        ],
    )


def test_spoilage_flag_audit_applies_tree_thresholds_and_bench_range(run):
    safe_temps = [8.00121283531189, 23.51]
    spoiled_temps = [2.0002716779708862, 8.0013, 23.5]
    rows = readings(
        *(at(0, temp_c) for temp_c in safe_temps + spoiled_temps),
        at(0, ml_spoilage_risk="True"),
        at(0, None),
    )
    assert_rows_equal(
        run("spoilage_flag_audit", telemetry=rows), [("a", 6, 3, 1, 1 / 3)]
    )


def test_shock_detectors_disagree_between_their_thresholds(run):
    rows = [
        moved(0.0, z, device_id="a", shock_event=True)
        for z in (16.13599729537964, 16.14, 19.8)
    ]
    assert_rows_equal(
        run("shock_detector_agreement", legacy_readings=[*rows, moved(0.0, 19.81)]),
        [
            (True, False, False, 1, 1, 0.25),
            (True, True, False, 2, 1, 0.5),
            (None, True, True, 1, 0, 0.25),
        ],
    )


def test_sample_at_split_threshold_takes_lower_branch(run):
    result = run(
        "deployed_model_confusion",
        shock_samples=[
            moved(0.0, z, target_shock=1) for z in (16.13599729537964, 16.14)
        ],
        road_samples=[
            moved(x, 9.8, target_road=0)
            for x in (0.443628191947937, 0.45, 3.5448191165924072, 3.55)
        ],
        spoilage_samples=[
            {"temp_c": 4.0, "humidity": 75.0494270324707, "target_spoilage": n}
            for n in (0, -1, 2)
        ],
    )
    expected_shock = [("model_shock", 1, predicted, 1, 0.5) for predicted in (0, 1)]
    expected_road = [
        ("model_road", 0, predicted, count, 0.25)
        for predicted, count in enumerate((1, 2, 1))
    ]
    assert_rows_equal(
        result, [*expected_shock, *expected_road, ("model_spoilage", 0, 0, 1, 1.0)]
    )


def test_stream_alert_log_keeps_latest_ten_alerts_and_counts_all(run):
    rows = readings(
        {"timestamp": None, **SHOCK},
        *(at(5, **SHOCK) for _ in range(10)),
        at(6, ml_spoilage_risk="1"),
    )
    assert_rows_equal(
        run("stream_alert_log", telemetry=rows).select(
            "alert_no", "reading_id", "kind", "device_alerts"
        ),
        [
            (1, 12, "SPOIL", 12),
            *((alert_no, alert_no, "SHOCK", 12) for alert_no in range(2, 11)),
        ],
    )


@pytest.mark.parametrize(
    ("later", "expected"),
    [(8.0, (8.0, 0.0, 8.0, False)), (8.5, (8.25, 0.5, 14.5, True))],
)
def test_thermal_trend_predicts_breach_only_above_eight_degrees(run, later, expected):
    result = run(
        "stream_thermal_trend",
        telemetry=readings(at(0, 8.0), at(3600, later, device_id=None)),
    )
    assert_rows_equal(
        result.select("avg_temp", "slope_per_hour", "fit_12h", "breach_expected"),
        [expected],
    )


def test_downsample_keeps_last_reading_max_temp_and_shock_flag_per_window(run):
    rows = readings(at(0, 20.0, **SHOCK), at(9, 5.0), at(9, 6.0), at(10, None))
    assert_rows_equal(
        run("stream_ten_second_downsample", telemetry=rows),
        [
            ("a", NOON_EPOCH_SECONDS, 3, NOON_EPOCH_SECONDS + 9, 6.0, 3, 20.0, True),
            (
                "a",
                NOON_EPOCH_SECONDS + 10,
                4,
                NOON_EPOCH_SECONDS + 10,
                None,
                1,
                None,
                False,
            ),
        ],
    )


def test_sliding_window_end_and_level_thresholds_are_exclusive(run):
    cases = {0: (6.0, "OK"), 300: (8.0, "WARNING"), 659: (8.01, "BREACH")}
    rows = readings(*(at(second, temp_c) for second, (temp_c, _) in cases.items()))
    assert_rows_equal(
        run("stream_sliding_temperature", telemetry=rows),
        [
            (
                "a",
                NOON_EPOCH_SECONDS + 60 * (second // 60 - minutes_back),
                1,
                temp_c,
                temp_c,
                level,
            )
            for second, (temp_c, level) in cases.items()
            for minutes_back in range(5)
        ],
    )
