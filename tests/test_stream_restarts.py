"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import time
from collections.abc import Iterable
from pathlib import Path

import pytest

from frostline.catalog import get_all_jobs, get_sql_definitions
from frostline.sources import tables
from frostline.streaming import alerts, episodes, fleet, positions
from frostline.streaming.runner import TriggerConfig
from tests import odd_tables
from tests.support import (
    NOON_EPOCH_SECONDS,
    assert_matches_job_sql,
    assert_rows_equal,
    readings,
    stop_after_writes,
    read_output_table,
    write_tables,
)

STREAMING_JOBS = [
    name
    for name in get_sql_definitions()
    if ".streaming." in get_all_jobs()[name].__module__
]
INPUT_TABLES = ("telemetry", "location_log", "sensor_ticks", "staging_lines")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_sql_after_out_of_order_batches_and_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 2)

    def write_batch(batch_index: int) -> None:
        write_tables(
            tmp_path / "in",
            **{
                table: odd_tables.build()[table][batch_index::4]
                for table in INPUT_TABLES
            },
        )

    def run_job():
        return get_all_jobs()[name](
            spark,
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            pace=TriggerConfig(max_files_per_batch=1),
        )

    write_batch(0)
    run_job()
    write_batch(1)
    with stop_after_writes(1):
        run_job()
    write_batch(2)
    write_batch(3)
    assert_matches_job_sql(run_job(), name, odd_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_treats_missing_input_as_empty(spark, empty_dir, tmp_path, name):
    assert_matches_job_sql(
        get_all_jobs()[name](spark, str(tmp_path / "not_yet")), name, empty_dir
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends input rows and restarts a job from its checkpoint."""

    def append_and_run(job, **rows_by_table):
        return job(
            spark, write_tables(tmp_path / "in", **rows_by_table), str(tmp_path / "out")
        )

    return append_and_run


def test_late_reading_merges_two_trips(feed):
    initial_rows = readings(
        {"timestamp": NOON_EPOCH_SECONDS},
        {"timestamp": NOON_EPOCH_SECONDS + 1200, "temp_c": 9.0},
    )
    assert feed(episodes.stream_trip_status, telemetry=initial_rows).count() == 2
    merged_df = feed(
        episodes.stream_trip_status,
        telemetry=readings({"timestamp": NOON_EPOCH_SECONDS + 600}, first_id=3),
    )
    assert_rows_equal(
        merged_df,
        [
            (
                "a",
                NOON_EPOCH_SECONDS,
                NOON_EPOCH_SECONDS + 1200,
                3,
                9.0,
                0,
                "SPOILED",
                50000.0,
            )
        ],
    )


def test_late_reset_tick_splits_open_episode(feed):
    def make_ticks(**accel_z: float) -> list[dict]:
        defaults = {
            "run_id": 1,
            "device_id": "a",
            "boot_epoch": NOON_EPOCH_SECONDS,
            "accel_x": 0.0,
        }
        return [
            {**defaults, "uptime_ms": int(name.removeprefix("at_")), "accel_z": z}
            for name, z in accel_z.items()
        ]

    job = episodes.stream_shock_latch_episodes
    assert_rows_equal(
        feed(job, sensor_ticks=make_ticks(at_1000=30.0, at_7000=30.0)),
        [(1, 1000, "a", 7000, None, 2)],
    )
    split_df = feed(
        job, sensor_ticks=make_ticks(at_5050=9.8, at_7000=30.0, at_9000=30.0)
    )
    assert_rows_equal(
        split_df, [(1, 1000, "a", 1000, 5050, 1), (1, 7000, "a", 9000, None, 2)]
    )


def test_alert_area_join_handles_either_stream_arriving_first(feed):
    def make_gps_fix(latitude: float, timestamp: str) -> list[dict]:
        return [
            {
                "device_id": "a",
                "latitude": latitude,
                "longitude": 8.0,
                "timestamp": timestamp,
            }
        ]

    job = positions.stream_alert_area
    midnight = NOON_EPOCH_SECONDS + 43200
    assert (
        feed(
            job, telemetry=[], location_log=make_gps_fix(47.0, "2025-05-12T23:59:10Z")
        ).count()
        == 0
    )
    areas_df = feed(
        job,
        telemetry=readings({"timestamp": midnight + 10, "ml_shock_prediction": "1"}),
    )
    assert_rows_equal(areas_df, [(1, "a", 1, 47.0, 47.0, 8.0, 8.0)])
    fixes_outside_window = make_gps_fix(
        1.0, "2025-05-12T23:59:09.999999"
    ) + make_gps_fix(2.0, "2025-05-13T00:00:10.001")
    late_fixes = make_gps_fix(48.0, "2025-05-12T23:59:59.5") + fixes_outside_window
    assert_rows_equal(
        feed(job, location_log=late_fixes), [(1, "a", 2, 47.0, 48.0, 8.0, 8.0)]
    )


def test_emits_one_notice_per_device_when_first_breach_is_revised(
    spark, feed, tmp_path
):
    feed(
        alerts.stream_first_breach,
        telemetry=readings({"temp_c": 9.0}, {"device_id": "b"}),
    )
    late_rows = readings(
        {"timestamp": 5, "ml_shock_prediction": "true"},
        {"device_id": "b", "temp_c": 8.5},
        first_id=3,
    )
    breaches_df = feed(alerts.stream_first_breach, telemetry=late_rows).select(
        "device_id", "reading_id", "trigger_count"
    )
    assert_rows_equal(breaches_df, [("a", 3, 2), ("b", 4, 1)])
    notices_df = read_output_table(spark, tmp_path / "out" / "breach_notices").select(
        "device_id", "reading_id", "batch_id"
    )
    assert_rows_equal(notices_df, [("a", 1, 0), ("b", 4, 1)])


def test_spoilage_rate_alert_waits_for_complete_batch_and_is_never_retracted(
    spark, tmp_path
):
    def make_batch(minute: int, spoiled_ids: str, safe_ids: str) -> list[dict]:
        defaults = {"processed_at": f"2025-05-12T12:0{minute}:00"}
        return readings(
            *(
                {
                    **defaults,
                    "device_id": device_id,
                    "temp_c": 9.0 if device_id in spoiled_ids else 4.0,
                }
                for device_id in spoiled_ids + safe_ids
            )
        )

    def run_and_get_alert_minutes(*files: list[dict]) -> list[int]:
        for rows in files:
            write_tables(tmp_path / "in", telemetry=rows)
            time.sleep(0.01)
        single_file_trigger = TriggerConfig(max_files_per_batch=1)
        alerts.stream_spoilage_rate_alert(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), pace=single_file_trigger
        )
        alert_rows = spark.read.parquet(
            str(tmp_path / "out" / "spoilage_rate_alerts")
        ).collect()
        return sorted(int(row.processed_at[15]) for row in alert_rows)

    assert run_and_get_alert_minutes(make_batch(1, "a", "b")) == [1]
    files_splitting_minute_3 = make_batch(2, "", "cd") + make_batch(
        3, "b", ""
    ), make_batch(3, "", "efgh") + make_batch(4, "c", "")
    assert run_and_get_alert_minutes(*files_splitting_minute_3) == [1, 4]
    assert run_and_get_alert_minutes(
        make_batch(4, "", "ijklmn") + make_batch(5, "d", "")
    ) == [1, 4, 5]


def corrupt_files(files: Iterable[Path]) -> None:
    assert [file.write_text("made unreadable for the test") for file in files]


def test_telemetry_batch_reads_only_affected_day_partitions(spark, feed, tmp_path):
    multi_day_trip = [
        {"device_id": "b", "timestamp": NOON_EPOCH_SECONDS + 600 * step}
        for step in range(600)
    ]
    feed(
        episodes.stream_trip_status,
        telemetry=readings(
            {"timestamp": NOON_EPOCH_SECONDS - 5 * 86400}, *multi_day_trip
        ),
    )
    corrupt_files(tmp_path.glob("out/trips/*/day=2025-05-07/*.parquet"))
    late_rows = readings(
        {"timestamp": NOON_EPOCH_SECONDS - 40 * 86400},
        {"device_id": "b", "timestamp": NOON_EPOCH_SECONDS + 600 * 600},
        first_id=700,
    )
    feed(episodes.stream_trip_status, telemetry=late_rows)
    changed_df = spark.read.parquet(
        str(tmp_path / "out" / "trips" / tables.Part(1, 1).name)
    )
    assert_rows_equal(
        changed_df.select("device_id", "reading_count"), [("a", 1), ("b", 601)]
    )


def test_late_tick_reads_only_its_run_range_partition(feed, tmp_path):
    def make_shock_tick(run_id: int, uptime_ms: int) -> dict:
        return {
            "run_id": run_id,
            "device_id": "a",
            "boot_epoch": NOON_EPOCH_SECONDS,
            "uptime_ms": uptime_ms,
            "accel_z": 30.0,
        }

    feed(
        episodes.stream_shock_latch_episodes,
        sensor_ticks=[
            make_shock_tick(1, 100),
            make_shock_tick(episodes.RUNS_PER_RANGE, 100),
        ],
    )
    corrupt_files(tmp_path.glob("out/latch_*/*/run_range=1/*.parquet"))
    feed(episodes.stream_shock_latch_episodes, sensor_ticks=[make_shock_tick(1, 200)])


def test_streaming_widgets_match_batch_results_after_restart(
    spark, feed, odd_dir, tmp_path
):
    rows = odd_tables.build()["telemetry"]
    with stop_after_writes(3):
        feed(fleet.stream_fleet_overview, telemetry=rows[::2])
    feed(fleet.stream_fleet_overview, telemetry=rows[1::2])
    for widget in ("road_surface_mix", "critical_alert_log", "prescriptive_actions"):
        assert_matches_job_sql(
            read_output_table(spark, tmp_path / "out" / "live_dashboard" / widget),
            widget,
            odd_dir,
        )
