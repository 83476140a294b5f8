"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import inspect
import re

import pytest

from frostline.catalog import get_all_jobs
from tests.support import settings

READ_ONLY_JOBS = [
    name
    for name, job in get_all_jobs().items()
    if "output_dir" not in inspect.signature(job).parameters
]

NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
}


@pytest.fixture
def plan_of(spark, odd_dir):
    def explain(job_name: str) -> str:
        with settings(spark, NO_AUTO_BROADCAST_CONF):
            return (
                get_all_jobs()[job_name](spark, odd_dir)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_keyless_joins_broadcasts_or_python_udfs(plan_of, name):
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|BatchEvalPython",
        plan_of(name),
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("device_risk_summary", {"device_id", "temp_c", "ml_shock_prediction"}),
        ("device_thermal_forecast", {"device_id", "temp_c", "timestamp"}),
        ("temperature_excursions", {"reading_id", "device_id", "temp_c", "timestamp"}),
        ("device_clock_audit", {"reading_id", "device_id", "timestamp", "ingested_at"}),
        ("sync_lag_hourly", {"ingested_at", "processed_at"}),
        ("shock_scoring", {"run_id", "uptime_ms", "device_id", "accel_x", "accel_z"}),
        ("message_dialect_decode", {"message_id", "topic", "payload"}),
    ],
)
def test_jobs_prune_columns_and_shuffle_once(plan_of, name, columns):
    plan = plan_of(name)
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert plan.count("Exchange ") == 1


def test_filters_are_pushed_down(plan_of):
    assert "StringStartsWith(topic,fleet/telemetry/)" in plan_of(
        "message_dialect_decode"
    )
    alert_log_plan = plan_of("critical_alert_log")
    assert "In(ml_shock_prediction" in alert_log_plan
    assert "TakeOrderedAndProject(limit=10" in alert_log_plan


def test_filters_do_not_duplicate_parse_expressions(plan_of):
    # One typed parse of all payloads, plus two syntax checks: one for very large payloads and one for parse failures.
    from_json_pattern = (
        r"from_json\(StructField\(elements,ArrayType\(StructType\(StructField\((\w+)"
    )
    assert sorted(re.findall(from_json_pattern, plan_of("message_dialect_decode"))) == [
        "device_id",
        "seal",
        "seal",
    ]
    assert plan_of("sync_lag_hourly").count("RLIKE(ingested_at") == 1


@pytest.mark.parametrize(
    "name",
    [
        "temperature_timeline",
        "temperature_excursions",
        "time_in_range",
        "sensor_health_profile",
        "device_clock_audit",
        "reporting_gaps",
        "device_daily_distance",
        "alert_last_known_position",
        "latched_alert_banner",
    ],
)
def test_windows_partition_hot_keys_by_chunk(plan_of, tiny_chunks, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(name)
    )
    assert windows
    assert all("_chunk" in window for window in windows)


def test_clock_audit_sorts_hot_keys_by_arrival_only_once(plan_of, tiny_chunks):
    plan = plan_of("device_clock_audit")
    assert "FileScan" not in plan and "arrived" not in plan


def test_truck_drill_through_does_not_rescan_fleet_data(plan_of):
    assert "FileScan" not in plan_of("truck_drill_through")
