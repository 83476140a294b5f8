"""Tests for the tables that batch jobs write to their output directory, on the initial run and on reruns."""

from __future__ import annotations

import json
import logging
import math
import os

import pytest

from frostline.catalog import get_all_jobs
from frostline.plans import (
    archive,
    dashboard,
    edge,
    forecasts,
    intake,
    loads,
    master_log,
    reports,
)
from frostline.sources import lake as lake_settings
from frostline.sources import schemas
from frostline.sources.files import CSV
from frostline.sources.inputs import read_table
from frostline.sources.lake import Lake
from tests import odd_tables
from tests.support import (
    NOON_EPOCH_SECONDS,
    assert_matches_job_sql,
    assert_rows_equal,
    read_input_rows,
    readings,
    collect_rows,
    stop_after_writes,
    read_output_table,
    write_tables,
)


def to_tuples(rows: list[dict]) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


def parse_strict_json(text: str) -> dict:
    return json.loads(text, parse_constant=pytest.fail)


@pytest.mark.parametrize(
    "name",
    [
        "master_log_replay",
        "master_log_backfill_merge",
        "legacy_label_backfill",
        "daily_summary_upsert",
        "lake_compaction",
        "lake_drill_through",
        "ticks_to_cargo_status",
    ],
)
def test_rerun_is_idempotent(spark, odd_dir, tmp_path, name):
    get_all_jobs()[name](spark, odd_dir, str(tmp_path))
    assert_matches_job_sql(
        get_all_jobs()[name](spark, odd_dir, str(tmp_path)), name, odd_dir
    )


@pytest.mark.parametrize("table", reports.REPORT_TABLES)
def test_rebuild_overwrites_table_unless_archive_is_empty(
    spark, odd_dir, small_fleet_dir, empty_dir, tmp_path, table
):
    for data_dir in (odd_dir, small_fleet_dir, empty_dir):
        get_all_jobs()[f"{table}_rebuild"](spark, data_dir, str(tmp_path))
    assert_matches_job_sql(
        read_output_table(spark, tmp_path / table), f"{table}_rebuild", small_fleet_dir
    )


def test_report_refresh_writes_every_page(spark, odd_dir, tmp_path):
    reports.bi_report_refresh(spark, odd_dir, str(tmp_path))
    for table in reports.REPORT_TABLES:
        assert_matches_job_sql(
            read_output_table(spark, tmp_path / table), f"{table}_rebuild", odd_dir
        )
    for page in ("device_risk_summary", "map_bubbles"):
        assert_matches_job_sql(read_output_table(spark, tmp_path / page), page, odd_dir)


def test_report_kpis_with_three_of_five_trucks_spoiled(spark, tmp_path):
    trucks = [
        {"temp_c": 8.1},
        {"ml_shock_prediction": "True"},
        {"temp_c": 24.0},
        {"temp_c": 8.0},
        {"temp_c": math.nan},
    ]
    rows = readings(
        *(
            {**truck, "device_id": f"truck_{index}"}
            for index, truck in enumerate(trucks)
        )
    )
    assert_rows_equal(
        reports.bi_report_refresh(spark, write_tables(tmp_path, telemetry=rows)),
        [(5, 3, 2, 150000.0, 60.0, 0.0)],
    )


def test_dashboard_refresh_writes_every_widget(spark, odd_dir, tmp_path):
    dashboard.dashboard_refresh(spark, odd_dir, str(tmp_path))
    widgets = (
        "live_gps_ticker",
        "temperature_timeline",
        "road_surface_mix",
        "critical_alert_log",
        "prescriptive_actions",
    )
    for widget in widgets:
        assert_matches_job_sql(
            read_output_table(spark, tmp_path / widget), widget, odd_dir
        )
    forecast_df = forecasts.fleet_thermal_forecast(spark, odd_dir)
    assert_rows_equal(
        read_output_table(spark, tmp_path / "fleet_thermal_forecast"),
        collect_rows(forecast_df),
    )


@pytest.mark.parametrize(
    "name", ["dashboard_refresh", "live_gps_ticker", "location_log_normalize"]
)
def test_missing_inputs_read_as_empty(spark, empty_dir, tmp_path, name):
    assert_matches_job_sql(
        get_all_jobs()[name](spark, str(tmp_path / "nothing")), name, empty_dir
    )


def test_gps_ticker_is_sorted_by_device_id(spark, odd_dir):
    device_ids = [
        row.device_id for row in dashboard.live_gps_ticker(spark, odd_dir).collect()
    ]
    assert device_ids == sorted(
        device_ids, key=lambda device_id: (device_id is not None, device_id)
    )


def test_csv_export_overwrites_previous_export_and_round_trips(
    spark, odd_dir, small_fleet_dir, tmp_path
):
    reports.bi_csv_export(spark, small_fleet_dir, str(tmp_path))
    reports.bi_csv_export(spark, odd_dir, str(tmp_path))
    table_schemas = {"telemetry": schemas.TELEMETRY, **reports.REPORT_TABLES}
    reader = spark.read.options(**CSV.read_options)
    exports = {
        name: reader.csv(str(tmp_path / "csv_export" / name), table_schemas[name])
        for name in table_schemas
    }
    assert_rows_equal(
        exports["telemetry"],
        to_tuples(read_input_rows(odd_dir, "telemetry")),
        tolerance=0,
    )
    for table in reports.REPORT_TABLES:
        assert_matches_job_sql(exports[table], f"{table}_rebuild", odd_dir)
    for name, schema in table_schemas.items():
        headers = {
            file.read_text().partition("\n")[0]
            for file in tmp_path.glob(f"csv_export/{name}/**/*.csv")
        }
        assert headers == {",".join(schema.names)}


def test_backfilled_documents_match_source_rows(spark, data_dir, tmp_path, caplog):
    expected = {
        row.pop("reading_id"): {
            key: (
                None if isinstance(value, float) and not math.isfinite(value) else value
            )
            for key, value in row.items()
        }
        for row in read_input_rows(data_dir, "telemetry")
    }
    archive.document_store_backfill(spark, data_dir, str(tmp_path))
    with caplog.at_level(logging.INFO, "frostline"):
        documents = collect_rows(
            archive.document_store_backfill(spark, data_dir, str(tmp_path))
        )
    assert len(documents) == len(expected)
    assert {
        reading_id: parse_strict_json(text) for reading_id, text in documents
    } == expected
    assert caplog.messages == [f"wrote {len(expected)} documents"]

    store_dir = tmp_path / "document_store"
    assert store_dir.exists() == bool(expected)
    if expected:
        assert_rows_equal(
            spark.read.text(str(store_dir)), [(text,) for _, text in documents]
        )


def test_published_payloads_match_tick_values(spark, odd_dir, tmp_path):
    edge.edge_scoring_replay(spark, odd_dir, str(tmp_path))
    for row in read_output_table(spark, tmp_path / "published_messages").collect():
        message = parse_strict_json(row.payload)
        assert list(message) == schemas.STAGING.names[:-1]
        assert all(
            message[key] == row[key]
            for key in ("device_id", "temp_c", "timestamp", *edge.LABEL_COLS)
        )


def test_output_tables_preserve_all_columns(spark, odd_dir, tmp_path):
    for job in (
        archive.telemetry_clean,
        archive.reading_deduplication,
        edge.legacy_label_backfill,
    ):
        job(spark, odd_dir, str(tmp_path))
    raw_by_id = {
        row[0]: row for row in to_tuples(read_input_rows(odd_dir, "telemetry"))
    }
    cleaned_df = (
        read_output_table(spark, tmp_path / "telemetry_clean")
        .drop("temp_c")
        .withColumnRenamed("raw_temp_c", "temp_c")
    )
    assert_rows_equal(cleaned_df.select(*schemas.TELEMETRY.names), raw_by_id.values())
    deduplicated_rows = collect_rows(
        read_output_table(spark, tmp_path / "distinct_readings").select(
            *schemas.TELEMETRY.names
        )
    )
    assert_rows_equal(
        deduplicated_rows, [raw_by_id[row[0]] for row in deduplicated_rows]
    )
    assert (
        read_output_table(spark, tmp_path / "migrated_readings").schema
        == schemas.STAGING
    )


def test_every_line_is_accepted_or_quarantined(spark, odd_dir, tmp_path):
    rejected_df = intake.staging_quarantine(spark, odd_dir, str(tmp_path))
    file_counts_df = read_output_table(spark, tmp_path / "staging_file_counts")
    input_counts_df = (
        read_table(spark, odd_dir, "staging_lines").groupBy("file_id").count()
    )
    assert_rows_equal(
        file_counts_df.selectExpr("file_id", "accepted_count + rejected_count"),
        collect_rows(input_counts_df),
    )
    assert_rows_equal(
        file_counts_df.select("file_id", "rejected_count"),
        collect_rows(rejected_df.groupBy("file_id").count()),
    )

    restored_df = master_log.master_log_replay(spark, odd_dir, str(tmp_path)).select(
        "line_id"
    )
    quarantined_df = read_output_table(
        spark, tmp_path / "master_log_quarantine"
    ).select("line_id")
    assert_rows_equal(
        restored_df.union(quarantined_df),
        [(row["line_id"],) for row in read_input_rows(odd_dir, "master_log_lines")],
    )


def test_upsert_resumes_after_interruption_with_new_archive_rows(
    spark, odd_dir, tmp_path
):
    rows = odd_tables.build()["telemetry"]
    data_dir = write_tables(
        tmp_path / "in",
        telemetry=[row for row in rows if row["processed_at"] < "2025-05-12T14"],
    )
    summary_table = loads.get_daily_summary_table(spark, str(tmp_path / "out"))
    with stop_after_writes(3):
        loads.daily_summary_upsert(spark, data_dir, str(tmp_path / "out"))
    assert summary_table.next_batch_id() == 2

    write_tables(
        tmp_path / "in",
        telemetry=[row for row in rows if row["processed_at"] >= "2025-05-12T14"],
    )
    assert_matches_job_sql(
        loads.daily_summary_upsert(spark, data_dir, str(tmp_path / "out")),
        "daily_summary_upsert",
        odd_dir,
    )
    assert summary_table.next_batch_id() == 6

    rows_before_replay = collect_rows(summary_table.read())
    loads.apply_load(summary_table, 1, read_table(spark, data_dir, "telemetry"))
    assert_rows_equal(summary_table.read(), rows_before_replay, tolerance=0)


@pytest.mark.parametrize("name", ["daily_summary_upsert", "lake_compaction"])
def test_incremental_load_includes_late_rows_and_skips_loaded_files(
    spark, tmp_path, name
):
    initial_rows = readings(
        {"processed_at": "2025-05-12T12:00:10"}, {"processed_at": "2025-05-12T12:00:40"}
    )
    late_rows = readings(
        {"temp_c": 20.0, "processed_at": "2025-05-12T12:00:40"},
        {"processed_at": "2025-05-11"},
        first_id=3,
    )
    data_dir = write_tables(tmp_path / "in a folder", telemetry=initial_rows)
    get_all_jobs()[name](spark, data_dir, str(tmp_path / "out"))

    (loaded_file,) = tmp_path.glob("in a folder/*/*.parquet")
    file_stat = loaded_file.stat()
    # Corrupt the file but preserve its size and mtime, so it looks unchanged and any reread fails.
    loaded_file.write_bytes(bytes(file_stat.st_size))
    os.utime(loaded_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    write_tables(tmp_path / "in a folder", telemetry=late_rows)
    result = get_all_jobs()[name](spark, data_dir, str(tmp_path / "out"))
    assert_matches_job_sql(
        result, name, write_tables(tmp_path / "all", telemetry=initial_rows + late_rows)
    )


@pytest.mark.parametrize("name", ["daily_summary_upsert", "lake_compaction"])
def test_rewritten_archive_is_reloaded(spark, tmp_path, name):
    data_dir = write_tables(tmp_path / "in", telemetry=readings({}))
    get_all_jobs()[name](spark, data_dir, str(tmp_path / "out"), loads=1)
    write_tables(tmp_path / "longer", telemetry=readings({}, {"temp_c": 20.0}))
    relative_path = "telemetry.parquet/0000.parquet"
    (tmp_path / "in" / relative_path).write_bytes(
        (tmp_path / "longer" / relative_path).read_bytes()
    )
    assert_matches_job_sql(
        get_all_jobs()[name](spark, data_dir, str(tmp_path / "out"), loads=1),
        name,
        data_dir,
    )


def test_backfill_merge_includes_rows_archived_since_previous_run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", telemetry=readings({}), master_log_lines=[]
    )
    master_log.master_log_backfill_merge(spark, data_dir, str(tmp_path / "out"))
    line = {
        "line_id": 1,
        "file_id": 1,
        "line": f"a,99,50,false,Smooth,false,47,8,{NOON_EPOCH_SECONDS + 20},x,y",
    }
    write_tables(
        tmp_path / "in", telemetry=readings({}, first_id=2), master_log_lines=[line]
    )
    assert_rows_equal(
        master_log.master_log_backfill_merge(spark, data_dir, str(tmp_path / "out")),
        [
            ("telemetry", 1, "a", NOON_EPOCH_SECONDS + 10, 4.0),
            ("telemetry", 2, "a", NOON_EPOCH_SECONDS + 20, 4.0),
        ],
    )


def test_compaction_skips_large_files(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(lake_settings, "LARGE_FILE_BYTES", 15_000)
    telemetry_df = read_table(spark, odd_dir, "telemetry")
    lake = Lake(spark, str(tmp_path), buckets=1)
    lake.append(0, telemetry_df.filter("reading_id > 20"))
    lake.append(1, telemetry_df.filter("reading_id < 0"))
    lake.append(2, telemetry_df.filter("reading_id BETWEEN 0 AND 20"))
    loads.compact_lake(lake)
    assert lake.parts() == [(0, 0), (1, 2)]
    assert lake.read().count() == telemetry_df.count()


def test_compaction_preserves_rows_and_reduces_file_count_after_interruption(
    spark, odd_dir, tmp_path
):
    telemetry_df = read_table(spark, odd_dir, "telemetry")
    expected = to_tuples(read_input_rows(odd_dir, "telemetry"))
    lake = Lake(spark, str(tmp_path))
    for batch_id in range(3):
        lake.append(batch_id, telemetry_df.filter(f"pmod(reading_id, 3) = {batch_id}"))
    with stop_after_writes(0):
        loads.compact_lake(lake)
    assert_rows_equal(lake.read(), expected, tolerance=0)

    file_count_before, file_count_after = loads.compact_lake(lake)
    assert file_count_after < file_count_before
    assert file_count_after == len(list(tmp_path.glob("part=*/**/*.parquet")))
    assert_rows_equal(lake.read(), expected, tolerance=0)


@pytest.mark.parametrize("device_id", ["hot", "", "007", "b/1", None])
def test_read_device_scans_one_bucket_per_part(spark, odd_dir, tmp_path, device_id):
    telemetry_df = read_table(spark, odd_dir, "telemetry")
    for batch_id, num_buckets in enumerate((4, 7)):
        Lake(spark, str(tmp_path), num_buckets).append(
            batch_id, telemetry_df.filter(f"pmod(reading_id, 2) = {batch_id}")
        )
    device_df = Lake(spark, str(tmp_path)).read_device(device_id)
    assert_rows_equal(
        device_df,
        to_tuples(
            [
                row
                for row in read_input_rows(odd_dir, "telemetry")
                if row["device_id"] == device_id
            ]
        ),
    )
    scan = device_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 2
