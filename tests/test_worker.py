"""Tests for the archive worker's four outputs, report tables, and failure recovery."""

from __future__ import annotations

import datetime
import json
import logging
import time

import pytest
from pyspark.errors import StreamingQueryException

from frostline.plans import dashboard, master_log, recovery, reports
from frostline.sources import tables
from frostline.sources.connectors import ConnectorSink
from frostline.sources.inputs import stream_table
from frostline.streaming.bridge import bridge_ingest_stream
from frostline.streaming.runner import TriggerConfig, await_any_termination
from frostline.streaming.worker import ArchiveWorker, archive_worker_stream
from tests import odd_tables
from tests.support import (
    assert_matches_job_sql,
    assert_rows_equal,
    collect_rows,
    stop_after_writes,
    write_tables,
)


@pytest.fixture
def three_files(tmp_path) -> str:
    for file_index in range(3):
        write_tables(
            tmp_path / "in",
            staging_lines=odd_tables.build()["staging_lines"][file_index::3],
        )
    return str(tmp_path / "in")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "out")


def run(worker: ArchiveWorker, data_dir: str) -> ArchiveWorker:
    await_any_termination(
        worker.start_on_lines(
            stream_table(worker.spark, data_dir, "staging_lines", 1), TriggerConfig()
        )
    )
    return worker


def inject_output_failure(
    worker: ArchiveWorker, output_name: str, from_batch: int
) -> ArchiveWorker:
    output = worker.outputs[output_name]
    original_append = output.append

    def append_or_fail(batch_id, batch_df):
        if batch_id >= from_batch:
            raise ConnectionError("unavailable")
        return original_append(batch_id, batch_df)

    output.append = append_or_fail
    return worker


def assert_outputs_consistent(spark, output_dir: str, odd_dir: str) -> None:
    worker = ArchiveWorker(spark, output_dir)
    archive_df = worker.archive.read()
    lines_df = archive_df.withColumnRenamed("reading_id", "line_id").drop(
        "processed_at"
    )
    assert_matches_job_sql(lines_df, "archive_worker_stream", odd_dir)
    assert_matches_job_sql(worker.quarantine.read(), "staging_quarantine", odd_dir)
    for output in worker.copies.values():
        assert_rows_equal(output.read(), collect_rows(archive_df), tolerance=0)
    assert_rows_equal(
        worker.report.statistics.read(),
        collect_rows(reports.device_statistics_rebuild(spark, output_dir)),
    )
    assert_rows_equal(
        worker.report.results.read(),
        collect_rows(reports.spoilage_results_rebuild(spark, output_dir)),
    )


def test_each_batch_is_timestamped_logged_and_written_to_all_outputs(
    spark, three_files, output_dir, odd_dir, caplog, tmp_path
):
    started_at = datetime.datetime.now(datetime.UTC).replace(tzinfo=None, microsecond=0)
    with caplog.at_level(logging.INFO, "frostline"):
        worker = run(ArchiveWorker(spark, output_dir), three_files)
    assert_outputs_consistent(spark, output_dir, odd_dir)

    timestamp_counts = sorted(
        collect_rows(worker.archive.read().groupBy("processed_at").count())
    )
    assert caplog.messages == [
        f"batch {batch_id}: archived {count} rows"
        for batch_id, (_, count) in enumerate(timestamp_counts)
    ]
    assert len(timestamp_counts) == 3
    assert (
        0
        <= (
            datetime.datetime.fromisoformat(timestamp_counts[0][0]) - started_at
        ).total_seconds()
        < 600
    )
    assert {
        file.read_text()[:21] for file in tmp_path.glob("out/master_csv/**/*.csv")
    } == {"reading_id,device_id,"}


def test_failed_output_does_not_block_others_and_catches_up_on_restart(
    spark, three_files, output_dir, odd_dir
):
    worker = run(
        inject_output_failure(
            ArchiveWorker(spark, output_dir), "documents", from_batch=1
        ),
        three_files,
    )
    next_batch_ids = {
        name: output.next_batch_id() for name, output in worker.outputs.items()
    }
    assert next_batch_ids == {
        "telemetry": 3,
        "master_csv": 3,
        "documents": 1,
        "lake": 3,
    }
    assert set(collect_rows(worker.failures.read().drop("failed_at"))) == {
        ("documents", 1, "unavailable")
    }

    run(ArchiveWorker(spark, output_dir), three_files)
    assert_outputs_consistent(spark, output_dir, odd_dir)


def test_archive_failure_stops_worker_after_other_outputs_receive_batch(
    spark, three_files, output_dir, odd_dir
):
    worker = inject_output_failure(
        ArchiveWorker(spark, output_dir), "telemetry", from_batch=1
    )
    with pytest.raises(StreamingQueryException, match="unavailable"):
        run(worker, three_files)
    next_batch_ids = {
        name: output.next_batch_id() for name, output in worker.outputs.items()
    }
    assert next_batch_ids == {
        "telemetry": 1,
        "master_csv": 2,
        "documents": 2,
        "lake": 2,
    }
    assert_rows_equal(
        worker.failures.read().drop("failed_at"), [("telemetry", 1, "unavailable")]
    )

    run(ArchiveWorker(spark, output_dir), three_files)
    assert_outputs_consistent(spark, output_dir, odd_dir)


def test_new_output_is_backfilled_exactly_once(
    spark, three_files, output_dir, tmp_path
):
    archive_df = run(ArchiveWorker(spark, output_dir), three_files).archive.read()
    for _ in range(2):
        warehouse = ConnectorSink(
            spark,
            str(tmp_path / "progress"),
            "orc",
            {"path": str(tmp_path / "warehouse")},
        )
        run(ArchiveWorker(spark, output_dir, {"warehouse": warehouse}), three_files)
    assert not warehouse.append(1, archive_df)
    assert_rows_equal(warehouse.read(), collect_rows(archive_df), tolerance=0)


def test_worker_recovers_from_repeated_interruptions(
    spark, three_files, output_dir, odd_dir
):
    for write_limit in (3, 4, 5, 6):
        with stop_after_writes(write_limit):
            run(ArchiveWorker(spark, output_dir), three_files)
    run(ArchiveWorker(spark, output_dir), three_files)
    assert_outputs_consistent(spark, output_dir, odd_dir)


def test_follow_mode_ingests_staging_csv_files_into_dashboard(
    spark, tmp_path, output_dir
):
    staging_dir = tmp_path / "in" / "staging_lines.csv"
    line = "a,9.5,50,true,Smooth,false,47.1,8.2,1747051200,2025-05-12T12:00:00Z\n"
    worker = ArchiveWorker(spark, output_dir)
    trigger_config = TriggerConfig(follow=True, interval_seconds=0.2)
    query = worker.start_on_folder(str(tmp_path / "in"), trigger_config)
    try:
        time.sleep(0.5)
        assert query.isActive
        assert worker.archive.parts() == []
        staging_dir.mkdir(parents=True)
        for name in ("first.csv", "second.csv"):
            (staging_dir / f"_{name}").write_text(line + line + "cut,4\n")
            (staging_dir / f"_{name}").rename(staging_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()

    archive_df = archive_worker_stream(spark, str(tmp_path / "in"), output_dir)
    assert archive_df.select("line_id").distinct().count() == archive_df.count() == 4
    assert worker.quarantine.read().select("file_id").distinct().count() == 2
    overview = dashboard.dashboard_refresh(spark, output_dir).first()
    assert (overview.active_trucks, overview.located_trucks, overview.total_shocks) == (
        1,
        0,
        4,
    )


def test_worker_archives_records_staged_by_separate_bridge(spark, tmp_path, output_dir):
    messages = odd_tables.build()["broker_messages"]
    bridge_dir = str(tmp_path / "bridge")
    store_dir = tmp_path / "store"
    sink_options = {
        "document_source": "json",
        "document_options": json.dumps({"path": str(store_dir)}),
    }
    assert (
        archive_worker_stream(spark, bridge_dir, output_dir, **sink_options).count()
        == 0
    )
    for chunk in (messages[:200], messages[200:]):
        staged_df = bridge_ingest_stream(
            spark, write_tables(tmp_path / "in", broker_messages=chunk), bridge_dir
        )
        archive_df = archive_worker_stream(
            spark, bridge_dir, output_dir, **sink_options
        )
    assert_rows_equal(
        archive_df.select("line_id", "device_id"),
        collect_rows(staged_df.select("message_id", "device_id")),
    )
    assert (
        spark.read.json(str(store_dir)).count() == staged_df.count() > len(messages) / 2
    )


def test_lake_is_compacted_during_streaming(
    spark, three_files, output_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 2)
    archive_df = archive_worker_stream(
        spark,
        three_files,
        output_dir,
        buckets=2,
        pace=TriggerConfig(max_files_per_batch=1),
    )
    lake = ArchiveWorker(spark, output_dir).copies["lake"]
    assert lake.parts() == [(0, 1), (2, 2)]
    assert lake.read().count() == archive_df.count()
    assert all("buckets=2" in file for file in lake.read().inputFiles())


def test_worker_resumes_after_full_restore_from_master_log(
    spark, output_dir, odd_dir, tmp_path
):
    lines = odd_tables.build()["staging_lines"]
    restored_dir = str(tmp_path / "restored")
    for chunk in (lines[:200], lines[200:400]):
        write_tables(tmp_path / "in", staging_lines=chunk)
    archived_rows = collect_rows(
        run(ArchiveWorker(spark, output_dir), str(tmp_path / "in")).archive.read()
    )
    # Simulate a log file truncated mid-record.
    (tmp_path / "out" / "master_csv" / "cut.csv").write_text(
        "reading_id,device_id\n77,a,4.5\n"
    )
    assert_rows_equal(
        master_log.master_log_replay(spark, output_dir), archived_rows, tolerance=0
    )

    with stop_after_writes(3):
        recovery.archive_restore(spark, output_dir, restored_dir)
    for _ in range(2):
        recovery.archive_restore(spark, output_dir, restored_dir)
    restored_worker = ArchiveWorker(spark, restored_dir)
    assert_rows_equal(restored_worker.archive.read(), archived_rows, tolerance=0)
    assert_rows_equal(restored_worker.restores.read(), [(len(archived_rows), 1)])

    resumed_df = archive_worker_stream(
        spark, write_tables(tmp_path / "more", staging_lines=lines[400:]), restored_dir
    )
    assert_matches_job_sql(resumed_df, "archive_worker_stream", odd_dir)
    assert {output.read().count() for output in restored_worker.outputs.values()} == {
        resumed_df.count()
    }
    assert_rows_equal(
        restored_worker.report.results.read(),
        collect_rows(reports.spoilage_results_rebuild(spark, restored_dir)),
    )
