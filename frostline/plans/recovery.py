"""Restore all archive worker outputs using only the worker's CSV log."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions.numbers import count_where
from frostline.plans.master_log import read_worker_log
from frostline.session import resolve_output_dir, run_concurrently
from frostline.sources.lake import NUM_DEVICE_BUCKETS
from frostline.sources.lines import filter_valid_lines, rejected
from frostline.sources.tables import LogTable, create_literal_df, publish_table
from frostline.streaming.worker import ArchiveWorker

log = logging.getLogger(__name__)


def reconcile_output_counts(worker: ArchiveWorker) -> DataFrame:
    """Return each truck's report status and its archive, document and lake row counts, which must match."""
    output_by_count_col = {
        "archive_rows": "telemetry",
        "document_rows": "documents",
        "lake_rows": "lake",
    }
    output_dfs = (
        worker.outputs[name]
        .read()
        .select("device_id", "timestamp", F.lit(name).alias("output"))
        for name in output_by_count_col.values()
    )
    output = F.col("output")
    counts = (
        reduce(DataFrame.union, output_dfs)
        .groupBy("device_id")
        .agg(
            *(
                count_where(output == name).alias(column)
                for column, name in output_by_count_col.items()
            ),
            count_where((output == "telemetry") & F.isnull("timestamp")).alias(
                "untimed_rows"
            ),
        )
    )
    spoilage_results = worker.report.results.read().select(
        "device_id", "max_temp", "total_shocks", "status"
    )
    return counts.join(spoilage_results, "device_id", "left")


@job
def archive_restore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = NUM_DEVICE_BUCKETS,
) -> DataFrame:
    """Restore the archive, documents, lake and report from ``master_csv``, and return reconciliation counts.

    Row IDs and timestamps are preserved. Reruns are incremental and add only new log records. Malformed records are
    written to ``master_log_quarantine``, and the restored and quarantined row counts to ``restores``. A worker can
    then resume from the new output directory.
    """
    output_path = resolve_output_dir(spark, output_dir)
    worker = ArchiveWorker(spark, output_path, buckets=buckets)
    source = LogTable(spark, f"{data_dir}/master_csv")
    if worker.archive.folder.has("_progress"):
        raise FileExistsError(
            f"a worker has run in {output_path}; restore into another folder"
        )
    if not source.folder.has():
        raise FileNotFoundError(f"no log master_csv in {data_dir}")

    if (
        incomplete_batch_id := worker.archive.next_batch_id() - 1
    ) >= worker.restores.next_batch_id():
        worker.archive_batch(
            incomplete_batch_id, worker.archive.read_batch(incomplete_batch_id)
        )
    parsed = read_worker_log(spark, source.folder.path)
    readings = filter_valid_lines(parsed).withColumnRenamed("line_id", "reading_id")
    missing_readings = readings.join(
        worker.archive.read().select("reading_id"), "reading_id", "left_anti"
    )
    # Write all rows as one batch with the log's last batch ID so the worker resumes numbering from there.
    batch_id = max(source.next_batch_id(), worker.archive.next_batch_id(), 1) - 1
    if worker.archive.holds(batch_id) and not missing_readings.isEmpty():
        batch_id += 1
    _, quarantined_count = run_concurrently(
        spark,
        lambda: worker.archive_batch(batch_id, missing_readings),
        lambda: publish_table(
            rejected(parsed), "master_log_quarantine", output_path
        ).count(),
    )
    row_counts = (worker.archive.read().count(), quarantined_count)
    worker.restores.replace(
        create_literal_df(spark, worker.restores.schema, [row_counts]), batch_id
    )
    log.info("restored %d rows; %d log lines were unreadable", *row_counts)
    return reconcile_output_counts(worker)
