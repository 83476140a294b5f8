"""Incremental updates to the two report tables, without rescanning the archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from frostline.catalog import job
from frostline.operators.device_totals import (
    TOTALS_SCHEMA,
    compute_device_metrics,
    device_totals,
    merge_totals,
)
from frostline.session import resolve_output_dir, run_concurrently
from frostline.sources.inputs import stream_table
from frostline.sources.schemas import DEVICE_STATISTICS, SPOILAGE_RESULTS
from frostline.sources.tables import UpsertTable
from frostline.streaming.runner import TriggerConfig, Stream


class LiveReport:
    """Maintains ``device_statistics`` and ``spoilage_results``, upserting only the trucks in each batch."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.totals = UpsertTable(
            spark, f"{base_dir}/device_totals", TOTALS_SCHEMA, keys=["device_id"]
        )
        self.statistics = UpsertTable(
            spark,
            f"{base_dir}/device_statistics",
            DEVICE_STATISTICS,
            keys=["device_id"],
        )
        self.results = UpsertTable(
            spark, f"{base_dir}/spoilage_results", SPOILAGE_RESULTS, keys=["device_id"]
        )
        self.tables = [self.totals, self.statistics, self.results]

    def update(self, batch_id: int, totals: DataFrame) -> None:
        """Upsert both tables from the running totals of the trucks in a batch."""
        self.totals.upsert(batch_id, totals)
        device_metrics = compute_device_metrics(self.totals.read_batch(batch_id))
        upserts = (
            partial(table.upsert, batch_id, device_metrics)
            for table in (self.statistics, self.results)
        )
        run_concurrently(self.spark, *upserts)

    def add_readings(self, batch_id: int, readings: DataFrame) -> None:
        """Merge a batch of readings with the stored totals and upsert both tables. Intended for stateless streams."""
        previous_totals = self.totals.read_matching(
            readings, ["device_id"], before=batch_id
        )
        self.update(batch_id, merge_totals(previous_totals, device_totals(readings)))

    def read(self) -> DataFrame:
        """Return both tables joined on ``device_id``, as expected by the report's pages and measures."""
        return self.statistics.read().join(self.results.read(), "device_id")


@job
def stream_device_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update both report tables in ``live_report`` as readings arrive, and return their main columns."""
    base_dir = resolve_output_dir(spark, output_dir)
    report = LiveReport(spark, f"{base_dir}/live_report")
    totals = device_totals(
        stream_table(spark, data_dir, "telemetry", pace.max_files_per_batch)
    )
    Stream(totals, report.update, report.tables, mode="update", stateful=True).run(pace)
    return report.read().select(
        "device_id",
        "reading_count",
        "avg_temp",
        "temp_variance",
        "max_temp",
        "shock_events",
        "avg_latitude",
        "avg_longitude",
        "last_seen",
        "status",
        "financial_loss",
    )
