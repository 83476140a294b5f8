"""The archive worker, which writes staged readings to four sinks and updates the report tables.

The archive table is written first, and the secondary sinks replicate batches from it. An unavailable sink therefore
doesn't block the pipeline: its failure is recorded, and missed batches are backfilled once it recovers. Only an archive
failure stops the worker, after the batch has been sent to the other sinks; the batch is then replayed on restart.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.catalog import job
from frostline.functions.times import parse_iso_timestamp, format_iso_timestamp
from frostline.session import cached, resolve_output_dir, run_concurrently
from frostline.sources import lines, schemas
from frostline.sources.connectors import ConnectorSink, Sink
from frostline.sources.files import CSV, JSON_LINES
from frostline.sources.inputs import (
    assign_row_ids,
    read_table,
    stream_log,
    stream_table,
)
from frostline.sources.lake import NUM_DEVICE_BUCKETS, Lake
from frostline.sources.messages import TOPIC_FILTER, matches_topic, staged_to_readings
from frostline.sources.tables import LogTable, Table, create_literal_df
from frostline.streaming.bridge import Bridge
from frostline.streaming.reports import LiveReport
from frostline.streaming.runner import (
    BatchHandler,
    TriggerConfig,
    Stream,
    run_stream_stages,
    await_any_termination,
)

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = (
    "line_id bigint, file_id bigint, reason string, field_count int, line string"
)
FAILURES_SCHEMA = "output string, batch_id bigint, error string, failed_at timestamp"
RESTORES_SCHEMA = "restored_rows bigint, unreadable_lines bigint"


class ArchiveWorker:
    """Manages the worker's tables in one output directory and writes each batch to them."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        extra_sinks: Mapping[str, Sink] | None = None,
        buckets: int = NUM_DEVICE_BUCKETS,
    ):
        """``extra_sinks`` add to the default sinks or override them by name. New sinks are fully backfilled."""
        self.spark = spark
        self.archive = LogTable(spark, f"{output_dir}/telemetry", schemas.TELEMETRY)
        self.copies: dict[str, Sink] = {
            "master_csv": LogTable(
                spark, f"{output_dir}/master_csv", schemas.TELEMETRY, CSV
            ),
            "documents": LogTable(
                spark, f"{output_dir}/documents", schemas.TELEMETRY, JSON_LINES
            ),
            "lake": Lake(spark, f"{output_dir}/lake", buckets),
            **(extra_sinks or {}),
        }
        self.quarantine = Table(
            spark, f"{output_dir}/staging_quarantine", QUARANTINE_SCHEMA
        )
        self.failures = Table(spark, f"{output_dir}/output_failures", FAILURES_SCHEMA)
        self.restores = Table(spark, f"{output_dir}/restores", RESTORES_SCHEMA)
        self.report = LiveReport(spark, f"{output_dir}/report")

    @property
    def outputs(self) -> dict[str, Sink]:
        """All sinks by name, starting with the archive."""
        return {"telemetry": self.archive, **self.copies}

    def start_on_lines(
        self, staging_lines: DataFrame, pace: TriggerConfig
    ) -> StreamingQuery:
        """Start a query on a stream of raw staging lines, quarantining invalid ones."""
        return self._start(
            lines.parse_staging(staging_lines), self._archive_lines, pace
        )

    def start_on_staging_log(
        self, staged: DataFrame, pace: TriggerConfig
    ) -> StreamingQuery:
        """Start a query on the bridge's staging log stream, whose rows are already typed."""
        return self._start(staged_to_readings(staged), self.archive_batch, pace)

    def start_on_folder(self, data_dir: str, pace: TriggerConfig) -> StreamingQuery:
        """Start a query on existing and new data in ``data_dir``: ``staging_lines`` and a bridge's staging log."""
        parsed = lines.parse_staging(
            stream_table(
                self.spark, data_dir, "staging_lines", pace.max_files_per_batch
            )
        )
        staged = staged_to_readings(
            stream_log(
                Bridge(self.spark, data_dir).staging_log, pace.max_files_per_batch
            )
        )
        stream_df = parsed.unionByName(
            staged.withColumnRenamed("reading_id", "line_id"), allowMissingColumns=True
        )
        return self._start(stream_df, self._archive_lines, pace)

    def archive_batch(self, batch_id: int, readings: DataFrame) -> None:
        """Write a batch of readings with ``processed_at`` set to all sinks and update the report tables."""
        try:
            self.archive.append(batch_id, readings)
        except Exception as error:
            self._report_failure("telemetry", batch_id, error)
            run_concurrently(
                self.spark,
                *(
                    partial(self._deliver, name, {batch_id: readings})
                    for name in self.copies
                ),
            )
            raise
        archived = self.archive.read_batch(batch_id)
        row_count, *_ = run_concurrently(
            self.spark,
            archived.count,
            self.catch_up,
            partial(self.report.add_readings, batch_id, archived),
        )
        log.info("batch %d: archived %d rows", batch_id, row_count)

    def catch_up(self) -> None:
        """Backfill each secondary sink with the archived batches it is missing."""
        run_concurrently(
            self.spark, *(partial(self._deliver, name, {}) for name in self.copies)
        )

    def audit(self, staging_lines: DataFrame) -> DataFrame:
        """Count rows and distinct lines per sink and staging file for reconciliation; all sinks should agree."""
        sink_dfs = (
            sink.read().select(
                F.lit(name).alias("sink"), F.col("reading_id").alias("line_id")
            )
            for name, sink in self.outputs.items()
        )
        joined = reduce(DataFrame.union, sink_dfs).join(
            staging_lines.select("line_id", "file_id"), "line_id", "left"
        )
        return joined.groupBy("sink", "file_id").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("line_id").alias("distinct_lines"),
        )

    def _start(
        self, stream_df: DataFrame, handler: BatchHandler, pace: TriggerConfig
    ) -> StreamingQuery:
        self.catch_up()
        # current_timestamp() is checkpointed per batch, so a replayed batch gets the same processed_at in every sink.
        timestamped = stream_df.withColumn(
            "processed_at",
            F.rtrim(format_iso_timestamp(F.current_timestamp()), F.lit("Z")),
        )
        tables = [self.archive, self.quarantine, *self.report.tables]
        return Stream(
            timestamped, handler, tables, first_batch=self.restores.next_batch_id()
        ).start(pace)

    def _archive_lines(self, batch_id: int, batch_df: DataFrame) -> None:
        with cached(
            assign_row_ids(batch_df, schemas.INPUTS["staging_lines"], batch_id)
        ) as parsed:
            readings = lines.filter_valid_lines(parsed).withColumnRenamed(
                "line_id", "reading_id"
            )
            run_concurrently(
                self.spark,
                partial(self.archive_batch, batch_id, readings),
                partial(self.quarantine.append, batch_id, lines.rejected(parsed)),
            )

    def _deliver(self, sink_name: str, unarchived: dict[int, DataFrame]) -> None:
        """Append a sink's missing archived batches in order, followed by the batches in ``unarchived``."""
        sink = self.copies[sink_name]
        next_archive_batch_id = self.archive.next_batch_id()
        batch_id = max(unarchived, default=next_archive_batch_id - 1)
        try:
            for batch_id in filter(
                self.archive.holds, range(sink.next_batch_id(), next_archive_batch_id)
            ):
                if isinstance(sink, Table):
                    sink.tidy(batch_id)
                sink.append(batch_id, self.archive.read_batch(batch_id))
            for batch_id, readings in unarchived.items():
                sink.append(batch_id, readings)
        except Exception as error:
            self._report_failure(sink_name, batch_id, error)

    def _report_failure(self, sink_name: str, batch_id: int, error: Exception) -> None:
        log.error("output %s failed on batch %d: %s", sink_name, batch_id, error)
        failure = (sink_name, batch_id, str(error), F.current_timestamp())
        self.failures.add(
            create_literal_df(self.spark, self.failures.schema, [failure])
        )


@job
def archive_worker_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = NUM_DEVICE_BUCKETS,
    document_source: str | None = None,
    document_options: str = "{}",
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Run the archive worker: validate and timestamp staged readings, append them to four sinks and refresh the report.

    Reads staging lines, plus the staging log if ``data_dir`` is a bridge's output directory. The sinks are the
    ``telemetry`` archive, the ``master_csv`` log, the JSON ``documents`` and the ``lake``, which is compacted as it
    grows. If ``document_source`` is set, documents are written to that Spark data source instead. Returns the archived
    rows, identified by ``line_id``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    external_sinks = {}
    if document_source:
        options = json.loads(document_options)
        external_sinks["documents"] = ConnectorSink(
            spark, f"{base_dir}/documents_delivered", document_source, options
        )
    worker = ArchiveWorker(spark, base_dir, external_sinks, buckets)
    await_any_termination(worker.start_on_folder(data_dir, pace))
    return (
        worker.archive.read()
        .withColumnRenamed("reading_id", "line_id")
        .drop("processed_at")
    )


def trace_message_outcomes(
    messages: DataFrame, quarantine: DataFrame, archive: DataFrame, topic_filter: str
) -> DataFrame:
    """Return each message's processing outcome and archived values. In-flight messages are marked ``pending``."""
    value_cols = (
        "device_id",
        "temp_c",
        "timestamp",
        "ml_shock_prediction",
        "ml_road_surface",
        "ml_spoilage_risk",
    )
    archived = archive.select(
        F.col("reading_id").alias("message_id"),
        F.lit("archived").alias("outcome"),
        *value_cols,
    )
    rejected = quarantine.select("message_id", F.lit("quarantined").alias("outcome"))
    joined = messages.join(
        archived.unionByName(rejected, allowMissingColumns=True), "message_id", "left"
    )
    unmatched_outcome = F.when(matches_topic(topic_filter), "pending").otherwise(
        "off_topic"
    )
    return joined.select(
        "message_id",
        F.coalesce("outcome", unmatched_outcome).alias("outcome"),
        *value_cols,
    )


@job
def bridge_worker_handover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic_filter: str = TOPIC_FILTER,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Run the bridge and worker, connected only by the staging log, and return the outcome of every broker message.

    They write to the ``bridge`` and ``worker`` subdirectories, from which their standalone jobs can resume at any time.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    bridge = Bridge(spark, f"{base_dir}/bridge")
    worker = ArchiveWorker(spark, f"{base_dir}/worker")
    messages = stream_table(
        spark, data_dir, "broker_messages", pace.max_files_per_batch
    )
    run_stream_stages(
        pace,
        lambda: bridge.start(messages, pace, topic_filter),
        lambda: worker.start_on_folder(f"{base_dir}/bridge", pace),
    )
    all_messages = read_table(spark, data_dir, "broker_messages", missing_ok=True)
    return trace_message_outcomes(
        all_messages, bridge.quarantine.read(), worker.archive.read(), topic_filter
    )


@job
def messages_to_status_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic_filter: str = TOPIC_FILTER,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Run the bridge and worker in one directory to derive each truck's cargo status from all message formats.

    They run as separate queries with their own checkpoints, so each can stop and resume independently.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    bridge = Bridge(spark, base_dir)
    worker = ArchiveWorker(spark, base_dir)
    messages = stream_table(
        spark, data_dir, "broker_messages", pace.max_files_per_batch
    )
    staged = stream_log(bridge.staging_log, pace.max_files_per_batch)
    run_stream_stages(
        pace,
        lambda: bridge.start(messages, pace, topic_filter, all_dialects=True),
        lambda: worker.start_on_staging_log(staged, pace),
    )
    return worker.report.read().select(
        "device_id",
        "reading_count",
        "avg_temp",
        "max_temp",
        "total_shocks",
        parse_iso_timestamp("last_seen").alias("last_seen"),
        "status",
        "financial_loss",
    )
