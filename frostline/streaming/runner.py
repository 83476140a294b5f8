"""Helpers for running streaming queries that write micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from frostline.session import is_local
from frostline.sources.tables import Table

BatchHandler = Callable[[int, DataFrame], object]

# Defaults unless set on the session: keep state in RocksDB instead of on the heap, with changelog checkpointing.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local filesystem, the default checkpoint file manager spawns several shell commands for every file rename.
LOCAL_STREAM_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query."""

    follow: bool = False
    """Keep running and wait for new files instead of stopping once the available files are processed."""
    interval_seconds: float = 30.0
    """The processing-time trigger interval in follow mode."""
    max_files_per_batch: int | None = None
    """The maximum number of files per micro-batch when processing a backlog."""


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and the ``handle(batch_id, batch_df)`` callback that writes each micro-batch to tables.

    On restart, Spark replays the unfinished batch with the same ID and rows. Tables skip batches they have already
    committed, so a handler that reads only their state from before its batch has exactly-once semantics.
    """

    rows: DataFrame
    handle: BatchHandler
    tables: Sequence[Table]
    """Tables to run maintenance on before each batch. The first is the primary output and stores the checkpoint."""
    mode: str = "append"
    stateful: bool = False
    """Whether the query uses Spark's state store."""
    first_batch: int = 0
    """The table batch ID of the stream's first micro-batch, for tables that already contain earlier batches."""

    def start(self, pace: TriggerConfig) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        trigger = (
            {"processingTime": f"{pace.interval_seconds} seconds"}
            if pace.follow
            else {"availableNow": True}
        )
        writer = (
            self.rows.writeStream.outputMode(self.mode)
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        with _apply_stream_settings(self.rows.sparkSession):
            return writer.start(
                checkpointLocation=f"{self.tables[0].folder.path}/_progress"
            )

    def run(self, pace: TriggerConfig) -> None:
        """Start the query and block until it terminates."""
        await_any_termination(self.start(pace))

    def _on_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        batch_id = self.first_batch + epoch_id
        for table in self.tables:
            table.tidy(batch_id)
        if self.stateful and self.tables[0].holds(batch_id):
            # The table will skip this replayed batch, but the state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        self.handle(batch_id, batch_df)


def await_any_termination(*queries: StreamingQuery) -> None:
    """Block until any query terminates or fails, then stop them all."""
    try:
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def run_stream_stages(
    pace: TriggerConfig, *stages: Callable[[], StreamingQuery]
) -> None:
    """Run chained streaming queries: concurrently in follow mode, otherwise sequentially to completion."""
    with ExitStack() as cleanup:
        queries = []
        for start_stage in stages:
            queries.append(start_stage())
            cleanup.callback(queries[-1].stop)
            if not pace.follow:
                await_any_termination(queries[-1])
        await_any_termination(*queries)


@contextmanager
def _apply_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults. A query copies the session config on start, so they can then be unset."""
    settings = dict(STREAM_SETTINGS)
    if is_local(spark):
        settings |= LOCAL_STREAM_SETTINGS | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
