"""Sinks for external systems, such as relational databases and document stores."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from frostline.sources.tables import Table, create_literal_df


class Sink(Protocol):
    """Output interface required by the archive worker. Every ``Table`` implements it."""

    def next_batch_id(self) -> int:
        """Return the ID of the next batch to write."""

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Append a batch unless it already exists. Return whether it was written."""

    def read(self) -> DataFrame:
        """Read all rows from the sink."""


class ConnectorSink:
    """Sink that writes through any Spark data source on the classpath, using caller-supplied options.

    The last committed batch ID is tracked in a small progress table. Delivery is at-least-once: a failure between the
    write and the progress update replays the batch, so the target should be configured to upsert on ``reading_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        progress_path: str,
        source: str,
        options: Mapping[str, str],
    ):
        self.spark = spark
        self.source = source
        self.options = options
        self.progress = Table(spark, progress_path, "batch_id bigint")

    def next_batch_id(self) -> int:
        """Return the ID of the first batch not yet committed to the progress table."""
        return self.progress.next_batch_id()

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Write a batch unless it is already committed. Return whether it was written."""
        if self.progress.holds(batch_id):
            return False
        df.write.format(self.source).options(**self.options).mode("append").save()
        self.progress.tidy(batch_id)
        self.progress.replace(
            create_literal_df(self.spark, self.progress.schema, [[batch_id]]), batch_id
        )
        return True

    def read(self) -> DataFrame:
        """Read all rows from the external system."""
        return self.spark.read.format(self.source).options(**self.options).load()
