"""Parquet data lake of readings, hash-partitioned by device."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.sources import schemas
from frostline.sources.tables import Part, Table

NUM_DEVICE_BUCKETS = 8
_WRITERS_PER_BUCKET = 4

# Target file size for compaction, and the average file size above which a part is not compacted.
_MEGABYTE = 2**20
TARGET_FILE_BYTES = 512 * _MEGABYTE
LARGE_FILE_BYTES = 128 * _MEGABYTE

_PARTITION_COLS = ("buckets", "device_bucket")
_SORT_COLS = (*_PARTITION_COLS, "device_id", "timestamp")


class Lake(Table):
    """Table of readings partitioned by device ID hash and sorted by device and timestamp within each file.

    Partitioning by raw device ID would create a small file per device per batch, and directory names can't represent
    long, empty or null IDs. A single-device read scans one bucket, most of which is skipped using Parquet statistics.
    The bucket count is part of the path, so it can be increased as the fleet grows without rewriting existing data.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = NUM_DEVICE_BUCKETS
    ):
        super().__init__(spark, path, schemas.TELEMETRY, partition_by=_PARTITION_COLS)
        self.buckets = buckets

    def read_device(self, device_id: str | None) -> DataFrame:
        """Return the readings for one device. Pass ``None`` to get readings with a null device ID."""
        target_id = F.lit(device_id).cast("string")
        bucket_filter = F.col("device_bucket") == _bucket(target_id, F.col("buckets"))
        device_df = self._bucketed(self.parts()).filter(
            bucket_filter & F.col("device_id").eqNullSafe(target_id)
        )
        return device_df.select(*self.schema.names)

    def file_count(self) -> int:
        """Return the number of data files in the active parts."""
        return len(self.read().inputFiles())

    def _bucketed(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(
            parts,
            StructType([*self.schema])
            .add("buckets", "integer")
            .add("device_bucket", "integer"),
        )

    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        return self._bucketed(parts).select(*self.schema.names)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Salt each bucket across several write tasks so a skewed bucket doesn't delay the whole append."""
        salted_df = self._with_bucket(rows).withColumn(
            "_writer", F.pmod(F.xxhash64("reading_id"), _WRITERS_PER_BUCKET)
        )
        return (
            salted_df.hint("rebalance", "device_bucket", "_writer")
            .drop("_writer")
            .sortWithinPartitions(*_SORT_COLS)
        )

    def _merge(self, parts: Sequence[Part]) -> None:
        """Compact only consecutive parts with small files, so the cost doesn't grow with the table size."""

        def has_small_files(part: Part) -> bool:
            size_bytes, num_files = self.folder.usage(part.name)
            return size_bytes <= num_files * LARGE_FILE_BYTES

        for needs_compaction, group in itertools.groupby(parts, has_small_files):
            if needs_compaction:
                super()._merge(list(group))

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        """Range-partition rows to cluster each device into few files while splitting skewed devices across tasks.

        A table too small to fill one file per core is still rewritten in parallel, provided the file count decreases.
        """
        size_bytes, num_files = map(
            sum, zip(*(self.folder.usage(part.name) for part in parts))
        )
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            size_bytes // _MEGABYTE,
            num_files // 3,
        )
        num_partitions = max(1, parallelism, math.ceil(size_bytes / TARGET_FILE_BYTES))
        df = self._with_bucket(self._rows(parts))
        return df.repartitionByRange(
            num_partitions, *_SORT_COLS, "reading_id"
        ).sortWithinPartitions(*_SORT_COLS)

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        buckets = F.lit(self.buckets)
        return rows.withColumns(
            {"buckets": buckets, "device_bucket": _bucket(F.col("device_id"), buckets)}
        )


def _bucket(device_id: Column, buckets: Column) -> Column:
    return F.pmod(F.xxhash64(device_id), buckets).cast("int")
