"""Skew-resistant window functions (running aggregates, lag and lead) for keys too large for one task.

A standard window sorts all rows of a key in one task, and the factory ID alone can account for a third of an archive.
This module splits a key's rows into chunks of consecutive rows. Each chunk is windowed independently and aggregated to
a one-row summary; a second window over the summaries supplies the values carried over from other chunks. The result is
identical to that of a standard window, regardless of the chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from frostline.operators.joins import share_of_total

CHUNK_COLUMN = "_chunk"

# Below this row count, sorting a key is faster than computing its chunk boundaries.
HOT_KEY_ROWS_SETTING = "spark.frostline.hotKeyRows"
HOT_KEY_ROWS = 32768

# A hot key must also hold over 1 / MAX_HOT_KEYS of the rows, which caps the number of hot keys. These two limits bound
# everything collected or broadcast here, regardless of input size. They only limit chunking; no rows are dropped.
MAX_HOT_KEYS = 4096
MAX_CHUNK_BOUNDARIES = 16384

# Chunks are sized to give each core a few of them and, where the boundary limit allows, to be sorted in memory.
_CHUNKS_PER_CORE = 6
_IN_MEMORY_ROWS = 2_000_000

_SAMPLES_PER_CHUNK = 8
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class HotKeys:
    """The values of a non-null key column that have too many rows for one task."""

    column: str
    keys: Sequence[object]
    chunk_rows: int

    @classmethod
    def find(cls, df: DataFrame, column: str) -> HotKeys:
        """Detect hot keys by row count. Only one column is read, so prefer an unfiltered, unparsed table as input."""
        spark = df.sparkSession
        threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
        counts_df = df.filter(F.isnotnull(column)).groupBy(column).count()
        is_candidate = (F.col("count") > threshold) & (
            share_of_total(counts_df, "count") > 1 / MAX_HOT_KEYS
        )
        candidate_counts = dict(counts_df.filter(is_candidate).collect())

        candidate_rows = sum(candidate_counts.values())
        target_rows = min(
            candidate_rows
            // (_CHUNKS_PER_CORE * spark.sparkContext.defaultParallelism),
            _IN_MEMORY_ROWS,
        )
        chunk_rows = max(1, target_rows, 2 * candidate_rows // MAX_CHUNK_BOUNDARIES)
        return cls(
            column,
            sorted(
                key for key, count in candidate_counts.items() if count > chunk_rows
            ),
            chunk_rows,
        )

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        return F.col(self.column).isin(*self.keys)

    def chunk_number(self, df: DataFrame, order_cols: Sequence[str]) -> Column:
        """Sample chunk boundaries from the hot-key rows and return the number of boundaries at or before each such row.

        The boundaries are embedded in the plan as a literal, so chunking is deterministic across tasks and retries.
        """
        sort_key = F.struct(self.column, *order_cols)
        samples_per_chunk = min(_SAMPLES_PER_CHUNK, self.chunk_rows)
        is_sampled = self.is_hot() & (
            F.pmod(F.xxhash64(*order_cols), self.chunk_rows // samples_per_chunk) == 0
        )
        sample_df = (
            df.filter(is_sampled)
            .select(sort_key.alias("position"))
            .limit(MAX_CHUNK_BOUNDARIES * samples_per_chunk)
        )
        quantiles = F.filter(
            F.sort_array(F.collect_list("position")),
            lambda _, index: (index + 1) % samples_per_chunk == 0,
        )
        num_boundaries, boundaries_json = sample_df.select(
            F.size(quantiles), F.to_json(quantiles, _TIMESTAMP_OPTIONS)
        ).first()
        if not num_boundaries:
            return F.lit(0)

        boundaries = F.sort_array(
            F.from_json(
                F.lit(boundaries_json),
                ArrayType(sample_df.schema["position"].dataType),
                _TIMESTAMP_OPTIONS,
            )
        )
        step_sizes = F.lit(
            [2**bit for bit in reversed(range(num_boundaries.bit_length()))]
        )

        def binary_search_step(index: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, index + step - 1) <= sort_key, index + step
            ).otherwise(index)

        return F.when(
            self.is_hot(), F.aggregate(step_sizes, F.lit(0), binary_search_step)
        ).otherwise(0)


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed into four steps so it can be evaluated across chunks."""

    within: Callable[[WindowSpec], Column]
    """Compute the local result over the rows of one chunk."""
    summary: Callable[[Column], Column]
    """Aggregate a chunk to one summary value, given the rows' sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute the carry-over value from the key's chunk summaries."""
    combine: Callable[[Column, Column], Column]
    """Combine the ``within`` and ``across`` values into the final result."""


def running_sum(value: Column | str) -> ChunkedWindowFunction:
    """Return the cumulative sum up to and including the current row."""
    return ChunkedWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            _cumulative_window(window, -1)
        ),
        combine=lambda local, carry: local + F.zeroifnull(carry),
    )


def row_number() -> ChunkedWindowFunction:
    """Return the 1-based row number as a 64-bit integer."""
    return running_sum(F.lit(1))


def key_row_count() -> ChunkedWindowFunction:
    """Return the total row count for the current row's key."""
    return ChunkedWindowFunction(
        within=lambda window: F.count("*").over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        summary=lambda sort_key: F.count("*"),
        across=lambda summary, window: F.sum(summary).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def running_max(
    value: Column | str, *, include_row: bool = True
) -> ChunkedWindowFunction:
    """Return the running maximum of non-null values, including the current row if ``include_row`` is true."""
    return ChunkedWindowFunction(
        within=lambda window: F.max(value).over(
            _cumulative_window(window, 0 if include_row else -1)
        ),
        summary=lambda sort_key: F.max(value),
        across=lambda summary, window: F.max(summary).over(
            _cumulative_window(window, -1)
        ),
        combine=F.greatest,
    )


def lag_value(value: Column | str) -> ChunkedWindowFunction:
    """Return the previous row's value. ``value`` must never be null; wrap nullable values in a struct."""
    return ChunkedWindowFunction(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        across=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def lead_value(value: Column | str) -> ChunkedWindowFunction:
    """Return the next row's value. ``value`` must never be null; wrap nullable values in a struct."""
    return ChunkedWindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class ChunkedSequences:
    """Rows strictly ordered per key and split into chunks. The order columns must uniquely identify a row in its key."""

    rows: DataFrame
    """All rows, with their chunk number in ``CHUNK_COLUMN``."""
    keys: Sequence[str]
    order: Sequence[str]
    cut_rows: DataFrame | None
    """The rows of keys that may span multiple chunks, or None if there are no such keys."""
    few_chunks: bool
    """Whether ``cut_rows`` is known to have at most ``MAX_HOT_KEYS + MAX_CHUNK_BOUNDARIES`` chunks."""

    @classmethod
    def cut_by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        chunk_expr: Column,
    ) -> ChunkedSequences:
        """Chunk by a non-null expression that is non-decreasing in sort order, such as the day of a unique timestamp."""
        chunked_df = df.withColumn(CHUNK_COLUMN, chunk_expr)
        return cls(chunked_df, keys, order_cols, chunked_df, few_chunks=False)

    @classmethod
    def cut_hot_keys(
        cls, df: DataFrame, hot_keys: HotKeys, order_cols: Sequence[str]
    ) -> ChunkedSequences:
        """Split only the hot keys into chunks of roughly equal size, even when many rows share a timestamp."""
        if not hot_keys.keys:
            return cls(
                df.withColumn(CHUNK_COLUMN, F.lit(0)),
                [hot_keys.column],
                order_cols,
                None,
                few_chunks=True,
            )
        chunked_df = df.withColumn(CHUNK_COLUMN, hot_keys.chunk_number(df, order_cols))
        return cls(
            chunked_df,
            [hot_keys.column],
            order_cols,
            chunked_df.filter(hot_keys.is_hot()),
            few_chunks=True,
        )

    @property
    def chunk_keys(self) -> list[str]:
        """The columns that identify a chunk. The chunk number comes first because it is cheaper to sort by."""
        return [CHUNK_COLUMN, *self.keys]

    def within_chunk(self) -> WindowSpec:
        """Return the window over the rows of one chunk."""
        return Window.partitionBy(*self.chunk_keys).orderBy(*self.order)

    def across_chunks(self) -> WindowSpec:
        """Return the window over one key's chunk summaries."""
        return Window.partitionBy(*self.keys).orderBy(CHUNK_COLUMN)

    def with_carried(self, carry_df: DataFrame) -> DataFrame:
        """Left join the rows to ``carry_df``, which has one row per chunk of ``cut_rows``."""
        return self.rows.join(
            F.broadcast(carry_df) if self.few_chunks else carry_df,
            self.chunk_keys,
            "left",
        )

    def scan(self, **functions: ChunkedWindowFunction) -> DataFrame:
        """Return the rows with one additional column per window function."""
        row_window = self.within_chunk()
        if self.cut_rows is None:
            return self.rows.withColumns(
                {name: fn.within(row_window) for name, fn in functions.items()}
            ).drop(CHUNK_COLUMN)

        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        chunk_window = self.across_chunks()
        carry_cols = {name: f"_carried_{name}" for name in functions}
        carry_df = (
            self.cut_rows.groupBy(*self.chunk_keys)
            .agg(
                *(
                    fn.summary(sort_key).alias(carry_cols[name])
                    for name, fn in functions.items()
                )
            )
            .withColumns(
                {
                    carry_cols[name]: fn.across(F.col(carry_cols[name]), chunk_window)
                    for name, fn in functions.items()
                }
            )
        )
        result_cols = {
            name: fn.combine(fn.within(row_window), F.col(carry_cols[name]))
            for name, fn in functions.items()
        }
        return (
            self.with_carried(carry_df)
            .withColumns(result_cols)
            .drop(CHUNK_COLUMN, *carry_cols.values())
        )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
