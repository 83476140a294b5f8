"""Partition ordered rows into contiguous shards, minimizing the size of the largest shard.

The minimum feasible capacity is found by binary search with a greedy feasibility check, without collecting all key
groups. The search starts from a coarse histogram of key ranges, treats each range as splittable at any point, and uses
Spark to refine only the ranges that contain a shard boundary. Once all boundaries fall between groups they are optimal,
because treating a range as splittable can only lower the capacity.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.frames import (
    count_at_most,
    long_array,
    unique_column_name,
    text_digest,
    text_or_empty,
    with_group_totals,
    with_global_rank,
)
from frostline.session import materialize

# Approximate limit on the key ranges collected per refinement pass, unless the shard count exceeds a quarter of it.
STRETCHES_PER_LOOK = 8192

_LEAST_KEY = -(1 << 63)
_GREATEST_KEY = (1 << 63) - 1


class _KeyRange(NamedTuple):
    """Total size and row count for keys from ``low`` to ``high`` inclusive; a single group if the two are equal."""

    low: int
    high: int
    size: int
    rows: int


def assign_shards(
    rows: DataFrame, num_shards: int, key: str, size: str, tie_breaker: str
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the 0-based position within the shard), ordered by the integer column ``key``.

    Rows with the same key form a group that stays in one shard. ``tie_breaker`` orders them and lets a skewed group be
    sorted across many tasks. A group larger than the capacity needed for the rest gets its own shard, which keeps the
    other shards balanced. With very few groups, trailing shards may be empty.

    Null keys form one group that sorts first. A ``size`` that is null or below 1 counts as 1. Duplicate rows get
    distinct slots, and empty input returns an empty result. Other columns pass through; existing ``shard`` and ``slot``
    columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    order_col = unique_column_name(rows, "order")
    rank_col = unique_column_name(rows, "rank")
    keyed = rows.withColumn(
        order_col, F.coalesce(F.col(key).cast("long"), F.lit(_LEAST_KEY))
    )
    ranked = with_global_rank(keyed, [order_col, tie_breaker], rank_col)
    sizes = ranked.select(
        F.col(order_col).alias("key"),
        F.greatest(F.col(size).cast("long"), F.lit(1)).alias("size"),
    )
    starts = _shard_start_ranks(sizes, num_shards)
    sharded = ranked.withColumn("shard", count_at_most(starts, F.col(rank_col)) - 1)
    return sharded.withColumn(
        "slot", F.col(rank_col) - long_array(starts)[F.col("shard")]
    ).drop(order_col, rank_col)


def shard_documents(documents: DataFrame, num_shards: int) -> DataFrame:
    """Plan shards of similar byte size in ``doc_id`` order, placing duplicate texts after their first occurrence.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one for a separator), ``text_crc32`` (a checksum for verifying the
    output), ``shard`` and ``slot``. Null text is treated as empty. Every row is assigned, including duplicates and rows
    with a null id. Other columns are ignored, and the text itself is never shuffled.
    """
    text = text_or_empty()
    doc_stats = materialize(
        documents.select(
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            text_digest(text).alias("digest"),
        )
    )
    grouped = with_group_totals(
        doc_stats, "digest", "doc_id", first_id=F.min("doc_id")
    ).drop("digest")
    return assign_shards(
        grouped, num_shards, key="first_id", size="size", tie_breaker="doc_id"
    ).drop("first_id")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``, with file names that sort in ``slot`` order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _shard_start_ranks(sizes: DataFrame, num_shards: int) -> list[int]:
    """Return the 0-based global rank of each shard's first row."""
    key_ranges = _refine_key_ranges(sizes, [_KeyRange(_LEAST_KEY, _GREATEST_KEY, 0, 0)])
    while True:
        offsets = list(
            itertools.accumulate(
                (key_range.size for key_range in key_ranges), initial=0
            )
        )
        boundaries = _minimax_boundaries(key_ranges, offsets, num_shards)
        indices = [
            bisect.bisect_right(offsets, boundary) - 1 for boundary in boundaries
        ]
        split_ranges = {
            key_ranges[index]
            for index, boundary in zip(indices, boundaries)
            if boundary > offsets[index]
        }
        if not split_ranges:
            row_offsets = list(
                itertools.accumulate(
                    (key_range.rows for key_range in key_ranges), initial=0
                )
            )
            return [0, *(row_offsets[index] for index in indices)]
        key_ranges = sorted(
            {*key_ranges, *_refine_key_ranges(sizes, sorted(split_ranges))}
            - split_ranges
        )


def _minimax_boundaries(
    key_ranges: Sequence[_KeyRange], offsets: Sequence[int], num_shards: int
) -> list[int]:
    """Return the greedy boundaries, as cumulative sizes, at the minimum capacity that needs at most ``num_shards``."""

    def split_greedily(capacity: int) -> list[int]:
        boundaries = [0]
        while boundaries[-1] + capacity < offsets[-1] and len(boundaries) <= num_shards:
            limit = boundaries[-1] + capacity
            index = bisect.bisect_right(offsets, limit) - 1
            if key_ranges[index].low < key_ranges[index].high:
                boundaries.append(limit)
            else:
                boundaries.append(
                    offsets[index]
                    if offsets[index] > boundaries[-1]
                    else offsets[index + 1]
                )
        return [boundary for boundary in boundaries if 0 < boundary < offsets[-1]]

    capacities = range(1, offsets[-1] + 2)
    min_index = bisect.bisect_left(
        capacities,
        True,
        key=lambda capacity: len(split_greedily(capacity)) < num_shards,
    )
    return split_greedily(capacities[min_index])


def _refine_key_ranges(
    sizes: DataFrame, key_ranges: Sequence[_KeyRange]
) -> list[_KeyRange]:
    """Split each key range into equal-width buckets and aggregate the size and row count of each bucket."""
    bits = max(2, (STRETCHES_PER_LOOK // len(key_ranges)).bit_length() - 1)
    upper_bounds = long_array([key_range.high for key_range in key_ranges])
    shifts = long_array(
        [
            max(0, (key_range.high - key_range.low).bit_length() - bits)
            for key_range in key_ranges
        ]
    )
    key, range_index = F.col("key"), F.col("place")
    buckets = (
        sizes.withColumn(
            "place", count_at_most([key_range.low for key_range in key_ranges], key) - 1
        )
        .filter(key <= F.get(upper_bounds, range_index))
        .groupBy(
            range_index,
            F.call_function(
                "shiftright", key, F.get(shifts, range_index).cast("int")
            ).alias("part"),
        )
        .agg(F.min(key), F.max(key), F.sum("size"), F.count("*"))
    )
    return [_KeyRange(*row) for row in buckets.drop("place", "part").collect()]
