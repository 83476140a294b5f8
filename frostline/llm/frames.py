"""DataFrame helpers that are robust to key skew."""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.session import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256, used as the key for grouping duplicates."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array from a single JSON string, which is much faster than creating one literal per value."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def count_at_most(bounds: Sequence[int], value: Column) -> Column:
    """Count the ``bounds`` that are at most ``value`` using binary search. ``bounds`` must be sorted ascending."""
    bounds_array = long_array(bounds)
    steps = F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda n, step: F.when(
            F.get(bounds_array, n + step - 1) <= value, n + step
        ).otherwise(n),
    )


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, **aggs: Column
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window function but without sending all of a key to one task.

    Aggregates are combined map-side and joined back using a salt derived from ``salt_by``. They are replicated only
    for the salt values present in their group. Rows with a null key are dropped.
    """
    salt = unique_column_name(df, "salt")
    salted_df = df.withColumn(
        salt, F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )
    agg_df = salted_df.groupBy(key).agg(
        F.collect_set(salt).alias(salt), *(c.alias(name) for name, c in aggs.items())
    )
    return salted_df.join(agg_df.withColumn(salt, F.explode(salt)), [key, salt]).drop(
        salt
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a zero-based global row number in the given order. Sorts in parallel and collects one count per partition."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = materialize(
        sorted_df.withColumn(rank_col, F.monotonically_increasing_id())
    )
    partition = F.shiftright(rank_col, _ROW_INDEX_BITS).cast("int")
    counts = dict(numbered_df.groupBy(partition).count().collect())
    offsets = list(
        itertools.accumulate(
            (counts.get(n, 0) for n in range(max(counts, default=0))), initial=0
        )
    )
    return numbered_df.withColumn(
        rank_col,
        long_array(offsets)[partition] + F.col(rank_col) % (1 << _ROW_INDEX_BITS),
    )
