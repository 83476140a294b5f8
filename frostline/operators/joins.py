"""Joins that stay balanced when the join key is heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.session import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` using null-safe equality.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle and no
    downstream operator relies on the partitioning. An aggregation on the same keys, before or after, prevents that.
    Adding the keys' hash to the join condition gives the join its own partitioning and a cheap leading sort key.
    """
    lookup_keys = [f"_lookup_{key}" for key in keys]
    renamed_df = lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    key_conditions = [
        F.col(key).eqNullSafe(F.col(lookup_key))
        for key, lookup_key in zip(keys, lookup_keys)
    ]
    return df.join(
        renamed_df,
        [F.xxhash64(*keys) == F.xxhash64(*lookup_keys), *key_conditions],
        how,
    ).drop(*lookup_keys)


def get_latest_rows(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return all rows with the latest non-null ``time_col`` per key, including ties and duplicates.

    Pre-filtering to the latest rows per input partition keeps the shuffle small and spreads ties across tasks.
    """
    window = Window.partitionBy("_partition", key).orderBy(F.desc(time_col))
    candidates_df = materialize(
        df.filter(F.isnotnull(time_col))
        .withColumn("_partition", F.xxhash64(F.spark_partition_id(), key))
        .withColumn("_rank", F.rank().over(window))
        .filter("_rank = 1")
        .drop("_partition", "_rank")
    )
    return lookup_join(
        candidates_df,
        candidates_df.groupBy(key).agg(F.max(time_col).alias(time_col)),
        [key, time_col],
        "left_semi",
    )


def range_join(
    intervals_df: DataFrame,
    points_df: DataFrame,
    key: str,
    start: Column,
    length: int,
    point_col: str,
) -> DataFrame:
    """Join each interval to the points with the same key whose integer ``point_col`` is in ``[start, start + length]``.

    Both sides are bucketed by interval length, so each interval overlaps two buckets and the join is an equi-join.
    Pass one row per key and time on each side: an interval then has at most ``length + 1`` matches, even for a hot key.
    """
    first_bucket = F.floor(start / length)
    bucketed_intervals_df = intervals_df.withColumn(
        "_bucket", F.explode(F.array(first_bucket, first_bucket + 1))
    )
    bucketed_points_df = points_df.withColumn(
        "_bucket", F.floor(F.col(point_col) / length)
    )
    joined_df = bucketed_intervals_df.join(bucketed_points_df, ["_bucket", key])
    return joined_df.filter(F.col(point_col).between(start, start + length)).drop(
        "_bucket"
    )


def share_of_total(df: DataFrame, column: str) -> Column:
    """Return each row's fraction of the column total, using a scalar subquery to avoid a single-partition window."""
    return F.col(column) / df.select(F.sum(column)).scalar()
