"""Helpers for evaluating expensive column expressions efficiently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can reference without re-evaluating their expressions.

    Predicate pushdown inlines projected expressions into the filter, which repeats payload or timestamp parsing.
    Spark can't push these filters through a generator, so the columns are generated from a single-element array.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(columns_struct)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Rebalance a scan across all cores if it has too few files or partitions to use half of them.

    Use this before parsing, which costs far more per row than a shuffle. Larger inputs and streams are unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    num_read_tasks = (
        min(num_splits, len(df.inputFiles()) or num_splits)
        if num_splits <= num_cores
        else num_splits
    )
    return df.hint("rebalance") if 2 * num_read_tasks < num_cores else df
