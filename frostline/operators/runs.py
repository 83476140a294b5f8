"""Gaps-and-islands operators: runs that satisfy a condition, runs of equal values, and interval sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.operators.sequences import ChunkedSequences, lag_value, running_sum


def find_runs(sequences: ChunkedSequences, condition: Column) -> DataFrame:
    """Return the rows that satisfy ``condition``, which must never be null, plus the first row after each run.

    ``spell`` is the run ID, shared by a run and its terminating row. ``opens`` flags the first row of a run.
    """
    gap_flag = (~condition).cast("int")
    windowed_df = sequences.scan(
        _outside_so_far=running_sum(gap_flag), _was_inside=lag_value(condition)
    )
    prev_in_run = F.col("_was_inside").eqNullSafe(True)
    return (
        windowed_df.filter(condition | prev_in_run)
        .withColumns(
            {"spell": F.col("_outside_so_far") - gap_flag, "opens": ~prev_in_run}
        )
        .drop("_outside_so_far", "_was_inside")
    )


def longest_run(sequences: ChunkedSequences, value_col: str) -> DataFrame:
    """Return ``longest_run`` per key: the maximum number of consecutive rows with the same non-null value."""
    row_window = sequences.within_chunk()
    running_window = row_window.rowsBetween(Window.unboundedPreceding, 0)
    numbered_df = sequences.rows.withColumns(
        {
            "place": F.count("*").over(running_window),
            "changed": ~F.lag(value_col).over(row_window).eqNullSafe(F.col(value_col)),
        }
    )
    run_lengths_df = numbered_df.withColumn(
        "length",
        F.col("place") - F.expr("max(IF(changed, place, 0))").over(running_window) + 1,
    )
    summaries_df = run_lengths_df.groupBy(*sequences.chunk_keys).agg(
        F.count("*").alias("size"),
        F.max("length").alias("longest_run"),
        F.expr("count_if(length = place)").alias("head"),
        F.max_by("length", "place").alias("tail"),
        F.min_by(value_col, "place").alias("first_value"),
        F.max_by(value_col, "place").alias("last_value"),
    )
    if sequences.cut_rows is None:
        return summaries_df.select(*sequences.keys, "longest_run")

    # A run that spans chunk boundaries starts with the tail of one chunk and ends with the head of a later one.
    chunk_window = sequences.across_chunks()
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = summaries_df.withColumns(
        {
            "offset": F.zeroifnull(F.sum("size").over(preceding_window)),
            "continues": F.lag("last_value")
            .over(chunk_window)
            .eqNullSafe(F.col("first_value")),
        }
    )
    run_start = F.expr(
        "max(IF(continues AND head = size, NULL, offset + size - tail))"
    ).over(preceding_window)
    cross_chunk_df = offsets_df.withColumn(
        "crossing",
        F.when(F.col("continues"), F.col("offset") + F.col("head") - run_start),
    )
    return cross_chunk_df.groupBy(*sequences.keys).agg(
        F.max(F.greatest("longest_run", "crossing")).alias("longest_run")
    )


def sessionize_intervals(
    intervals_df: DataFrame, key: str, start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    """Add ``chain``, a per-key session ID shared by intervals separated by gaps of at most ``max_gap``.

    One task processes all intervals of a key, so first aggregate points to one interval per key and ``max_gap`` bucket.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "_breaks", F.when(F.col(start_col) - prev_max_end > max_gap, 1).otherwise(0)
    )
    return flagged_df.withColumn("chain", F.sum("_breaks").over(window)).drop("_breaks")
