"""Per-key throttling: keep each row that is at least one interval after the previously kept row.

Each decision depends on all earlier ones, so this can't be expressed as a window function. However, the only state a
chunk needs is the next due time, which is less than one interval after its first row. Each chunk of a hot key is
therefore evaluated for every possible incoming due time, the resulting transitions are chained across chunks, and each
chunk is then filtered in one pass from its actual due time. Tasks process their rows as a stream of Arrow batches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators.sequences import CHUNK_COLUMN, ChunkedSequences

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DUE_TIME_COL = "_due"


def throttle(sequences: ChunkedSequences, interval: int, first_due: int) -> DataFrame:
    """Throttle sequences that have one key and one integer order column, dropping all rows before ``first_due``."""
    (key,), (time,) = sequences.keys, sequences.order
    chunk_keys = sequences.chunk_keys
    is_eligible = F.col(time) >= first_due

    def partition_and_sort(df: DataFrame) -> DataFrame:
        return (
            df.filter(is_eligible)
            .repartition(*chunk_keys)
            .sortWithinPartitions(*chunk_keys, time)
        )

    if sequences.cut_rows is None:
        rows = sequences.rows.withColumn(DUE_TIME_COL, F.lit(first_due))
    else:
        chunk_schema = sequences.rows.select(*chunk_keys).schema.toNullable().toDDL()
        transitions = partition_and_sort(
            sequences.cut_rows.select(*chunk_keys, time)
        ).mapInArrow(
            partial(_compute_chunk_transitions, chunk_keys, time, interval),
            f"{chunk_schema}, due_before array<bigint>, due_after array<bigint>",
        )
        due_times = (
            transitions.repartition(key)
            .sortWithinPartitions(key, CHUNK_COLUMN)
            .mapInArrow(
                partial(_resolve_chunk_due_times, key, first_due),
                f"{chunk_schema}, {DUE_TIME_COL} bigint",
            )
        )
        rows = sequences.with_carried(due_times).fillna({DUE_TIME_COL: first_due})
    throttled = partition_and_sort(rows).mapInArrow(
        partial(_filter_due_rows, chunk_keys, time, interval), rows.schema
    )
    return throttled.drop(CHUNK_COLUMN, DUE_TIME_COL)


def _iter_key_ranges(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, int, int]]:
    """Yield ``(key, start, end)`` for each run of consecutive rows with the same key."""
    columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
    boundaries = (
        np.flatnonzero(
            np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
        )
        + 1
    )
    for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
        if start < end:
            yield tuple(column[start] for column in columns), start, end


def _compute_chunk_transitions(
    keys: Sequence[str], time: str, interval: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each chunk's outgoing due time as a step function of its incoming due time."""
    slices = (
        (key, batch[start:end])
        for batch in batches
        for key, start, end in _iter_key_ranges(batch, keys)
    )
    for _, chunk in groupby(slices, key=itemgetter(0)):
        due_before = due_after = None
        for _, batch_slice in chunk:
            times = batch_slice[time].to_numpy()
            if due_before is None:
                due_before = due_after = times[0] + np.arange(interval)
            while due_after.min() <= times[-1]:
                next_times = times.take(times.searchsorted(due_after), mode="clip")
                due_after = np.where(
                    due_after <= times[-1], next_times + interval, due_after
                )
                is_step_start = np.append(True, due_after[1:] != due_after[:-1])
                due_before = due_before[is_step_start]
                due_after = due_after[is_step_start]
        yield (
            batch_slice.select(keys)[:1]
            .append_column("due_before", pa.array([due_before]))
            .append_column("due_after", pa.array([due_after]))
        )


def _resolve_chunk_due_times(
    key: str, first_due: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resolve each chunk's incoming due time by applying the transitions of the preceding chunks."""
    current_key, due_time = None, first_due
    for batch in batches:
        due_times = []
        for key_value, due_before, due_after in zip(
            batch[key].to_pylist(), batch["due_before"], batch["due_after"]
        ):
            if key_value != current_key:
                current_key, due_time = key_value, first_due
            due_times.append(due_time)
            step_idx = (
                np.searchsorted(due_before.values.to_numpy(), due_time, side="right")
                - 1
            )
            due_time = due_after[max(int(step_idx), 0)].as_py()
        yield batch.select([CHUNK_COLUMN, key]).append_column(
            DUE_TIME_COL, pa.array(due_times, pa.int64())
        )


def _filter_due_rows(
    keys: Sequence[str], time: str, interval: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Throttle each chunk from its incoming due time, using binary search to find the next row to keep."""
    current_key, due_time = None, None
    for batch in batches:
        batch_times = batch[time].to_numpy()
        due_times = batch[DUE_TIME_COL].to_numpy()
        keep_indices = []
        for chunk_key, start, end in _iter_key_ranges(batch, keys):
            if chunk_key != current_key:
                current_key = chunk_key
                due_time = due_times[start]
            times = batch_times[start:end]
            while (index := times.searchsorted(due_time)) < len(times):
                keep_indices.append(start + index)
                due_time = times[index] + interval
        yield batch.take(pa.array(keep_indices, pa.int64()))
