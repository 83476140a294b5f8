"""Tests that the operators match reference window functions and Python loops regardless of chunk boundaries."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate, groupby

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies
from pyspark.sql import Window
from pyspark.sql import functions as F

from frostline.operators import sequences
from frostline.operators.joins import get_latest_rows, lookup_join, range_join
from frostline.operators.runs import longest_run
from frostline.operators.sequences import CHUNK_COLUMN, HotKeys, ChunkedSequences
from frostline.operators.throttle import throttle
from frostline.operators.zones import label_zones
from tests.support import assert_rows_equal, get_executed_plan, collect_rows, settings

few_examples = hypothesis.settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def table(spark, names: str, rows):
    return spark.createDataFrame(pa.table(dict(zip(names.split(), zip(*rows)))))


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: key 0 has half of the rows, and most of those share one timestamp."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, 0, 1, 2, rng.randrange(3, 200)]),
            rng.choice([7, 7, rng.randrange(-50, 50)]),
            *id_and_value,
        )
        for id_and_value in enumerate(rng.choices(range(100), k=3000))
    ]
    return table(spark, "key time id value", rows).repartition(5)


@pytest.mark.parametrize("cut", ["hot keys", "no hot keys", "by time"])
def test_chunked_scan_matches_native_window_functions(events, tiny_chunks, cut):
    order_cols = ["time", "id"]
    if cut == "by time":
        chunked = ChunkedSequences.cut_by(
            events, ["key"], order_cols, F.shiftright("time", 3)
        )
    else:
        hot_keys = HotKeys.find(events if cut == "hot keys" else events.limit(3), "key")
        chunked = ChunkedSequences.cut_hot_keys(events, hot_keys, order_cols)
    sparse_id = F.when(F.col("value") < 2, F.col("id"))
    actual_df = chunked.scan(
        number=sequences.row_number(),
        size=sequences.key_row_count(),
        total=sequences.running_sum("value"),
        peak=sequences.running_max(sparse_id),
        earlier_peak=sequences.running_max("value", include_row=False),
        before=sequences.lag_value("value"),
        after=sequences.lead_value("value"),
    )
    window = Window.partitionBy("key").orderBy(*order_cols)
    expected_df = events.select(
        "*",
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy("key")),
        F.sum("value").over(window),
        F.max(sparse_id).over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lag("value").over(window),
        F.lead("value").over(window),
    )
    assert_rows_equal(
        actual_df.select(*events.columns, *actual_df.columns[4:]),
        collect_rows(expected_df),
    )


def test_hot_key_is_split_evenly_despite_tied_timestamps(events, tiny_chunks):
    hot_keys = HotKeys.find(events, "key")
    assert hot_keys.keys == [0, 1, 2]
    chunked_df = ChunkedSequences.cut_hot_keys(events, hot_keys, ["time", "id"]).rows
    assert (
        chunked_df.groupBy("key", CHUNK_COLUMN).count().agg(F.max("count")).first()[0]
        <= 4 * hot_keys.chunk_rows
    )
    assert_rows_equal(
        ChunkedSequences.cut_hot_keys(
            events.repartition(3, "value"), hot_keys, ["time", "id"]
        ).rows,
        collect_rows(chunked_df),
    )


@few_examples
@hypothesis.given(
    strategies.lists(
        strategies.lists(
            strategies.sampled_from([1, 1, 1, 1, 2]), min_size=1, max_size=40
        ),
        min_size=20,
        max_size=30,
    ),
    strategies.integers(0, 3),
)
def test_longest_run_spans_chunk_boundaries(spark, series, chunk_bits):
    rows = [
        (key, time, value)
        for key, values in enumerate(series)
        for time, value in enumerate(values)
    ]
    chunked = ChunkedSequences.cut_by(
        table(spark, "key time value", rows),
        ["key"],
        ["time"],
        F.shiftright("time", chunk_bits),
    )
    expected = [
        (key, max(len(list(run)) for _, run in groupby(values)))
        for key, values in enumerate(series)
    ]
    assert_rows_equal(longest_run(chunked, "value"), expected)


@few_examples
@hypothesis.given(
    strategies.lists(
        strategies.lists(
            strategies.sampled_from([1, 1, 2, 3, 9, 10, 11, 70]),
            min_size=1,
            max_size=80,
        ),
        min_size=10,
        max_size=20,
    ),
    strategies.integers(1, 7),
)
def test_throttle_matches_sequential_reference(spark, steps, chunk_bits):
    series = [list(accumulate(deltas)) for deltas in [*steps, [1] * 500]]
    expected = []
    for key, times in enumerate(series):
        last_emitted = 0
        for time in times:
            if time - last_emitted >= 10:
                expected.append((key, time))
                last_emitted = time
    df = table(
        spark,
        "key time",
        [(key, time) for key, times in enumerate(series) for time in times],
    )
    chunked = ChunkedSequences.cut_by(
        df, ["key"], ["time"], F.shiftright("time", chunk_bits)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(throttle(chunked, interval=10, first_due=10), expected)


@pytest.mark.parametrize("tile_sides", [(1024,), (4,), (2, 8, 32)])
def test_label_zones_matches_flood_fill(spark, tile_sides):
    rng = random.Random(2)
    cells = {(rng.randrange(-30, 30), rng.randrange(-30, 30)) for _ in range(1500)}
    cells |= {(100 + step, 1500 - step) for step in range(3000)}
    cells |= {(9000, 18000), (9000, -18000), (8999, -18000), (-9000, 18000)}
    zone_by_cell = {}
    for seed_cell in sorted(cells):
        frontier = [seed_cell]
        while frontier:
            lat, lon = cell = frontier.pop()
            if cell in cells and cell not in zone_by_cell:
                zone_by_cell[cell] = seed_cell
                frontier += [
                    (lat + d_lat, lon + d_lon)
                    for d_lat in (-1, 0, 1)
                    for d_lon in (-1, 0, 1)
                ]
    labelled_df = label_zones(table(spark, "cell_lat cell_lon", cells), tile_sides)
    assert_rows_equal(
        labelled_df, [(*cell, *zone) for cell, zone in zone_by_cell.items()]
    )


def test_get_latest_rows_keeps_ties_and_null_key(spark):
    rows = [
        ("a", 1, 1),
        ("a", 5, 2),
        ("a", 5, 2),
        ("a", 5, 3),
        ("a", None, 4),
        (None, 2, 5),
        (None, 1, 6),
        ("b", None, 7),
    ]
    latest_df = get_latest_rows(
        table(spark, "key time value", rows).repartition(3), "key", "time"
    )
    assert_rows_equal(latest_df, [("a", 5, 2), ("a", 5, 2), ("a", 5, 3), (None, 2, 5)])


def test_range_join_finds_each_pair_once(events):
    key_times_df = events.select("key", "time").distinct()
    times_by_key = defaultdict(list)
    for key, time in collect_rows(key_times_df):
        times_by_key[key].append(time)
    joined_df = range_join(
        key_times_df, key_times_df.toDF("key", "at"), "key", F.col("time") - 3, 7, "at"
    )
    expected = [
        (key, time, at)
        for key in times_by_key
        for time in times_by_key[key]
        for at in times_by_key[key]
        if time - 3 <= at <= time + 4
    ]
    assert_rows_equal(joined_df, expected)


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark):
    skewed_df = spark.range(60000, numPartitions=12).select(
        F.expr("IF(id % 2 = 0, 0, id % 500) AS key"), F.hash("id").alias("value")
    )
    peaks_df = skewed_df.groupBy("key").agg(F.max("value").alias("peak"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with settings(spark, skew_join_conf):
        below_peak_df = (
            lookup_join(skewed_df, peaks_df, ["key"])
            .groupBy("key")
            .agg(F.expr("count_if(value < peak)"))
        )
        assert "skew=true" in get_executed_plan(below_peak_df)
