"""Tests for output tables under retries, interrupted writes and compaction."""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frostline.sources import tables
from frostline.sources.files import CSV, JSON_LINES, PARQUET, HadoopDirectory
from frostline.sources.tables import LogTable, RollupTable, Table, UpsertTable
from tests.support import assert_rows_equal, stop_after_writes

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def pairs(spark):
    def make_key_value_df(**values: int):
        values_sql = ", ".join(
            f"('{key}', {value}L)" for key, value in {"none": 0, **values}.items()
        )
        return spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS pairs(key, value) WHERE key != 'none'"
        )

    return make_key_value_df


def test_append_is_idempotent_per_batch(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.append(0, pairs(a=1))
    assert table.append(1, pairs(b=2))
    assert not Table(spark, str(tmp_path)).append(1, pairs(b=2))
    table.compact()
    assert not table.append(0, pairs(a=1))
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [("a", 1), ("b", 2)])


def test_reading_table_without_parts_requires_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path / "new"), KEY_VALUE_SCHEMA).read().dtypes == [
        ("key", "string"),
        ("value", "bigint"),
    ]
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "new")).read()


def test_failed_replace_preserves_existing_data(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path))
    original_df = table.replace(pairs(a=1))
    with stop_after_writes(0):
        table.replace(pairs(b=2))
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace(pairs(c=3))
    assert_rows_equal(table.read(), [("c", 3)])
    assert_rows_equal(original_df, [("a", 1)])


def test_cleanup_removes_only_parts_written_by_current_run(spark, pairs, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    Table(spark, str(tmp_path)).append(0, pairs(a=1))
    table = Table(spark, str(tmp_path))
    table.append(1, pairs(b=2))
    previous_run_part, current_run_part = map(Path, table.live_paths())
    table.compact()
    table.remove_own_superseded()
    assert (
        previous_run_part.exists(),
        current_run_part.exists(),
        (tmp_path / "notes.txt").exists(),
    ) == (True, False, True)
    assert table.superseded_paths() == [str(previous_run_part)]
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_log_table_avoids_per_batch_listing_and_bounds_directory_size(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_GROUP", 2)
    log = LogTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    log.add(pairs(a=0))
    with monkeypatch.context() as patch:
        patch.setattr(
            HadoopDirectory, "names", lambda *_: pytest.fail("a folder was listed")
        )
        for batch_id in range(1, 5):
            assert log.append(
                log.next_batch_id(), pairs(a=batch_id)
            ) and not log.append(batch_id, pairs(b=0))
    assert len(log.groups()) == 3
    assert LogTable(spark, str(tmp_path)).next_batch_id() == 5
    assert_rows_equal(
        LogTable(spark, str(tmp_path)).read(), [("a", value) for value in range(5)]
    )


def test_compaction_preserves_upserts_and_deletes(spark, pairs, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 2)
    rng, expected = random.Random(4), {}
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"])
    for batch_id in range(8):
        table.tidy(batch_id)
        previous_state = dict(expected)
        updates = {key: rng.randrange(3) for key in rng.sample("abcdef", 3)}
        if batch_id % 2:
            expected = updates
            table.revise(batch_id, table.read(before=batch_id), pairs(**updates))
        else:
            expected |= updates
            table.upsert(batch_id, pairs(**updates))
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(table.read(before=batch_id), previous_state.items())
    assert table.parts() == [(0, 3), (4, 5), (6, 6), (7, 7)]


def test_revise_writes_only_changed_rows(spark, pairs, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"])
    table.upsert(0, pairs(a=1, b=2))
    table.revise(1, table.read(), pairs(a=1, b=3))
    assert_rows_equal(table.read_batch(1), [("b", 3)])
    assert_rows_equal(
        UpsertTable(spark, str(tmp_path), keys=["key"]).read(), [("a", 1), ("b", 3)]
    )


def test_lookup_prunes_date_partitions(spark, tmp_path):
    df = spark.range(6).selectExpr(
        "date_add(DATE'2025-05-12', int(id % 3)) AS day", "id AS key", "id AS value"
    )
    table = UpsertTable(
        spark, str(tmp_path), df.schema, keys=["day", "key"], partition_by=["day"]
    )
    table.upsert(0, df)
    for pruned_file in tmp_path.glob("part=*/day=2025-05-1[24]/*.parquet"):
        pruned_file.write_text("made unreadable for the test")
    matched_df = table.read_matching(df.filter("key = 4"), ["day", "key"], before=1)
    assert_rows_equal(matched_df, [(datetime.date(2025, 5, 13), 4, 4)])


def test_rollup_merges_partial_aggregates_before_and_after_compaction(
    spark, pairs, tmp_path
):
    table = RollupTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], {"value": F.sum}
    )
    table.roll_in(0, pairs(a=1, b=2).union(pairs(a=10)))
    table.roll_in(1, pairs(a=100))
    assert_rows_equal(table.read(), [("a", 111), ("b", 2)])
    table.compact()
    assert_rows_equal(table.read(), [("a", 111), ("b", 2)])


@pytest.mark.parametrize(
    "file_format", [CSV, JSON_LINES, PARQUET], ids=lambda file_format: file_format.name
)
def test_strings_and_doubles_round_trip(spark, tmp_path, file_format):
    # Generate synthetic strings from characters that often cause escaping or encoding problems in file formats.
    rng = random.Random(6)
    strings = [None, "", "null", "text", "x" * 50000]
    strings += [
        "".join(rng.choices('a ,"\\\r\n\t#é🚚﻿ \x00', k=rng.randint(1, 4)))
        for _ in range(3000)
    ]
    numbers = [
        None,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        math.nan,
        math.inf,
        -math.inf,
    ]
    rows = [(text, rng.choice(numbers), rng.choice(strings)) for text in strings] + [
        (None, None, None)
    ]
    schema = "text string, number double, last string"
    table = Table(spark, str(tmp_path), schema, file_format)
    assert_rows_equal(
        table.replace(spark.createDataFrame(rows, schema)), rows, tolerance=0
    )
