"""Tests that shards are contiguous, never split a key group, and achieve the optimal maximum shard size."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter

import pytest

from frostline.llm import sharding
from frostline.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import settings

SIZED_ROWS_SCHEMA = "id long, key long, size long"


def compute_optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = [0, *itertools.accumulate(sizes)]
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(
                max(best[split], prefix_sums[end] - prefix_sums[split])
                for split in range(end + 1)
            )
            for end in range(len(prefix_sums))
        ]
    return best[-1]


def compute_shard_sizes(rows: list) -> Counter:
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    return sizes


@pytest.mark.parametrize(
    ("seed", "shards", "key_bits"), [(1, 8, 9), (2, 5, 63), (3, 1, 12), (4, 13, 30)]
)
def test_minimizes_max_shard_size(spark, monkeypatch, seed, shards, key_bits):
    monkeypatch.setattr(sharding, "STRETCHES_PER_LOOK", 16)
    rng = random.Random(seed)
    keys = [rng.randrange(-(2**key_bits), 2**key_bits) for _ in range(200)]
    rows = [(i, rng.choice(keys), int(rng.paretovariate(1.5) * 10)) for i in range(400)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = assign_shards(
            table(spark, rows, SIZED_ROWS_SCHEMA), shards, "key", "size", "id"
        ).collect()

    result.sort(key=lambda row: (row.key, row.id))
    groups = [
        list(group) for _, group in itertools.groupby(result, lambda row: row.key)
    ]
    assert all(len({row.shard for row in group}) == 1 for group in groups)
    counts = Counter(row.shard for row in result)
    assert [(row.shard, row.slot) for row in result] == [
        (shard, slot) for shard in range(shards) for slot in range(counts[shard])
    ]
    group_sizes = [sum(row.size for row in group) for group in groups]
    assert max(compute_shard_sizes(result).values()) == compute_optimal_max_shard_size(
        group_sizes, shards
    )


def test_isolates_oversized_group_and_balances_remaining_shards(spark):
    texts = [
        "the same text" if i >= 200 and i % 2 else f"text number {i:03d}"
        for i in range(600)
    ]
    sizes = compute_shard_sizes(shard_documents(documents(spark, texts), 5).collect())
    assert sizes == {0: 101 * 16, 1: 100 * 16, 2: 200 * 14, 3: 101 * 16, 4: 98 * 16}


def test_assigns_shards_to_edge_case_duplicate_and_null_id_documents(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (3, EDGE_CASE_TEXTS[3]),
        (None, "no id"),
    ]
    result = shard_documents(
        with_conflicting_columns(table(spark, rows), "size", "shard", "digest"), 3
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in result) == Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert len({(row.shard, row.slot) for row in result}) == len(rows)


def test_sorts_null_keys_first_and_preserves_other_columns(spark):
    input_df = with_conflicting_columns(
        table(spark, [(1, 5, None), (2, None, 0), (3, None, -4)], SIZED_ROWS_SCHEMA),
        "order",
        "rank",
        "slot",
    )
    result = (
        assign_shards(input_df, 4, "key", "size", "id")
        .select("id", "shard", "slot", "order", "rank")
        .collect()
    )
    assert sorted(result) == [
        (*assignment, "order", "rank")
        for assignment in [(1, 1, 0), (2, 0, 0), (3, 0, 1)]
    ]


def test_empty_input_returns_no_shards(spark):
    assert shard_documents(documents(spark, []), 8).collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shard_documents(documents(spark, [generate_text(i, 9) for i in range(90)]), 3),
        str(tmp_path / "shards"),
    )
    slots_per_shard = [
        [
            row.slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for row in spark.read.parquet(str(file)).collect()
        ]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert len(slots_per_shard) == 3 and sum(map(len, slots_per_shard)) == 90
    assert all(slots == list(range(len(slots))) for slots in slots_per_shard)
