"""Tests for substring deduplication: long repeated passages are removed at any offset and other text is preserved."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from frostline.llm.substrings import (
    GEAR_TABLE,
    ChunkingConfig,
    chunk_documents,
    drop_repeated_passages,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import settings


def split_into_chunks(text: str) -> list[tuple[bytes, int, int]]:
    data = text.encode()
    return [
        (data[start:stop], *word_range)
        for start, stop, *word_range in ChunkingConfig().chunks(data).T.tolist()
    ]


def reference_substring_dedup(texts: list[str]) -> list[str]:
    seen, deduplicated = set(), []
    for text in texts:
        chunks = split_into_chunks(text)
        runs = [
            (is_duplicate, list(run))
            for is_duplicate, run in itertools.groupby(
                chunks, lambda chunk: chunk[0] in seen
            )
        ]
        retained_runs = [
            run
            for is_duplicate, run in runs
            if not is_duplicate
            or run[-1][2] - run[0][1] < ChunkingConfig().passage_words
        ]
        deduplicated.append(
            b"".join(chunk[0] for run in retained_runs for chunk in run).decode()
        )
        seen.update(chunk[0] for chunk in chunks)
    return deduplicated


def test_vectorized_gear_hashes_match_sequential_rolling_hash():
    data = generate_text(1, 200, "bb").encode()
    expected = itertools.accumulate(
        data, lambda acc, byte: ((acc << 1) + int(GEAR_TABLE[byte])) & 0xFFFF, initial=0
    )
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == list(expected)[1:]


def test_insertion_changes_only_adjacent_chunks():
    prefix = generate_text(1, 500)
    suffix = generate_text(2, 500)
    original = [chunk[0] for chunk in split_into_chunks(f"{prefix} {suffix}")]
    shifted = {
        chunk[0]
        for chunk in split_into_chunks(
            f"new words in front {prefix} and inserted here {suffix}"
        )
    }
    assert b"".join(original).decode() == f"{prefix} {suffix}"
    assert len(original) > 150 and len(set(original) - shifted) <= 6


def test_removes_only_long_passages_and_matches_reference(spark):
    long_passages = [generate_text(100 + n, 51 + n % 3 * 40, "cc") for n in range(150)]
    short_passages = [generate_text(400 + n, 22) for n in range(50)]
    passages = (long_passages + short_passages) * 2
    texts = [
        f"{generate_text(1000 + n, n % 37)} {passage}\n{generate_text(2000 + n, n % 41)}"
        for n, passage in enumerate(passages)
    ]
    result = sorted(
        remove_repeated_passages(documents(spark, texts).repartition(3)).collect()
    )

    assert [row.text for row in result] == reference_substring_dedup(texts)
    assert [row.doc_id for row in result if row.removed_spans] == list(range(200, 350))
    for row in result[200:350]:
        ((start, stop),) = row.removed_spans
        removed = texts[row.doc_id].encode()[start:stop].decode()
        assert (
            removed.strip() in passages[row.doc_id]
            and len(removed) == row.removed_chars
        )


def test_deduplicates_text_without_spaces(spark):
    passage = "".join(chr(0x4E00 + n * n % 2003) for n in range(200))
    result = sorted(
        remove_repeated_passages(
            documents(spark, [f"前{passage}", f"別の始まり{passage}終"])
        ).collect()
    )
    assert result[0].removed_chars == 0 and result[1].removed_chars > 170


def test_deduplicates_runs_of_a_single_repeated_word(spark):
    texts = [
        f"{generate_text(1, 9)} {'the ' * 55}{generate_text(2, 9)}",
        f"{generate_text(3, 9)} {'the ' * 70}{generate_text(4, 9)}",
    ]
    first, second = sorted(remove_repeated_passages(documents(spark, texts)).collect())
    assert first.removed_chars == 0 and "the " * 30 not in second.text


def test_frequent_chunk_leaves_one_row_per_task_to_shuffle(spark):
    chunks_df = chunk_documents(documents(spark, [generate_text(1, 100)] * 300))
    assert (
        chunks_df.filter(~F.col("known"))
        .groupBy("digest")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 2
    )


def test_edge_case_rows_are_unchanged(spark):
    passage = generate_text(1, 100)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, f"{passage} {passage}"),
        (20, f"{passage} {passage}"),
        (None, passage),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(table(spark, rows), "removed_spans", "kept")
    ).collect()
    assert sorted(map(tuple, result), key=str) == sorted(
        ((*row, 0, []) for row in rows), key=str
    )


def test_filter_drops_emptied_documents_and_preserves_schema(spark):
    long_text = generate_text(1, 300_000)
    unique_text = generate_text(2, 80)
    rows = [
        (1, long_text, 7),
        (2, long_text, 7),
        (3, f"{unique_text} {long_text}", 7),
        (3, "same id", 7),
        (4, None, None),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows, "doc_id int, text string, n_chars int"),
        "spans",
        "span_owner",
        "version",
    )
    result_df = drop_repeated_passages(input_df)

    assert result_df.dtypes == input_df.dtypes
    first_row, duplicate_id_row, trimmed_row, null_row = sorted(
        result_df.collect(), key=lambda row: (row.doc_id, len(row.text or ""))
    )
    assert [row[:4] for row in (first_row, duplicate_id_row, null_row)] == [
        (*rows[n], "spans") for n in (0, 3, 4)
    ]
    assert (
        trimmed_row.text.startswith(unique_text)
        and trimmed_row.n_chars == len(trimmed_row.text) < len(unique_text) + 200
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_retried_task_marks_same_chunks_regardless_of_row_order(spark, monkeypatch):
    monkeypatch.setattr("frostline.llm.substrings.CHUNKS_PER_COMBINE", 1)
    rows = [(n, f"{generate_text(n, 20)} {generate_text(99, 60)}") for n in range(7)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        first_attempt, second_attempt = (
            sorted(
                chunk_documents(
                    table(spark, input_rows, "doc_id long, text string").coalesce(1)
                ).collect()
            )
            for input_rows in (rows, rows[::-1])
        )
    assert any(chunk.known for chunk in first_attempt)
    assert first_attempt == second_attempt
