"""Tests that sequence packing preserves all tokens, respects capacity limits, and matches a reference best fit."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from frostline.llm.packing import (
    PackingConfig,
    best_fit,
    split_documents,
    pack_documents,
    assign_sequences,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_text,
    table,
    with_conflicting_columns,
)


def reference_best_fit(lengths: list[int], packing: PackingConfig) -> list[int]:
    capacity = packing.capacity.tolist()
    sequences = {}
    assignments = []
    for chunk_index, length in enumerate(lengths):
        scores = {}
        for sequence_id, chunk_lengths in sequences.items():
            used = [
                sum(chunk_lengths) + length,
                len(chunk_lengths) + 1,
                sum(n * n for n in chunk_lengths) + length**2,
            ]
            residual = [1 - amount / limit for amount, limit in zip(used, capacity)]
            demand = [
                amount / limit
                for amount, limit in zip((length, 1, length**2), capacity)
            ]
            factors = residual if packing.rule == "residual_norm" else demand
            if min(residual) >= 0:
                scores[sequence_id] = sum(
                    w * a * b for w, a, b in zip(packing.weights, residual, factors)
                )
        assignments.append(min(scores, key=scores.get, default=chunk_index))
        sequences.setdefault(assignments[-1], []).append(length)
    return assignments


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
@pytest.mark.parametrize("limits", [(64, 64, None), (64, 4, None), (64, 8, 1024)])
def test_best_fit_matches_reference(rule, limits):
    # Capacities and weights are powers of two to avoid floating-point rounding in both implementations.
    packing = PackingConfig(*limits, rule=rule, weights=(1, 0.5, 0.25))
    lengths = sorted(
        random.Random(3).choices(range(1, packing.longest_piece + 1), k=300),
        reverse=True,
    )
    assert best_fit(np.array(lengths), packing)[0].tolist() == reference_best_fit(
        lengths, packing
    )


@pytest.mark.parametrize(
    "packing",
    [
        PackingConfig(),
        PackingConfig(256, documents=3, attention=150**2, rule="dot_product"),
    ],
)
def test_sequences_respect_capacity_and_have_contiguous_offsets(spark, packing):
    rng = random.Random(5)
    lengths = [
        min(packing.longest_piece, 1 + int(rng.expovariate(4 / packing.tokens)))
        for _ in range(3000)
    ]
    assignments = assign_sequences(
        table(spark, enumerate(lengths), "doc_id long, length long"), packing, 1000
    ).collect()

    assert sorted((row.doc_id, row.length) for row in assignments) == list(
        enumerate(lengths)
    )
    assignments.sort(key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(rows)
        for _, rows in itertools.groupby(assignments, lambda row: row.sequence_id)
    ]
    for rows in sequences:
        chunk_lengths = [row.length for row in rows]
        assert [row.offset for row in rows] == [
            0,
            *itertools.accumulate(chunk_lengths[:-1]),
        ]
        assert (
            np.array(
                [
                    sum(chunk_lengths),
                    len(chunk_lengths),
                    sum(n * n for n in chunk_lengths),
                ]
            )
            <= packing.capacity
        ).all()
    if packing == PackingConfig():
        assert len(sequences) <= 1.01 * math.ceil(sum(lengths) / packing.tokens)


def test_splits_only_long_documents_with_remainder_in_first_chunk(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(1, 20_000),
    ]
    chunks = split_documents(
        with_conflicting_columns(documents(spark, texts), "piece", "length", "ids"), 16
    ).collect()
    for doc_id, text in enumerate(texts):
        doc_chunks, expected_ids = [row for row in chunks if row.doc_id == doc_id], [
            *get_reference_token_ids(text),
            2,
        ]
        assert [row.piece for row in doc_chunks] == list(
            range(math.ceil(len(expected_ids) / 16))
        )
        assert all(row.length == 16 for row in doc_chunks[1:])
        assert [row.start for row in doc_chunks] == [
            0,
            *itertools.accumulate(row.length for row in doc_chunks[:-1]),
        ]
        assert (
            np.frombuffer(b"".join(row.ids for row in doc_chunks), "<u4").tolist()
            == expected_ids
        )


def test_preserves_all_tokens_including_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (None, "no id"),
        (2, None),
        *((i, generate_text(i, 9)) for i in range(3, 40)),
    ]
    actual = []
    for sequence in pack_documents(
        table(spark, rows), PackingConfig(tokens=100)
    ).collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        actual += [
            (doc_id, ids.tolist())
            for doc_id, ids in zip(sequence.doc_ids, chunks, strict=True)
        ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, [*get_reference_token_ids(text), 2]) for doc_id, text in rows),
        key=str,
    )


def test_isolates_oversized_and_null_length_chunks_and_preserves_other_columns(spark):
    chunks_df = with_conflicting_columns(
        table(spark, [(None,), (11,), (4,), (4,)], "length int"),
        "offset",
        "sequence_id",
        "other",
    )
    assignments = assign_sequences(chunks_df, PackingConfig(tokens=10)).collect()
    assert {(row.length, row.offset, row.other) for row in assignments} == {
        (length, offset, "other")
        for length, offset in [(None, 0), (11, 0), (4, 0), (4, 4)]
    }
    assert len({row.sequence_id for row in assignments}) == 3


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_rejects_zero_capacity():
    with pytest.raises(ValueError, match="positive"):
        PackingConfig(documents=0)
