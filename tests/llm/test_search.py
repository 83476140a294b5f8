"""Tests that top-k search exactly matches brute-force scoring of all query-candidate pairs."""

from __future__ import annotations

import math
import random

import pytest

from frostline.llm.search import quantize, top_k_search
from tests.llm.corpora import table, with_conflicting_columns

INTEGER_VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"
FLOAT_VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<double>"


def brute_force_top_k(
    queries: list, candidates: list, k: int, exclude_self: bool
) -> list[tuple]:
    hits = []
    for query_id, *vector in sorted(queries):
        query_weights = dict(zip(*vector))
        scored = [
            (
                -sum(
                    query_weights.get(term, 0) * weight
                    for term, weight in zip(terms, weights)
                ),
                vec_id,
            )
            for vec_id, terms, weights in candidates
            if not (exclude_self and vec_id == query_id)
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return hits


def generate_sparse_vectors(
    num_vectors: int, num_terms: int, max_nonzeros: int, weights: list
) -> list[tuple]:
    rng = random.Random(num_vectors)
    sizes = [rng.randint(0, max_nonzeros) for _ in range(num_vectors)]
    return [
        (i - 5, rng.sample(range(num_terms), size), rng.choices(weights, k=size))
        for i, size in enumerate(sizes)
    ]


@pytest.mark.parametrize(
    ("rows", "schema", "postings_per_block"),
    [
        pytest.param(
            generate_sparse_vectors(300, 8, 8, [-1, 1, 2]),
            INTEGER_VECTOR_SCHEMA,
            200,
            id="dense with many ties",
        ),
        pytest.param(
            generate_sparse_vectors(15_000, 3000, 6, [-300, 7, 900]),
            INTEGER_VECTOR_SCHEMA,
            10**6,
            id="sparse in several tiles",
        ),
        pytest.param(
            generate_sparse_vectors(100, 5, 5, [-(2**30), 2**30 - 1]),
            INTEGER_VECTOR_SCHEMA,
            200,
            id="huge",
        ),
        pytest.param(
            generate_sparse_vectors(200, 40, 9, [-0.5, 0.25, 3.0]),
            FLOAT_VECTOR_SCHEMA,
            200,
            id="fractions",
        ),
    ],
)
def test_top_k_matches_brute_force(spark, rows, schema, postings_per_block):
    queries = rows[:: len(rows) // 100]
    hits_df = top_k_search(
        table(spark, queries, schema),
        table(spark, rows, schema),
        7,
        True,
        postings_per_block,
    )
    assert sorted(map(tuple, hits_df.collect())) == brute_force_top_k(
        queries, rows, 7, True
    )


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    rows = [(i, [0, 1], [9, 9] if i % 3 == 0 else [1, i % 5]) for i in range(900)]
    hits_df = top_k_search(
        table(spark, rows[:4], INTEGER_VECTOR_SCHEMA),
        table(spark, rows, INTEGER_VECTOR_SCHEMA),
        5,
    )
    assert sorted(map(tuple, hits_df.collect())) == brute_force_top_k(
        rows[:4], rows, 5, False
    )


def test_drops_invalid_rows_and_deduplicates_by_id(spark):
    valid_rows = [(1, [0], [2.0]), (2, [], []), (3, [0, 1], [-1.0, 5.0])]
    invalid_rows = [
        (None, [0], [1.0]),
        (4, None, None),
        (5, [0], [math.nan]),
        (6, [0], [None]),
        (7, [0, 1], [1.0]),
    ]
    input_df = with_conflicting_columns(
        table(
            spark,
            [*valid_rows, *valid_rows, (1, [0], [3.0]), *invalid_rows],
            FLOAT_VECTOR_SCHEMA,
        ),
        "score",
        "rank",
        "is_query",
    )
    assert sorted(
        map(tuple, top_k_search(input_df, input_df, 20, True).collect())
    ) == brute_force_top_k(valid_rows, valid_rows, 20, True)


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    dense_rows = [
        (1, [0.5, 0.01, -0.01]),
        (2, []),
        (3, None),
        (4, [1.0, None]),
        (5, [math.inf]),
        (6, [math.nan]),
    ]
    sparse_df = quantize(
        table(spark, dense_rows, "vec_id long, embedding array<float>")
    )
    assert sorted(map(tuple, sparse_df.collect())) == [
        (1, [0, 2], [32, -1]),
        (2, [], []),
    ]


def test_empty_queries_or_candidates_return_no_hits(spark):
    vectors_df = table(spark, [(1, [0], [1])], INTEGER_VECTOR_SCHEMA)
    empty_df = table(spark, [], INTEGER_VECTOR_SCHEMA)
    assert (
        top_k_search(vectors_df, empty_df, 3).collect()
        == top_k_search(empty_df, vectors_df, 3).collect()
        == []
    )


def test_raises_on_int64_score_overflow(spark):
    vectors_df = table(spark, [(1, [0], [2**40])], INTEGER_VECTOR_SCHEMA)
    with pytest.raises(OverflowError):
        top_k_search(vectors_df, vectors_df, 1)
