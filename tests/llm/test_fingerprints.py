"""Tests that sketches are exact for short texts, within tolerance for long texts, and merge losslessly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frostline.llm import fingerprints
from frostline.llm.fingerprints import fingerprint_documents, merge_sketches, sketch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    jaccard,
    generate_text,
    shingles,
    table,
    with_conflicting_columns,
)

PAIRS_SCHEMA = "first string, second string"


def compute_sketch_estimates(spark, pairs: list[tuple[str, str]], k: int) -> list:
    first, second = F.col("first"), F.col("second")
    sketches_df = table(spark, pairs, PAIRS_SCHEMA).withColumns(
        {"first": sketch(first, k), "second": sketch(second, k)}
    )
    return sketches_df.select(
        fingerprints.estimate_jaccard(first, second, k),
        fingerprints.estimate_containment(first, second, k),
        fingerprints.estimate_distinct_count(first, k),
    ).collect()


def compute_exact_metrics(first: str, second: str) -> tuple[float, float, int]:
    first_shingles = shingles(first)
    second_shingles = shingles(second)
    return (
        jaccard(first_shingles, second_shingles),
        len(first_shingles & second_shingles) / len(first_shingles),
        len(first_shingles),
    )


def test_estimates_are_exact_when_all_shingles_fit_in_sketch(spark):
    text = generate_text(1, 90)
    pairs = [
        (text, replace_random_words(text, 3, 1)),
        (text[:200], text),
        (text, text.upper()),
        ("two words", "two  Words\n"),
    ]
    pairs += [(f"{text} {text}", generate_text(2, 50)), ("one", "")]
    assert [tuple(row) for row in compute_sketch_estimates(spark, pairs, 128)] == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_for_long_texts_are_within_tolerance(spark):
    texts = [generate_text(i, 3000 * (i + 1)) for i in range(6)]
    pairs = [
        (text, replace_random_words(text, 80 * i * i, i))
        for i, text in enumerate(texts)
    ]
    pairs += [
        (text[len(text) // 2 :], text) for text in [*texts, generate_text(9, 200_000)]
    ]
    for pair, (similarity, containment, count) in zip(
        pairs, compute_sketch_estimates(spark, pairs, 512), strict=True
    ):
        exact_similarity, exact_containment, exact_count = compute_exact_metrics(*pair)
        assert similarity == pytest.approx(exact_similarity, abs=0.07)
        assert containment == pytest.approx(exact_containment, abs=0.07)
        assert count == pytest.approx(exact_count, rel=0.15)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(1, 3000).split()
    chunks = [" ".join(words[start : start + 504]) for start in range(0, 3000, 500)]
    full_sketch = (
        fingerprint_documents(documents(spark, [" ".join(words)])).first().sketch
    )

    chunks_df = table(
        spark, [*((1, chunk) for chunk in chunks * 2), (1, None), (None, None)]
    )
    assert dict(
        merge_sketches(fingerprint_documents(chunks_df), "doc_id").collect()
    ) == {1: full_sketch, None: []}
    halves_df = table(
        spark, [(" ".join(words[:1504]), " ".join(words[1500:]))], PAIRS_SCHEMA
    )
    assert (
        halves_df.select(
            fingerprints.merge(sketch(F.col("first")), sketch(F.col("second")))
        ).first()[0]
        == full_sketch
    )


def test_fingerprints_match_for_duplicates_and_differ_for_distinct_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 500), generate_text(2, 500)]
    input_df = with_conflicting_columns(
        table(spark, [(None, text) for text in texts * 2]),
        "sketch",
        "fingerprint",
        "other",
    )
    rows = (
        fingerprint_documents(input_df)
        .withColumn("parsed", fingerprints.from_hex(F.col("fingerprint")))
        .collect()
    )

    assert rows[: len(texts)] == rows[len(texts) :]
    assert [(row.fingerprint, row.distinct_shingles) for row in rows[:3]] == [
        ("", 0)
    ] * 3
    assert len({row.fingerprint for row in rows}) == len(texts) - 2
    assert all(row.parsed == row.sketch and row.other == "other" for row in rows)


def test_blank_texts_are_treated_as_identical(spark):
    assert tuple(compute_sketch_estimates(spark, [("", " ")], 128)[0]) == (
        1.0,
        1.0,
        0.0,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        merge_sketches(fingerprint_documents(documents(spark, [])), "doc_id").collect()
        == []
    )


def test_query_plan_has_no_python_udf_or_shuffle(spark, capsys):
    fingerprint_documents(
        spark.range(3).select(F.col("id").cast("string").alias("text"))
    ).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
