"""Tests that language identification is accurate on held-out texts and rejects out-of-distribution texts."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from frostline.llm.language import (
    LanguageModel,
    NgramVectorizer,
    drop_rejected,
    fit_languages,
    identify_languages,
    word_characters,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(i, 3 + i * i // 12, lang), lang)
    for lang in SYLLABLES
    for i in range(60)
]


def to_cyrillic(text: str) -> str:
    return text.translate(
        {code: code - ord("a") + ord("а") for code in range(ord("a"), ord("z") + 1)}
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return fit_languages(
        table(
            spark,
            [*TRAINING_ROWS, (None, "aa"), ("123", "dd"), (generate_text(1, 50), None)],
            LABELLED_SCHEMA,
        )
    )


def test_identifies_and_accepts_held_out_texts_of_any_length(spark, model):
    held_out = [
        (generate_text(1000 + i, num_words, lang), lang)
        for lang in SYLLABLES
        for i, num_words in enumerate([4, 20, 300] * 10)
    ]
    held_out.append((generate_text(0, 200_000, "bb"), "bb"))
    for row in identify_languages(
        table(spark, held_out, LABELLED_SCHEMA), model
    ).collect():
        assert (row.lang_pred, row.rejected) == (row.lang, False)
        assert 0 < row.score <= 1


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 100, 'aa')[:30] * 2000} {generate_text(2, 20_000, 'cc')}"
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "cc"


def test_unknown_language_texts_are_rejected_but_labelled_with_nearest_language(
    spark, model
):
    # Synthetic inputs: non-Latin scripts, and Latin text in none of the three training languages.
    texts = [
        to_cyrillic(generate_text(1, 80)),
        "日本語のテキスト",
        "kuzo jix wyk dofz mubik zokko jarf xylo bod kux fim " * 3,
    ]
    for row in identify_languages(documents(spark, texts), model).collect():
        assert row.rejected and row.lang_pred in SYLLABLES


def test_texts_without_letters_are_undetermined(spark, model):
    input_df = with_conflicting_columns(
        documents(spark, [None, "", " \n", "12 ²!", "́"]), "score", "verdict"
    )
    predictions = (
        identify_languages(input_df, model)
        .select("lang_pred", "score", "rejected", "verdict")
        .collect()
    )
    assert [tuple(row) for row in predictions] == [("und", 0.0, True, "verdict")] * 5


def test_fits_centroids_for_both_scripts_of_one_language(spark):
    cyrillic_rows = [(to_cyrillic(generate_text(i, 100)), "aa") for i in range(20)]
    model = fit_languages(
        table(spark, [*TRAINING_ROWS, *cyrillic_rows], LABELLED_SCHEMA)
    )
    for row in identify_languages(
        documents(spark, [generate_text(99, 200), to_cyrillic(generate_text(99, 200))]),
        model,
    ).collect():
        assert row.lang_pred == "aa" and row.score > 0.9


def test_training_sample_is_independent_of_row_order_and_partitioning(spark):
    baseline_model = fit_languages(
        table(spark, TRAINING_ROWS * 2, LABELLED_SCHEMA), texts_per_language=20
    )
    reordered_model = fit_languages(
        table(spark, TRAINING_ROWS[::-1] * 2, LABELLED_SCHEMA).repartition(3),
        texts_per_language=20,
    )
    for baseline_profile, reordered_profile in zip(
        baseline_model.profiles, reordered_model.profiles, strict=True
    ):
        assert np.array_equal(baseline_profile.centroids, reordered_profile.centroids)


def test_ties_are_broken_alphabetically(spark):
    model = fit_languages(
        table(spark, [("same words", "zz"), ("same words", "mm")], LABELLED_SCHEMA)
    )
    assert (
        identify_languages(documents(spark, ["same words"]), model).first().lang_pred
        == "mm"
    )


def test_drop_rejected_preserves_accepted_rows_and_columns(spark, model):
    accepted_rows = [
        (1, generate_text(500, 40)),
        (1, generate_text(500, 40)),
        (None, generate_text(501, 40, "bb")),
    ]
    input_df = with_conflicting_columns(
        table(spark, [*accepted_rows, (2, None), (3, "日本語")]), "rejected", "score"
    )
    assert [tuple(row) for row in drop_rejected(input_df, model).collect()] == [
        (*row, "rejected", "score") for row in accepted_rows
    ]


def test_empty_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    model = fit_languages(table(spark, [], LABELLED_SCHEMA))
    predictions = identify_languages(documents(spark, ["words", "1"]), model).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_ngram_counts_match_reference():
    normalized_text = " ab ab c abc "
    expected_counts = Counter(
        normalized_text[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized_text) - n + 1)
    )
    assert sorted(
        NgramVectorizer(word_characters()).count("Ab, ab\n12 c abc")[1]
    ) == sorted(expected_counts.values())


@pytest.mark.parametrize("stretch", [1, 2, 3, 7, 100])
def test_ngram_counts_are_independent_of_chunk_size(stretch):
    default_vectorizer = NgramVectorizer(word_characters())
    chunked_vectorizer = NgramVectorizer(word_characters(), stretch)
    for text in [
        *EDGE_CASE_TEXTS[1:],
        generate_text(1, 60, "bb"),
        f"{'1 ' * 90}a{'!' * 250}İ",
    ]:
        assert np.array_equal(
            chunked_vectorizer.count(text), default_vectorizer.count(text)
        )


def test_ngram_counting_has_bounded_peak_memory_on_long_text():
    vectorizer = NgramVectorizer(word_characters())
    text = generate_text(1, 1000) * 2000
    tracemalloc.start()
    try:
        vectorizer.count(text)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * len(text)
