"""Tests for the corpus jobs and pipeline, using the sample corpus and small edge-case corpora."""

from __future__ import annotations

import hashlib
import math

import duckdb
import pytest

import corpus_pipeline
from frostline.llm import jobs
from tests.llm.corpora import (
    SYLLABLES,
    replace_random_words,
    get_reference_token_ids,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def ask(data_dir: str, table_name: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        return sorted(conn.sql(sql).fetchall())


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        pytest.param(
            jobs.nearest_embeddings,
            "embeddings",
            jobs.NEAREST_EMBEDDINGS_SQL,
            id="nearest_embeddings",
        ),
        pytest.param(
            jobs.archived_pages, "pages", jobs.ARCHIVED_PAGES_SQL, id="archived_pages"
        ),
    ],
)
def test_job_matches_reference_sql(spark, fleet_dir, job, name, sql):
    assert sorted(map(tuple, job(spark, fleet_dir).collect())) == ask(
        fleet_dir, name, sql
    )


def test_token_digests_match_reference_tokenizer(spark, small_fleet_dir):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = ask(small_fleet_dir, "documents", "SELECT doc_id, text FROM documents")
    assert sorted(jobs.token_round_trip(spark, small_fleet_dir).collect()) == [
        (
            doc_id,
            len(get_reference_token_ids(text)),
            digest(",".join(map(str, get_reference_token_ids(text)))),
            digest(text),
        )
        for doc_id, text in rows
    ]


def test_held_out_language_predictions_have_high_accuracy_and_low_rejection_rate(
    spark, fleet_dir
):
    lang_by_doc_id = dict(
        ask(fleet_dir, "documents", "SELECT doc_id, lang FROM documents")
    )
    held_out = jobs.document_languages(spark, fleet_dir).filter("held_out").collect()
    assert len(held_out) > len(lang_by_doc_id) / 4
    assert sum(
        row.lang_pred == lang_by_doc_id[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = [
        (generate_text(i, 120, lang), lang) for lang in SYLLABLES for i in range(10)
    ]
    duplicate_passage = " ".join(clean_docs[3][0].split()[20:100])
    dirty_docs = [
        (None, "aa"),
        ("日本語のテキスト", None),
        clean_docs[0],
        (replace_random_words(clean_docs[1][0], 1, 1), "aa"),
    ]
    docs = [
        *clean_docs,
        (
            f"{generate_text(90, 100)} {duplicate_passage} {generate_text(91, 2000)}",
            None,
        ),
        *dirty_docs,
    ]
    rows = [
        (doc_id, text, lang, None, text and len(text))
        for doc_id, (text, lang) in enumerate(docs)
    ]
    input_df = with_conflicting_columns(
        table(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA),
        "score",
        "class_id",
        "spans",
        "length",
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))

    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    lang_filtered_df, deduped_df, passage_deduped_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert (
        lang_filtered_df.dtypes
        == deduped_df.dtypes
        == passage_deduped_df.dtypes
        == input_df.dtypes
    )
    assert sorted(row.doc_id for row in lang_filtered_df.collect()) == sorted(
        [*range(31), 5, 33, 34]
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(31))
    cleaned_rows = sorted(passage_deduped_df.collect())
    assert [row[:5] for row in cleaned_rows[:30]] == rows[:30]
    assert duplicate_passage[100:-100] not in cleaned_rows[30].text and cleaned_rows[
        30
    ].n_chars == len(cleaned_rows[30].text)

    total_tokens = sum(
        len(get_reference_token_ids(row.text)) + 1 for row in cleaned_rows
    )
    assert sum(row.length for row in chunks) == total_tokens
    assert len({row.sequence_id for row in chunks}) <= 1.2 * math.ceil(
        total_tokens / 1024
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
