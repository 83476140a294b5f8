"""Tests that the corpus jobs run from the CLI and write the outputs needed for training."""

from __future__ import annotations

import numpy as np
import pytest

from frostline.llm.__main__ import JOBS, build_parser, main
from tests.llm.corpora import documents, get_reference_token_ids, table


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, *options: str, **tables) -> list:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        original_time_zone = spark.conf.get("spark.sql.session.timeZone")
        try:
            main(
                [
                    job_name,
                    "--data-dir",
                    str(tmp_path),
                    "--save-to",
                    str(tmp_path / "result"),
                    *options,
                ]
            )
        finally:
            spark.conf.set("spark.sql.session.timeZone", original_time_zone)
        return sorted(spark.read.parquet(str(tmp_path / "result")).collect())

    return run_job


def test_help_lists_all_jobs():
    assert all(job.__name__ in build_parser().format_help() for job in JOBS)


def test_training_sequences_contain_token_ids(spark, run):
    (sequence,) = run(
        "training_sequences",
        documents=documents(spark, ["short", "a somewhat longer text", None]),
    )
    expected = [
        *get_reference_token_ids("a somewhat longer text"),
        2,
        *get_reference_token_ids("short"),
        2,
        2,
    ]
    assert (np.frombuffer(sequence.ids, "<u4").tolist(), sequence.doc_ids) == (
        expected,
        [1, 0, 2],
    )


def test_conversations_are_saved_with_loss_spans(spark, run):
    # Synthetic turns.
    turns = [(7, 1, "assistant", "Hello"), (7, 0, "user", "Hi"), (7, 2, "user", None)]
    conversations_df = table(
        spark, turns, "conv_id long, turn int, role string, text string"
    )
    (row,) = run("formatted_conversations", conversations=conversations_df)
    assert row.formatted == "[INST]Hi[/INST]<s>Hello</s>[INST][/INST]"
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == ["Hello"]


def test_duplicate_texts_are_saved_with_same_fingerprint(spark, run):
    original, duplicate, empty = run(
        "document_fingerprints",
        documents=documents(spark, ["a b c d e f", "a b c d e f", None]),
    )
    assert original.fingerprint == duplicate.fingerprint != empty.fingerprint
    assert (original.distinct_shingles, empty.distinct_shingles) == (2, 0)


def test_warc_files_are_written_to_output_dir(spark, run, tmp_path):
    pages_df = table(
        spark,
        [(1, "https://example.org/", "<p>made up</p>")],
        "page_id long, url string, html string",
    )
    (record,) = run(
        "archived_pages", "--output-dir", str(tmp_path / "out"), pages=pages_df
    )
    assert record.record_type == "response" and list(
        (tmp_path / "out" / "warc").glob("*.warc.gz")
    )
