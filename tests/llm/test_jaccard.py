"""Tests that the similarity join finds the same matches and clusters as a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from frostline.llm.forest import LSHForest, shingle_set
from frostline.llm.jaccard import JaccardJoin, drop_near_duplicates, similarity_classes
from frostline.sources.workspace import Workspace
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
from tests.support import settings


def brute_force_matches(
    texts: list[str | None], threshold: float
) -> list[tuple[int, int, int]]:
    shingle_sets = [shingles(text) for text in texts]
    class_ids, match_counts = list(range(len(texts))), [0] * len(texts)
    for i, j in itertools.combinations(range(len(texts)), 2):
        if jaccard(shingle_sets[i], shingle_sets[j]) >= threshold:
            match_counts[i] += 1
            match_counts[j] += 1
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = (
                class_ids
                if min_id == max_id
                else [
                    min_id if class_id == max_id else class_id for class_id in class_ids
                ]
            )
    return list(zip(range(len(texts)), class_ids, match_counts))


def make_mixed_corpus() -> list[str | None]:
    """Build a shuffled corpus covering several duplication patterns.

    Includes unrelated texts, pairs near the threshold, a chain of overlapping texts, a large
    near-duplicate cluster, many exact duplicates, and texts dominated by shared boilerplate.
    """
    texts = [*EDGE_CASE_TEXTS * 2, *(generate_text(i, 100) for i in range(60))]
    texts += [
        replace_random_words(generate_text(i, 100), 1 + i % 4, i) for i in range(40)
    ]
    texts += [
        " ".join(generate_text(70, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts += [
        replace_random_words(generate_text(71, 150), i % 5, i) for i in range(130)
    ]
    texts += [generate_text(0, 100)] * 100 + [generate_text(0, 100).upper()]
    texts += [
        f"{generate_text(72, 30)} {generate_text(100 + i, 1 + i % 12)}"
        for i in range(40)
    ]
    # This pair is exactly at the threshold: four of five shingles are shared.
    texts += ["a b c d e f g h", "a b c d e f g h i"]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(threshold=0.6, block_texts=16, crowd=4)]
)
def test_similarity_classes_match_brute_force(spark, join):
    texts = make_mixed_corpus()
    assert sorted(
        similarity_classes(documents(spark, texts), join).collect()
    ) == brute_force_matches(texts, join.threshold)


def test_deduplication_keeps_lowest_doc_id_per_class_and_preserves_columns(spark):
    texts = make_mixed_corpus()
    input_df = with_conflicting_columns(
        documents(spark, texts), "class_id", "kept_id", "digest"
    )
    result = sorted(
        drop_near_duplicates(input_df, JaccardJoin(block_texts=16, crowd=4)).collect()
    )
    expected_ids = [
        doc_id
        for doc_id, class_id, _ in brute_force_matches(texts, 0.8)
        if doc_id == class_id
    ]
    assert result == [
        (doc_id, texts[doc_id], "class_id", "kept_id", "digest")
        for doc_id in expected_ids
    ]


def test_handles_duplicate_ids_null_ids_and_long_texts(spark):
    long_text = generate_text(1, 200_000)
    shared_prefix_text = f"{long_text[:600_000]} {generate_text(2, 100_000)}"
    rows = [
        (1, long_text),
        (1, long_text),
        (2, replace_random_words(long_text, 500, 1)),
        (3, shared_prefix_text),
        (None, long_text),
    ]
    rows += [(4, "one text"), (4, "and another under the same id")]
    assert sorted(similarity_classes(table(spark, rows)).collect()) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (4, 4, 0),
    ]
    result = drop_near_duplicates(table(spark, rows)).select("doc_id").collect()
    assert sorted((row.doc_id for row in result), key=str) == [1, 3, 4, None]


def test_empty_input_returns_no_classes(spark):
    assert similarity_classes(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.99999), (0.8, 0.999), (0.5, 0.99)]
)
def test_selects_longest_prefixes_that_meet_target_recall(threshold, recall):
    def compute_recall(lengths: list[int]) -> float:
        return 1 - math.prod(1 - threshold**length for length in lengths)

    lengths = LSHForest().prefix_lengths(threshold, recall, crowding={0: 1000})
    assert max(lengths) - min(lengths) <= 1 and lengths[0] == max(lengths)
    assert (
        compute_recall(lengths)
        >= recall
        > compute_recall([min(lengths) + 1, *sorted(lengths)[1:]])
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="recall"):
        LSHForest(trees=2).prefix_lengths(0.5, 0.99)


def test_signature_collision_rate_approximates_jaccard_similarity():
    forest = LSHForest(trees=256)
    text = generate_text(1, 300)
    for other_text in (
        replace_random_words(text, 5, 1),
        replace_random_words(text, 30, 2),
        generate_text(2, 300),
    ):
        signatures = forest.signatures(
            shingle_set(doc, 5) for doc in (text, other_text)
        )
        first, second = (
            np.frombuffer(signature, ">u2").reshape(256, -1)[:, 1:]
            for signature in signatures
        )
        similarity = jaccard(shingles(text), shingles(other_text))
        assert (first == second).mean() == pytest.approx(similarity, abs=0.04)
        assert (first == second)[:, :5].all(axis=1).mean() == pytest.approx(
            similarity**5, abs=0.09
        )


def test_identical_signatures_collide_in_every_tree_across_arrow_batches(spark):
    forest = LSHForest()
    assert len(set(forest.prefix_lengths(0.8, 0.99999))) == 2
    (signature,) = forest.signatures([shingle_set(generate_text(1, 80), 5)])
    signatures_df = table(
        spark, [(1, signature), (2, signature)], "text_id long, signature binary"
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ), Workspace(spark) as workspace:
        node_counts = (
            forest.shared_nodes(signatures_df, 0.8, 0.99999, workspace)
            .groupBy("node")
            .count()
            .collect()
        )
    assert [count for _, count in node_counts] == [2] * forest.trees
