"""A MinHash LSH forest over word shingles.

Each tree labels a text with a string of MinHash digits and stores the trie of these labels as a sorted list. Two texts
with Jaccard similarity ``s`` share the first ``n`` digits in a tree with probability ``s ** n``. A search starts with
full labels and shortens the required prefix, one tree at a time, until a pair at the threshold collides in at least one
tree with the target probability. The same signatures can therefore be reused for any threshold and recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.batches import flatten_bytes
from frostline.sources.workspace import Workspace

_DIGIT_DTYPE = np.dtype(">u2")
_SHINGLES_PER_BATCH = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Return the distinct 64-bit shingle hashes of a text in ascending order.

    Text is lowercased and split on whitespace. A text shorter than one shingle gives a single shingle of all its words.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, text.lower().split())), np.uint64
    )
    width = min(shingle_words, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - max(width - 1, 0), np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ hashes >> 32 ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
    hashes = np.sort(hashes.view(np.int64))
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest configured by its number of trees, digits per label (``depth``) and hash seed."""

    trees: int = 32
    depth: int = 8
    seed: int = 0

    def signatures(self, shingle_sets: Iterator[np.ndarray]) -> Iterator[bytes | None]:
        """Yield each set's concatenated labels, each prefixed with its tree index, or ``None`` for an empty set."""
        factors = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.trees * self.depth, dtype=np.uint32
            )
            | 1
        )
        labels = np.empty((self.trees, 1 + self.depth), _DIGIT_DTYPE)
        labels[:, 0] = np.arange(self.trees)
        for shingles in shingle_sets:
            keys = (shingles >> 32).astype(np.uint32) | 1
            minhashes = np.full_like(factors, np.iinfo(np.uint32).max)
            for i in range(0, len(keys), _SHINGLES_PER_BATCH):
                np.minimum(
                    minhashes,
                    (keys[i : i + _SHINGLES_PER_BATCH, None] * factors).min(axis=0),
                    out=minhashes,
                )
            labels[:, 1:] = (minhashes ^ minhashes >> 16).reshape(
                self.trees, self.depth
            )
            yield labels.tobytes() if len(keys) else None

    def prefix_lengths(
        self, threshold: float, recall: float, crowding: Mapping[int, int] | None = None
    ) -> list[int]:
        """Return the prefix length that must match in each tree to reach ``recall`` at ``threshold``.

        At each depth, the trees with the lowest collision counts in ``crowding`` are shortened first.
        """
        lengths = [self.depth] * self.trees
        tree_order = sorted(
            range(self.trees), key=lambda tree: (crowding or {}).get(tree, 0)
        )
        trees_to_shorten = iter(tree_order * (self.depth - 1))
        while math.prod(1 - threshold**length for length in lengths) > 1 - recall:
            tree = next(trees_to_shorten, None)
            if tree is None:
                raise ValueError(
                    f"{self.trees} trees can't reach a recall of {recall} at similarity {threshold}"
                )
            lengths[tree] -= 1
        return lengths

    def shared_nodes(
        self,
        signature_df: DataFrame,
        threshold: float,
        recall: float,
        workspace: Workspace,
    ) -> DataFrame:
        """Return each LSH bucket (``node``) where a text may collide with others, and its ``matched`` prefix length.

        Expects ``text_id`` and ``signature`` columns. Boilerplate inflates collisions in trees where its shingles
        determine many MinHash digits, so those trees keep the longest prefixes. Collisions are counted only beyond the
        shortest prefix length, so pairs that have not yet collided cannot bias which tree is shortened next.
        """
        min_length = min(self.prefix_lengths(threshold, recall))
        entries = workspace.keep(self._matched_entries(signature_df, min_length))
        collision_counts = dict(
            entries.filter(F.col("matched") > min_length)
            .groupBy("tree")
            .count()
            .collect()
        )
        prefix_length = F.lit(self.prefix_lengths(threshold, recall, collision_counts))[
            F.col("tree")
        ]
        node = F.xxhash64(
            F.substr("label", F.lit(1), (1 + prefix_length) * _DIGIT_DTYPE.itemsize)
        )
        is_candidate = (F.col("matched") >= prefix_length) | F.col("at_edge")
        return entries.filter(is_candidate).select(
            "text_id", node.alias("node"), "matched"
        )

    def _matched_entries(self, signature_df: DataFrame, min_length: int) -> DataFrame:
        """Sort the labels and keep entries that share at least ``min_length`` leading digits with a neighbour.

        After sorting, an entry's longest common prefix is with an adjacent entry. Range partitioning by label rather
        than by node spreads a skewed node across tasks. An entry at a batch boundary (``at_edge``) is missing a
        neighbour, so its true match length is unknown.
        """

        def match_neighbours(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels = (
                    flatten_bytes(batch["label"])[0]
                    .view(_DIGIT_DTYPE)
                    .reshape(len(batch), -1)
                )
                common_lengths = (
                    np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
                        axis=1
                    )
                    - 1
                )
                matched = np.maximum(
                    np.append(min_length, common_lengths),
                    np.append(common_lengths, min_length),
                )
                batch = batch.append_column(
                    "tree", pa.array(labels[:, 0].astype(np.int32))
                )
                batch = batch.append_column(
                    "at_edge",
                    pa.array(np.isin(np.arange(len(batch)), [0, len(batch) - 1])),
                )
                yield batch.append_column(
                    "matched", pa.array(matched, pa.int32())
                ).filter(matched >= min_length)

        width = (1 + self.depth) * _DIGIT_DTYPE.itemsize
        labels = F.array(
            *(
                F.substring("signature", 1 + tree * width, width)
                for tree in range(self.trees)
            )
        )
        entries = signature_df.select(F.explode(labels).alias("label"), "text_id")
        sorted_df = entries.repartitionByRange("label", "text_id").sortWithinPartitions(
            "label"
        )
        return sorted_df.mapInArrow(
            match_neighbours,
            "label binary, text_id long, tree int, at_edge boolean, matched int",
        )
