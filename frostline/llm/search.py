"""Exact top-k inner product search over sparse vectors, using term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks of bounded size, and each block pair is one task. The task
builds an inverted index of its candidates, accumulates the weighted postings of each query term into dense score
arrays, and selects each query's top k with a partial sort. Spark then merges the results of all blocks.

A sparse vector is a row of ``vec_id``, ``terms`` (distinct integers) and ``weights`` (one per term).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from frostline.llm.batches import flatten_lists
from frostline.llm.frames import get_shuffle_partitions
from frostline.session import materialize

POSTINGS_PER_BLOCK = 1 << 21

# A score tile of this size stays in the CPU cache while all terms are accumulated.
_QUERIES_PER_TILE, _CANDIDATES_PER_TILE = 32, 4096
# A posting list that covers more than this fraction of a tile's candidates is added as a dense row.
_LONG_LIST_SHARE = 1 / 16
_BLOCK_PAIR_KEYS = ("query_block", "candidate_block")


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Quantize each dense ``embedding`` to a sparse vector of the nonzero components ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    dense = embeddings.filter(_all_finite(F.col("embedding"))).select(
        "vec_id", quantized.alias("whole")
    )
    terms = F.array_compact(
        F.transform("whole", lambda weight, term: F.when(weight != 0, term))
    )
    return dense.select(
        "vec_id", terms.alias("terms"), F.array_remove("whole", 0).alias("weights")
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    postings_per_block: int = POSTINGS_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top candidates for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Every candidate is scored, so zero and negative scores are included, and an empty vector always scores 0. Ties are
    broken by the lower ``vec_id``. Scores are exact integers if all weights are integers, and doubles otherwise.
    Weights large enough to overflow a 64-bit integer score raise an error.

    Rows with a null id, a null or non-finite element, or mismatched array lengths are dropped. Rows are deduplicated by
    id, keeping the vector that sorts first. If either input is empty, so is the result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema["weights"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    sql_type = "long" if is_integral else "double"
    queries, candidates = _filter_valid_vectors(
        queries, sql_type
    ), _filter_valid_vectors(candidates, sql_type)
    num_query_blocks, query_norm = _compute_block_stats(queries, postings_per_block)
    num_candidate_blocks, candidate_norm = _compute_block_stats(
        candidates, postings_per_block
    )
    score_dtype = (
        _narrowest_integer_type(query_norm * candidate_norm)
        if is_integral
        else np.float64
    )

    def search_block_pair(pair: pa.Table) -> pa.Table:
        query_block = pair.filter(pair["is_query"])
        candidate_block = pair.filter(pc.invert(pair["is_query"]))
        hits = _search_block(query_block, candidate_block, k, skip_own_id, score_dtype)
        return pa.table(
            [*hits[:2], hits.score.astype(np.int64 if is_integral else np.float64)],
            names=hits._fields,
        )

    block_pairs = _replicate_to_block_pairs(
        queries, True, num_query_blocks, num_candidate_blocks
    ).unionByName(
        _replicate_to_block_pairs(
            candidates, False, num_candidate_blocks, num_query_blocks
        )
    )
    # Block pairs are small but compute-heavy, so set the partition count explicitly to stop AQE coalescing by size.
    hits = (
        block_pairs.repartition(
            4 * get_shuffle_partitions(block_pairs), *_BLOCK_PAIR_KEYS
        )
        .groupBy(*_BLOCK_PAIR_KEYS)
        .applyInArrow(
            search_block_pair, f"query_id long, vec_id long, score {sql_type}"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _all_finite(values: Column) -> Column:
    return F.forall(values, lambda x: F.abs(x.cast("double")) < math.inf)


def _filter_valid_vectors(vectors: DataFrame, sql_type: str) -> DataFrame:
    terms, weights = F.col("terms"), F.col("weights")
    is_valid = (
        F.col("vec_id").isNotNull()
        & _all_finite(terms)
        & _all_finite(weights)
        & (F.size(terms) == F.size(weights))
    )
    vector = F.struct(
        terms.alias("terms"), weights.cast(f"array<{sql_type}>").alias("weights")
    )
    deduped = (
        vectors.filter(is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )
    return materialize(deduped.select("vec_id", "vector.*"))


def _compute_block_stats(
    vectors: DataFrame, postings_per_block: int
) -> tuple[int, float]:
    """Return the number of blocks, at least enough to use all cores, and the maximum L2 norm of the vectors."""
    squared_norm = F.aggregate(
        "weights", F.lit(0.0), lambda acc, weight: acc + weight.cast("double") * weight
    )
    num_postings, max_squared_norm = vectors.agg(
        F.sum(F.size("terms") + 1), F.max(squared_norm)
    ).first()
    min_blocks = math.isqrt(vectors.sparkSession.sparkContext.defaultParallelism) + 1
    return max(
        min_blocks, math.ceil((num_postings or 0) / postings_per_block)
    ), math.sqrt(max_squared_norm or 1)


def _narrowest_integer_type(bound: float) -> type:
    """Return the narrowest integer dtype that fits ``bound``, since narrow integers add several times faster.

    The product of the two norms is a safe bound, because no partial score exceeds it.
    """
    for dtype in (np.int16, np.int32, np.int64):
        if bound * 1.001 < np.iinfo(dtype).max:
            return dtype
    raise OverflowError(
        "scores may not fit 64 bits; scale the weights down or make them doubles"
    )


def _replicate_to_block_pairs(
    vectors: DataFrame, is_query: bool, num_blocks: int, num_other_blocks: int
) -> DataFrame:
    """Hash each vector to a block and replicate it once for every block on the other side."""
    block_key, other_block_key = (
        _BLOCK_PAIR_KEYS if is_query else reversed(_BLOCK_PAIR_KEYS)
    )
    return vectors.select(
        "*",
        F.lit(is_query).alias("is_query"),
        F.pmod(F.hash("vec_id"), F.lit(num_blocks)).alias(block_key),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
            other_block_key
        ),
    )


class _InvertedIndex:
    """Inverted index over a tile of vectors, mapping each term to its posting list of row indices and weights."""

    def __init__(self, vectors: pa.Table, score_dtype: type):
        self.ids = vectors["vec_id"].to_numpy()
        (terms, offsets), (weights, _) = flatten_lists(vectors["terms"]), flatten_lists(
            vectors["weights"]
        )
        order = np.argsort(terms, kind="stable")
        self._rows = np.repeat(np.arange(len(self.ids)), np.diff(offsets))[order]
        self._weights = weights[order].astype(score_dtype)
        self.terms, starts = np.unique(terms[order], return_index=True)
        self._bounds = np.append(starts, len(terms))

    def lists(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        indices = np.searchsorted(self.terms, terms)
        for start, stop in zip(
            self._bounds[indices].tolist(), self._bounds[indices + 1].tolist()
        ):
            yield self._rows[start:stop], self._weights[start:stop]


class _Hits(NamedTuple):
    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def _search_block(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    skip_own_id: bool,
    score_dtype: type,
) -> _Hits:
    def iter_tiles(vectors: pa.Table, size: int) -> Iterator[_InvertedIndex]:
        return (
            _InvertedIndex(vectors.slice(start, size), score_dtype)
            for start in range(0, len(vectors), size)
        )

    empty_hits = _Hits(
        np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_dtype)
    )
    candidate_tiles = list(iter_tiles(candidates, _CANDIDATES_PER_TILE))
    results = [empty_hits]
    for query_tile in iter_tiles(queries, _QUERIES_PER_TILE):
        top_hits = empty_hits
        for candidate_tile in candidate_tiles:
            scores = _accumulate_scores(query_tile, candidate_tile, score_dtype)
            # Select the top k + 1, since one of them may be the query itself.
            kth = max(0, scores.shape[1] - k - 1)
            rows, columns = np.nonzero(
                scores >= np.partition(scores, kth, axis=1)[:, kth, None]
            )
            hits = _Hits(
                query_tile.ids[rows], candidate_tile.ids[columns], scores[rows, columns]
            )
            if skip_own_id:
                hits = _Hits(*(column[hits.query_id != hits.vec_id] for column in hits))
            top_hits = _merge(top_hits, hits, k)
        results.append(top_hits)
    return _Hits(*map(np.concatenate, zip(*results)))


def _accumulate_scores(
    query_tile: _InvertedIndex, candidate_tile: _InvertedIndex, score_dtype: type
) -> np.ndarray:
    scores = np.zeros((len(query_tile.ids), len(candidate_tile.ids)), score_dtype)
    terms = np.intersect1d(query_tile.terms, candidate_tile.terms, assume_unique=True)
    for (queries, query_weights), (candidates, weights) in zip(
        query_tile.lists(terms), candidate_tile.lists(terms)
    ):
        if len(candidates) > _LONG_LIST_SHARE * len(candidate_tile.ids):
            dense_row = np.zeros(len(candidate_tile.ids), score_dtype)
            dense_row[candidates] = weights
            scores[queries] += query_weights[:, None] * dense_row
        else:
            scores[queries[:, None], candidates] += query_weights[:, None] * weights
    return scores


def _merge(left: _Hits, right: _Hits, k: int) -> _Hits:
    merged = _Hits(*map(np.concatenate, zip(left, right)))
    order = np.lexsort((merged.vec_id, -merged.score, merged.query_id))
    query_ids = merged.query_id[order]
    top_k_indices = order[
        np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k
    ]
    return _Hits(*(column[top_k_indices] for column in merged))
