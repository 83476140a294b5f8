"""Jaccard similarity self-join on word shingles, using an LSH forest for candidates followed by exact verification.

Document pairs are never materialized as rows. Exact duplicates are first collapsed into one text. Each text that
collides with others in the forest is clustered by its most central candidate, and clusters are split into blocks of
bounded size. A text is replicated to the blocks of its candidate clusters, and one task compares a pair of blocks (a
tile) by matrix multiplication. It returns, per text, the link count and one edge that preserves connectivity.

In a large cluster, the texts close to the centre form a core. By the triangle inequality they are all linked to each
other, so they are compared with the centre only. If link counts aren't needed, the core includes every text linked to
the centre. Only texts outside a core take time proportional to their number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.batches import flatten_lists, iter_python_values, iter_slice_bounds
from frostline.llm.components import connected_components, find_component_roots
from frostline.llm.forest import LSHForest, shingle_set
from frostline.llm.frames import (
    unique_column_name,
    text_digest,
    text_or_empty,
    with_group_totals,
)
from frostline.session import materialize
from frostline.sources.workspace import Workspace

_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for the Jaccard similarity self-join.

    Texts are linked if their similarity is at least ``threshold``; ``recall`` is the minimum probability of finding a
    link. The tuning settings affect performance, not results: a block holds at most about ``block_texts`` texts or
    ``block_shingles`` shingles, and a cluster gets a core if it has more than ``crowd`` texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    forest: LSHForest = LSHForest()
    block_texts: int = 1024
    block_shingles: int = 1 << 19
    crowd: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                f"{self} needs a threshold in (0, 1], a recall in (0, 1) and words in a shingle"
            )


def similarity_classes(
    documents: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the minimum id in its connected component) and ``n_links``.

    ``n_links`` counts all other documents that are similar to it, including exact duplicates.

    Texts that are null or contain no words have no links. Rows with a null id are dropped. Rows that share an id are
    treated as one document, using the text with the smallest digest. Empty input produces empty output, and other
    columns are ignored.
    """
    return _compute_similarity_classes(documents, config, count_links=True).drop(
        "digest"
    )


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per class of ``similarity_classes``, with all columns unchanged.

    Rows with a null id belong to no class and are kept.
    """
    id_col = unique_column_name(documents, "kept_id")
    digest_col = unique_column_name(documents, "kept_digest")
    classes = _compute_similarity_classes(documents, config, count_links=False)
    representatives = (
        classes.filter(F.col("doc_id") == F.col("class_id"))
        .select("doc_id", "digest")
        .toDF(id_col, digest_col)
    )
    joined = documents.join(representatives, F.col("doc_id") == F.col(id_col))
    # Use <= because an equality would become a join key, forcing another shuffle of the texts to deduplicate rows.
    min_digest_rows = joined.filter(
        text_digest(text_or_empty()) <= F.col(digest_col)
    ).drop(id_col, digest_col)
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    deduplicated = (
        min_digest_rows.withColumn(id_col, row_number)
        .filter(F.col(id_col) == 1)
        .drop(id_col)
    )
    return deduplicated.union(documents.filter(F.col("doc_id").isNull()))


def _compute_similarity_classes(
    documents: DataFrame, config: JaccardJoin, count_links: bool
) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna(subset="doc_id")
    texts = texts.withColumn("digest", text_digest(F.col("text")))
    with Workspace(documents.sparkSession) as workspace:
        doc_signatures = workspace.keep(
            texts.select("doc_id", "digest", _signature(config).alias("signature"))
        )
        duplicate_groups = workspace.keep(_group_exact_duplicates(doc_signatures))
        representatives = duplicate_groups.filter(
            F.col("doc_id") == F.col("text_id")
        ).drop("text_id")

        signatures = _join_representative_rows(
            representatives, doc_signatures.dropna(subset="signature")
        )
        nodes = config.forest.shared_nodes(
            signatures, config.threshold, config.recall, workspace
        )
        hub_assignments = (
            _assign_hubs(nodes)
            .withColumnRenamed("text_id", "doc_id")
            .join(representatives, "doc_id")
        )
        shingle_sets = workspace.keep(
            _join_representative_rows(hub_assignments, texts)
            .withColumn("shingles", _shingles(config))
            .drop("text")
        )

        core_threshold = (1 + config.threshold) / 2 if count_links else config.threshold
        clustered = workspace.keep(_place(shingle_sets, config, core_threshold))
        verified = workspace.keep(
            _verify_candidates(
                _find_candidate_clusters(nodes, clustered),
                shingle_sets,
                config.threshold,
            )
        )
        links = verified.unionByName(_core_cluster_links(clustered))

        edges = links.filter(F.col("peer") < F.col("text_id")).select(
            F.col("text_id").alias("node"), "peer"
        )
        roots = connected_components(edges, workspace).withColumnRenamed(
            "node", "text_id"
        )
        classes = _aggregate_per_document(
            duplicate_groups,
            links.drop("peer").unionByName(roots, allowMissingColumns=True),
        )
        return materialize(classes if count_links else classes.drop("n_links"))


def _signature(config: JaccardJoin) -> Column:
    @F.arrow_udf("binary")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            shingle_set(text, config.shingle_words)
            for text in iter_python_values(texts)
        )
        return pa.array(config.forest.signatures(shingle_sets), pa.binary())

    return compute_signatures("text")


def _shingles(config: JaccardJoin) -> Column:
    @F.arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in iter_slice_bounds(texts):
                shingle_sets = [
                    shingle_set(text, config.shingle_words)
                    for text in texts[start:stop].to_pylist()
                ]
                yield pa.array(shingle_sets, pa.list_(pa.int64()))

    return compute_shingles("text")


def _group_exact_duplicates(doc_signatures: DataFrame) -> DataFrame:
    """Return each document's ``digest`` and its duplicate group's minimum id (``text_id``) and size (``copies``)."""
    documents = doc_signatures.groupBy("doc_id").agg(
        F.min("digest").alias("digest"),
        F.min_by(F.col("signature").isNotNull(), "digest").alias("has_words"),
    )
    dedup_key = F.when(F.col("has_words"), F.col("digest")).otherwise(
        F.col("doc_id").cast("string").cast("binary")
    )
    keyed = documents.withColumn("same_text", dedup_key)
    grouped = with_group_totals(
        keyed, "same_text", "doc_id", text_id=F.min("doc_id"), copies=F.count("*")
    )
    return grouped.select("doc_id", "digest", "text_id", "copies")


def _join_representative_rows(representatives: DataFrame, df: DataFrame) -> DataFrame:
    """Join each representative document to one row matching its id and digest, and rename the id to ``text_id``."""
    joined = df.join(
        representatives.withColumnRenamed("digest", "least_digest"), "doc_id"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    deduplicated = (
        joined.filter(F.col("digest") <= F.col("least_digest"))
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
    )
    return deduplicated.drop("digest", "least_digest", "place").withColumnRenamed(
        "doc_id", "text_id"
    )


def _assign_hubs(nodes: DataFrame) -> DataFrame:
    """Assign each text in a shared node a ``hub``: the text in its nodes with the greatest total match length."""
    centrality = F.struct(
        F.sum("matched").over(Window.partitionBy("text_id")).alias("matched"), "text_id"
    )
    scored_nodes = with_group_totals(
        nodes.withColumn("centrality", centrality),
        "node",
        "text_id",
        best=F.max("centrality"),
    )
    return scored_nodes.groupBy("text_id").agg(
        F.max("centrality").alias("centrality"), F.max("best")["text_id"].alias("hub")
    )


def _place(
    shingle_sets: DataFrame, config: JaccardJoin, core_threshold: float
) -> DataFrame:
    """Assign each text to its hub's core or non-core ``cluster``, and add per-cluster aggregates."""
    set_sizes = shingle_sets.select(
        "text_id", "hub", "copies", F.size("shingles").alias("size")
    )
    large_hubs = set_sizes.groupBy("hub").count().filter(F.col("count") > config.crowd)
    large_hub_texts = shingle_sets.join(large_hubs, "hub", "left_semi")
    with_centre = with_group_totals(
        large_hub_texts, "hub", "text_id", centre=F.max_by("shingles", "centrality")
    )
    intersection_size = F.size(F.array_intersect("shingles", "centre"))
    is_core = (
        intersection_size / (F.size("shingles") + F.size("centre") - intersection_size)
        >= core_threshold
    )
    core_flags = with_centre.select("text_id", is_core.alias("core"))

    cluster = F.struct("hub", F.coalesce("core", F.lit(False)).alias("core"))
    block_fraction = F.greatest(
        F.col("size") / config.block_shingles, F.lit(1 / config.block_texts)
    )
    return with_group_totals(
        set_sizes.join(core_flags, "text_id", "left").select(
            "text_id", "copies", "size", cluster.alias("cluster")
        ),
        "cluster",
        "text_id",
        blocks=F.ceil(F.sum(block_fraction)),
        first_id=F.min("text_id"),
        documents=F.sum("copies"),
    )


def _core_cluster_links(clustered: DataFrame) -> DataFrame:
    link_count = F.col("documents") - F.col("copies")
    return clustered.filter("cluster.core").select(
        "text_id", F.col("first_id").alias("peer"), link_count.alias("links")
    )


def _find_candidate_clusters(nodes: DataFrame, clustered: DataFrame) -> DataFrame:
    """Return each text's ``own`` cluster and its candidate clusters, which exclude its own if that is a core."""
    members = nodes.join(
        clustered.select("text_id", F.struct("cluster", "blocks").alias("own")),
        "text_id",
    )
    node_clusters = with_group_totals(
        members.drop("matched"), "node", "text_id", clusters=F.collect_set("own")
    )
    candidates = F.filter(
        F.array_distinct(F.flatten(F.collect_list("clusters"))),
        lambda candidate: (candidate != F.col("own")) | ~F.col("own.cluster.core"),
    )
    return node_clusters.groupBy("text_id", "own").agg(candidates.alias("partners"))


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Compare blocks pairwise. Two texts are compared only in their blocks' tile, so no link is counted twice."""
    replicated = (
        shingle_sets.select("text_id", "copies", "shingles")
        .join(candidates, "text_id")
        .withColumn("other", F.explode("partners"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1)))
    )
    own_block = F.struct(
        F.col("own.cluster"),
        F.pmod(F.hash("text_id"), F.col("own.blocks")).alias("block"),
    )
    other_block = F.struct(F.col("other.cluster"), "block")
    tiles = replicated.select(
        F.array(F.least(own_block, other_block), F.greatest(own_block, other_block))
        .cast("string")
        .alias("tile"),
        (own_block <= other_block).alias("is_row"),
        (own_block >= other_block).alias("is_column"),
        "text_id",
        "copies",
        "shingles",
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile.sort_by("text_id"), threshold)

    return tiles.groupBy("tile").applyInArrow(
        verify_tile, "text_id long, peer long, links long"
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """For each linked text in a tile, return its linked document count and the minimum text id in its component."""
    ids = tile["text_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    rows = np.flatnonzero(tile["is_row"].to_numpy())
    columns = np.flatnonzero(tile["is_column"].to_numpy())
    shingles, offsets = flatten_lists(tile["shingles"])
    sizes = np.diff(offsets)
    intersection_sizes = _count_shared_shingles(shingles, sizes, rows, columns)
    is_linked = (
        intersection_sizes / (sizes[rows, None] + sizes[columns] - intersection_sizes)
        >= threshold
    ) & (rows[:, None] != columns)

    link_counts = np.zeros_like(copies)
    link_counts[rows], link_counts[columns] = (
        is_linked @ copies[columns],
        copies[rows] @ is_linked,
    )
    edge_rows, edge_columns = np.nonzero(is_linked)
    root_ids = ids[
        find_component_roots(len(ids), rows[edge_rows], columns[edge_columns])
    ]
    return pa.table(
        {
            "text_id": ids[link_counts > 0],
            "peer": root_ids[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )


def _count_shared_shingles(
    shingles: np.ndarray, sizes: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the shingles found in multiple texts."""
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    equals_previous = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    text_indices = np.repeat(np.arange(len(sizes)), sizes)[
        order[equals_previous | equals_next]
    ]
    shingle_indices = np.cumsum(~equals_previous[equals_previous | equals_next]) - 1

    intersection_sizes = np.zeros((len(rows), len(columns)))
    for chunk_start in range(
        0, shingle_indices.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT
    ):
        chunk = slice(
            *np.searchsorted(
                shingle_indices, [chunk_start, chunk_start + _SHINGLES_PER_PRODUCT]
            )
        )
        incidence = np.zeros(
            (len(sizes), shingle_indices[chunk][-1] - chunk_start + 1), np.float32
        )
        incidence[text_indices[chunk], shingle_indices[chunk] - chunk_start] = 1
        intersection_sizes += incidence[rows] @ incidence[columns].T
    return intersection_sizes


def _aggregate_per_document(
    duplicate_groups: DataFrame, text_results: DataFrame
) -> DataFrame:
    """Aggregate ``links`` and ``root`` per text, and propagate them to every document with that text."""
    combined = duplicate_groups.unionByName(text_results, allowMissingColumns=True)
    totals = with_group_totals(
        combined, "text_id", "doc_id", class_id=F.min("root"), all_links=F.sum("links")
    )
    return totals.dropna(subset="doc_id").select(
        "doc_id",
        F.coalesce("class_id", "text_id").alias("class_id"),
        (F.coalesce("all_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "digest",
    )
