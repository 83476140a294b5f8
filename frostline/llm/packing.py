"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the squared lengths of its
pieces. Pieces are placed longest first, each into the best-fitting open sequence that can hold it without exceeding
any capacity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.batches import to_binary_array, slice_batches
from frostline.llm.frames import text_or_empty
from frostline.llm.tokens import (
    TOKEN_ID_DTYPE,
    TextEncoder,
    TokenizerFile,
    make_library_encoder,
)
from frostline.session import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
PIECES_PER_GROUP = 16_384


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the heuristic used to choose a sequence for each piece.

    ``attention`` defaults to the cost of one full-length piece. Demand and residual capacity (after adding the piece)
    are measured as fractions of each capacity. ``residual_norm`` picks the sequence with the smallest weighted sum of
    squared residuals, and ``dot_product`` the one with the smallest weighted dot product of demand and residual.
    ``weights`` apply to tokens, documents and attention, in that order.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 128
    attention: int | None = None
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if self.rule not in ("residual_norm", "dot_product") or self.capacity.min() < 1:
            raise ValueError(f"{self} needs a known rule and positive capacities")

    @property
    def capacity(self) -> np.ndarray:
        """The capacity vector: tokens, documents and attention cost."""
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits into an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacity[2]))


def pack_documents(
    documents: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize, split and pack documents into sequences. See the three steps for the output schema and edge cases."""
    return assemble_sequences(
        assign_sequences(
            split_documents(documents, config.longest_piece, tokenizer_path), config
        )
    )


def split_documents(
    documents: DataFrame,
    max_piece_tokens: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eos_token_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split documents longer than ``max_piece_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (binary, little-endian 32-bit). Only a document's first piece may be shorter than the maximum. A null or empty text
    produces just the EOS token. Every row is treated as a document, even if it is a duplicate or its ``doc_id`` is
    null. Other columns are ignored.
    """
    tokenizer_file = TokenizerFile.load(tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file, make_library_encoder(tokenizer_file))
        for batch in slice_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_piece_tokens)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - (np.cumsum(piece_counts) - piece_counts)[row_indices]
            )
            piece_ends = (
                doc_lengths[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * max_piece_tokens
            )
            piece_lengths = np.minimum(piece_ends, max_piece_tokens)
            byte_offsets = (
                np.append(0, np.cumsum(piece_lengths)) * TOKEN_ID_DTYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_ends - piece_lengths,
                    "length": piece_lengths,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], eos_token_id), byte_offsets
                    ).cast(pa.binary()),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_sequences(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece of ``length`` tokens a ``sequence_id`` and ``offset``, with no gaps between pieces.

    Pieces that fill a sequence aren't shuffled. The rest are hash-partitioned into groups of about
    ``pieces_per_group``, so that each group reflects the corpus's length distribution. Groups are packed in parallel.

    A piece that is too long or has a null length gets its own sequence. Duplicate rows are placed separately, ties go
    to the earlier piece and sequence, and empty input produces empty output. Other columns pass through; existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    initial_assignments = materialize(
        pieces.withColumns(
            {
                "sequence_id": F.monotonically_increasing_id(),
                "offset": F.lit(0).cast("long"),
            }
        )
    )
    is_short = F.coalesce(
        F.col("length").between(0, min(config.tokens - 1, config.longest_piece)),
        F.lit(False),
    )
    short_pieces = initial_assignments.filter(is_short)
    num_groups = max(1, math.ceil(short_pieces.count() / pieces_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("sequence_id", "ascending")])
        first_piece_indices, offsets = best_fit(
            group["length"].to_numpy().astype(np.int64), config
        )
        assignments = {
            "sequence_id": group["sequence_id"].take(first_piece_indices),
            "offset": offsets,
        }
        return pa.table(
            {name: assignments.get(name, group[name]) for name in group.column_names}
        )

    packed = short_pieces.groupBy(
        F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups))
    ).applyInArrow(pack_group, initial_assignments.schema)
    return packed.union(initial_assignments.filter(~is_short))


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate piece ``ids`` per ``sequence_id``, and list the pieces' ``doc_ids`` and ``lengths`` for masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order. For each, return the index of its sequence's first piece and its token offset."""
    capacity = config.capacity.astype(float)
    scale = np.array(config.weights) / capacity**2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        float
    )
    free_capacity = np.empty((3, len(lengths)))
    first_piece_by_sequence = np.empty_like(lengths)
    num_sequences = 0
    first_piece_indices = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for piece_index, demand in enumerate(demands):
        candidates = np.flatnonzero(free_capacity[0, :num_sequences] >= demand[0])
        residuals = free_capacity.take(candidates, axis=1) - demand[:, None]
        scores = (
            scale @ residuals**2
            if config.rule == "residual_norm"
            else (scale * demand) @ residuals
        )
        fits = (residuals[1] >= 0) & (residuals[2] >= 0)
        if fits.any():
            sequence_index = candidates[np.where(fits, scores, np.inf).argmin()]
        else:
            sequence_index = num_sequences
            num_sequences = num_sequences + 1
            (
                free_capacity[:, sequence_index],
                first_piece_by_sequence[sequence_index],
            ) = (capacity, piece_index)
        first_piece_indices[piece_index], offsets[piece_index] = (
            first_piece_by_sequence[sequence_index],
            config.tokens - free_capacity[0, sequence_index],
        )
        free_capacity[:, sequence_index] -= demand
    return first_piece_indices, offsets
