"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and a chunk starts at each word where the hash is a local
minimum. Boundaries depend only on nearby bytes, so a passage is chunked the same way wherever it appears, and an
insertion affects only adjacent chunks. Each chunk is owned by the lowest ``doc_id`` with its digest. Runs of duplicate
chunks are removed from other documents if they are long enough to be a passage rather than a common phrase.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.batches import iter_python_values, slice_batches
from frostline.llm.frames import unique_column_name

# The hash has 16 bits and shifts by one per byte, so it depends on the last 16 bytes.
GEAR_WINDOW = 16
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
CHUNKS_PER_COMBINE = 1 << 20

# East Asian scripts start at this UTF-8 lead byte. Each character from here on counts as a word.
_FIRST_IDEOGRAPH_LEAD = 0xE3
_CHUNK_FIELDS = ("start", "stop", "reach_from", "reach_to")


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. Duplicate passages of at least ``passage_words`` words are removed.

    A boundary requires the minimum hash within ``radius`` words on either side, so chunks average ``2 * radius + 1``
    words. A boundary is forced at three times that length, since a run of one repeated word has no local minimum.
    """

    passage_words: int = 50
    radius: int = 2

    def chunks(self, text: bytes) -> np.ndarray:
        """Return a ``(4, num_chunks)`` array of each chunk's byte range and the word range its passage may cover.

        A passage starts and ends in chunks that also contain other text, which affects the nearby boundaries. A run of
        duplicate chunks may therefore represent a passage that extends over the adjacent chunk and its context on
        either side.
        """
        data = np.frombuffer(text, np.uint8)
        follows_space = (data[:-1] <= 32) & (data[1:] > 32)
        word_offsets = np.flatnonzero(
            np.concatenate(
                [[True], follows_space | (data[1:] >= _FIRST_IDEOGRAPH_LEAD), [True]]
            )
        )
        hashes = gear_hashes(data)[word_offsets[1:-1] - 1]
        is_local_min = np.ones(len(hashes), bool)
        for distance in range(1, self.radius + 1):
            is_lower = hashes[distance:] < hashes[:-distance]
            is_local_min[distance:] &= is_lower
            is_local_min[:-distance] &= ~is_lower
        indices = np.arange(len(word_offsets))
        words_since_min = indices - np.maximum.accumulate(
            indices * np.concatenate([[True], is_local_min, [True]])
        )
        boundaries = np.flatnonzero(words_since_min % (3 * (2 * self.radius + 1)) == 0)

        starts, stops = boundaries[:-1], boundaries[1:]
        context_offsets = (
            word_offsets[np.maximum(np.append(0, starts[:-1]) - self.radius, 0)]
            - GEAR_WINDOW
        )
        max_margin = self.passage_words * 2 // 5
        reach_from = np.maximum(
            np.searchsorted(word_offsets, context_offsets, "right"), starts - max_margin
        )
        reach_to = np.minimum(
            np.append(stops[1:], boundaries[-1]) + self.radius,
            np.minimum(stops + max_margin, boundaries[-1]),
        )
        return np.array(
            [word_offsets[starts], word_offsets[stops], reach_from, reach_to], np.int32
        )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, vectorized by repeatedly doubling the window."""
    hashes, width = GEAR_TABLE.take(data), 1
    while width < GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def remove_repeated_passages(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages found in lower-id documents, returning each row's ``doc_id``, ``text`` and removal details.

    ``removed_spans`` are UTF-8 byte ranges in the original text, and ``removed_chars`` counts their characters.
    Only whole chunks are removed, so a few words remain at either end of a passage. A passage slightly shorter than
    ``passage_words`` may also be removed. Every chunk is retained in at least one document, and duplicates within a
    single text are not removed.

    Rows with null or empty text or a null id are returned unchanged. Rows that share an id are not deduplicated against
    each other, so duplicate rows get identical results. Empty input returns an empty result. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string"))
    cleaned = _with_repeated_spans(texts, "removed_spans", config).withColumn(
        "kept", _remove_spans(F.col("removed_spans"))
    )
    removed_chars = F.coalesce(F.length("text") - F.length("kept"), F.lit(0)).cast(
        "long"
    )
    return cleaned.select(
        "doc_id",
        F.col("kept").alias("text"),
        removed_chars.alias("removed_chars"),
        "removed_spans",
    )


def drop_repeated_passages(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_passages``, preserving all input columns.

    Documents whose entire text is removed are dropped. ``n_chars``, if present, is recomputed for changed texts.
    """
    spans_col = unique_column_name(documents, "spans")
    is_changed = F.size(spans_col) > 0
    cleaned = _with_repeated_spans(documents, spans_col, config).withColumn(
        "text", _remove_spans(F.col(spans_col))
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", F.when(is_changed, length).otherwise(F.col("n_chars"))
        )
    return cleaned.filter(~is_changed | (F.col("text") != "")).drop(spans_col)


def chunk_documents(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per chunk, with its document id, ``digest``, and byte and word ranges.

    ``version`` distinguishes texts that share an id. To limit skew from very frequent chunks, each task first flags a
    chunk as ``known`` if it also finds it locally in a lower-id document. The flag affects the shuffle key, so each
    partition is sorted to keep it deterministic: a retried task must send every chunk to the same partition.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in slice_batches(batches, "text"):
            pending.append(_chunk_batch(batch, config))
            if sum(map(len, pending)) >= CHUNKS_PER_COMBINE:
                yield from _flag_local_duplicates(pending)
                pending = []
        if pending:
            yield from _flag_local_duplicates(pending)

    text = F.col("text").cast("string")
    texts = documents.filter(F.col("doc_id").isNotNull() & (text != ""))
    texts = texts.select(
        F.col("doc_id").cast("long"),
        F.hash(text).alias("version"),
        text.cast("binary").alias("text"),
    )
    range_ddl = ", ".join(f"{name} int" for name in _CHUNK_FIELDS)
    ordered = texts.sortWithinPartitions("doc_id", "version")
    return ordered.mapInArrow(
        chunk_partition,
        f"doc_id long, version int, digest long, {range_ddl}, known boolean",
    )


def _chunk_batch(batch: pa.RecordBatch, config: ChunkingConfig) -> pa.RecordBatch:
    ranges, digests = [], []
    for text in iter_python_values(batch["text"]):
        ranges.append(config.chunks(text))
        boundaries = [0, *ranges[-1][1].tolist()]
        digests += [
            xxhash.xxh3_64_intdigest(text[start:stop])
            for start, stop in itertools.pairwise(boundaries)
        ]
    row_indices = np.repeat(
        np.arange(len(batch)), [doc_ranges.shape[1] for doc_ranges in ranges]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "version": batch["version"].take(row_indices),
            "digest": np.array(digests, np.uint64).view(np.int64),
            **dict(zip(_CHUNK_FIELDS, np.concatenate(ranges, axis=1))),
        }
    )


def _flag_local_duplicates(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    chunks = pa.Table.from_batches(batches)
    doc_ids = chunks["doc_id"].to_numpy()
    digests, digest_indices = np.unique(
        chunks["digest"].to_numpy(), return_inverse=True
    )
    min_doc_ids = np.full(len(digests), doc_ids.max())
    np.minimum.at(min_doc_ids, digest_indices, doc_ids)
    return chunks.append_column(
        "known", pa.array(doc_ids > min_doc_ids[digest_indices])
    ).to_batches()


def _find_repeated_spans(chunks: DataFrame, passage_words: int) -> DataFrame:
    """Return, per affected document, the byte ranges of long runs of chunks that also occur in lower-id documents."""
    doc_id = F.col("doc_id")
    start = F.col("start")
    stop = F.col("stop")
    digest_window = Window.partitionBy("digest", F.when(F.col("known"), doc_id))
    duplicates = chunks.withColumn("owner", F.min(doc_id).over(digest_window)).filter(
        F.col("known") | (doc_id > F.col("owner"))
    )

    doc_window = Window.partitionBy("doc_id", "version").orderBy(start)
    runs = (
        duplicates.withColumn(
            "opens", F.coalesce(start > F.lag(stop).over(doc_window), F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "version", "run")
        .agg(
            F.struct(F.min(start).alias("start"), F.max(stop).alias("stop")).alias(
                "span"
            ),
            (F.max("reach_to") - F.min("reach_from")).alias("reach"),
        )
    )
    passages = runs.filter(F.col("reach") >= passage_words)
    return passages.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _with_repeated_spans(
    documents: DataFrame, output_col: str, config: ChunkingConfig
) -> DataFrame:
    id_col = unique_column_name(documents, "span_owner")
    version_col = unique_column_name(documents, "span_version")
    spans = _find_repeated_spans(
        chunk_documents(documents, config), config.passage_words
    ).toDF(id_col, version_col, output_col)
    same_id = F.col("doc_id").cast("long") == F.col(id_col)
    join_condition = same_id & (
        F.hash(F.col("text").cast("string")) == F.col(version_col)
    )
    return (
        documents.join(spans, join_condition, "left")
        .withColumn(output_col, F.coalesce(output_col, F.array()))
        .drop(id_col, version_col)
    )


def _remove_spans(spans: Column) -> Column:
    """Return ``text`` with the given byte ranges removed."""

    def join_gaps(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["stop"])
        stops = F.concat(spans["start"], F.array(F.length(data)))
        gaps = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substr(data, start + 1, stop - start).cast("string"),
        )
        return F.array_join(gaps, "")

    text = F.col("text").cast("string")
    return F.when(
        F.size(spans) > 0, F.transform(F.array(text.cast("binary")), join_gaps)[0]
    ).otherwise(text)
