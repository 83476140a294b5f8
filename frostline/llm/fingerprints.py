"""Bottom-k sketches of word shingles, implemented as column expressions.

A sketch is the sorted array of a text's ``k`` smallest distinct shingle hashes. It contains all of the text's hashes up
to its maximum, so two sketches give an unbiased sample of both texts up to the smaller of their maximums. A text with
fewer than ``k`` shingles is captured completely, and estimates between such texts are exact.

Text is lowercased and split on whitespace. A text shorter than one shingle gives a single shingle of all its words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.frames import text_or_empty

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = (1 << 63) - 1
_HEX_DIGITS = 16


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the ``sketch`` of the full ``text``, its hex-encoded ``fingerprint``, and a ``distinct_shingles`` estimate.

    Identical texts have identical fingerprints. Null or blank text gives an empty fingerprint. Rows are sketched
    independently, so duplicates are preserved and empty input gives empty output. Other columns pass through unchanged,
    including nulls; existing columns with the output names are replaced.
    """
    sketched_df = documents.withColumn(
        "sketch", sketch(text_or_empty(), k, shingle_words)
    )
    hashes = F.col("sketch")
    return sketched_df.withColumns(
        {
            "fingerprint": to_hex(hashes),
            "distinct_shingles": estimate_distinct_count(hashes, k),
        }
    )


def merge_sketches(df: DataFrame, key: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Merge the ``sketch`` column by ``key``, for example across a book's chapters or a source's documents.

    The result is the sketch of the union of their shingles. Null keys form a group, and null sketches count as empty.
    Spark keeps only ``k`` hashes per key in each task before shuffling by key (for ``k`` up to 1,000).
    """
    hashes = df.select(
        F.col(key).alias("key"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k_df = hashes.withColumn("place", rank).filter(F.col("place") <= k)
    return bottom_k_df.groupBy(F.col("key").alias(key)).agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the ``k`` smallest distinct shingle hashes of a text."""
    return _bottom_k(shingle_hashes(text, shingle_words), k)


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a 63-bit hash for each shingle, in text order."""

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        return F.transform(
            start_words,
            lambda word, i: F.shiftrightunsigned(
                F.xxhash64(
                    word,
                    *(F.get(words, i + offset) for offset in range(1, shingle_words)),
                ),
                1,
            ),
        )

    return _evaluate_once(
        F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\S+"), 0), hash_shingles
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union. Chunks of a text must overlap by shingle size minus one."""
    return _bottom_k(F.concat(left, right), k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = (
        _count_hashes_in_range(left, right, k)
        + _count_hashes_in_range(right, left, k)
        - intersection_size
    )
    return F.when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    Returns 1 if ``query`` has no shingles, and null if ``reference`` is so much larger that none of them are sampled.
    """
    overlap = F.size(F.array_intersect(query, reference))
    return F.when(F.size(query) == 0, 1.0).otherwise(
        F.try_divide(overlap, _count_hashes_in_range(query, reference, k))
    )


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, with a relative error of about ``1 / sqrt(k)``."""
    estimate = F.try_divide(F.lit((k - 1) * float(_MAX_HASH)), F.get(hashes, k - 1))
    return F.coalesce(estimate, F.size(hashes).cast("double"))


def to_hex(hashes: Column) -> Column:
    """Serialize a sketch to a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")),
            "",
        )
    )


def from_hex(fingerprint: Column) -> Column:
    """Parse a sketch serialized by ``to_hex``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _count_hashes_in_range(hashes: Column, other: Column, k: int) -> Column:
    """Count the hashes that fall within the range fully covered by the ``other`` sketch."""
    upper_bound = F.coalesce(F.get(other, k - 1), F.lit(_MAX_HASH))
    return _evaluate_once(
        upper_bound,
        lambda limit: F.size(F.filter(hashes, lambda value: value <= limit)),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so array functions don't recompute it for every element."""
    return F.transform(F.array(value), func)[0]
