"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit TF-IDF vector of its character n-grams. Each language has several centroids, fitted
by spherical k-means, so that different spellings and registers needn't share one mean. A text is assigned the language
of the centroid with the highest cosine similarity, and is rejected if that similarity is well below what is typical
for its length.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.batches import flatten_lists, iter_python_values
from frostline.llm.frames import unique_column_name, text_or_empty
from frostline.session import materialize

UNDETERMINED = "und"
FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 3
# These two limits bound the size of the model, which is sent to every task.
MAX_LANGUAGES = 512
FEATURES_PER_LANGUAGE = 4096

_K_MEANS_ITERATIONS = 15
_MIN_TEXTS_PER_CENTROID = 8
_SPACE = 32
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramVectorizer:
    """Counts hashed n-grams of lowercased text, treating everything except letters and combining marks as spaces."""

    word_characters: np.ndarray
    stretch: int = 1 << 18

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features of the full text and their counts, or empty arrays if it has no letters."""
        if not any(map(str.isalpha, text)):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        padded = f" {text.lower()} "
        feature_chunks = self._features(padded)
        if len(padded) <= self.stretch:
            return np.unique(next(feature_chunks), return_counts=True)
        counts = sum(
            np.bincount(features, minlength=1 << FEATURE_BITS)
            for features in feature_chunks
        )
        return np.flatnonzero(counts).astype(np.int32), counts[counts > 0]

    def unit_vector(self, text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct features and their L2-normalized TF-IDF weights, with sublinear term frequency."""
        features, counts = self.count(text)
        weights = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
        return features, weights / (np.linalg.norm(weights) or 1)

    def _features(self, text: str) -> Iterator[np.ndarray]:
        """Yield the features ending in each chunk of ``stretch`` characters, keeping array sizes bounded."""
        overlap = np.empty(0, np.uint32)
        for start in range(0, len(text), self.stretch):
            code_points = np.frombuffer(
                overlap.tobytes()
                + text[start : start + self.stretch].encode("utf-32-le"),
                np.uint32,
            )
            in_word = self.word_characters.take(code_points)
            code_points = np.where(in_word, code_points, _SPACE)[
                in_word | np.append(True, in_word[:-1])
            ]
            ngram_hashes = [code_points * _GOLDEN_RATIO]
            for n in range(1, MAX_NGRAM_LENGTH):
                ngram_hashes.append(
                    (
                        ngram_hashes[-1][:-1]
                        ^ ngram_hashes[-1][:-1] >> 15
                        ^ code_points[n:]
                    )
                    * _GOLDEN_RATIO
                )
            new_hashes = np.concatenate(
                [
                    hashes[max(0, len(overlap) - n) :]
                    for n, hashes in enumerate(ngram_hashes)
                ]
            )
            yield (new_hashes >> 32 - FEATURE_BITS).view(np.int32)
            overlap = code_points[1 - MAX_NGRAM_LENGTH :]


@dataclass(frozen=True)
class LanguageProfile:
    """A language's ``centroids`` (one row per feature) and median cosine similarity for each text size in ``sizes``."""

    language: str
    features: np.ndarray
    centroids: np.ndarray
    sizes: list[float]
    cosines: list[float]

    def usual_cosine(self, feature_count: int) -> float:
        """Return the typical nearest-centroid cosine similarity for texts with ``feature_count`` distinct n-grams."""
        return np.interp(np.log2(feature_count), [0, *self.sizes], [0, *self.cosines])


@dataclass(frozen=True)
class LanguageModel:
    """The inverse document frequency of every feature, and the language profiles in alphabetical order."""

    idf: np.ndarray
    profiles: list[LanguageProfile]


def fit_languages(
    documents: DataFrame, num_centroids: int = 4, texts_per_language: int = 2000
) -> LanguageModel:
    """Fit a language classifier on ``text`` and ``lang``. Rows with a null label or no letters are ignored.

    Document frequencies are computed over all labelled rows. Each language's centroids are fitted in a separate task
    from at most ``texts_per_language`` distinct, untruncated texts. The texts with the smallest hashes are sampled, so
    neither duplicates nor row order affect the sample.
    """
    vectorizer = NgramVectorizer(word_characters())
    labelled = documents.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(labelled, vectorizer)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [
                vectorizer.unit_vector(text, idf)
                for text in iter_python_values(batch["text"])
            ]
            features = pa.array(
                [features for features, _ in vectors], pa.list_(pa.int32())
            )
            weights = pa.array(
                [weights for _, weights in vectors], pa.list_(pa.float32())
            )
            yield batch.drop_columns("text").append_column(
                "features", features
            ).append_column("weights", weights)

    def fit_profile(vectors: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_fit_centroids(vectors.sort_by("draw"), num_centroids)]
        )

    vectors = _sample_per_language(labelled, texts_per_language).mapInArrow(
        vectorize, "lang string, draw long, features array<int>, weights array<float>"
    )
    fitted = vectors.groupBy("lang").applyInArrow(
        fit_profile,
        "lang string, features array<long>, centroids array<float>, sizes array<double>, cosines array<double>",
    )
    profiles = [
        LanguageProfile(
            lang,
            np.array(features),
            np.float32(centroids).reshape(len(features), -1),
            sizes,
            cosines,
        )
        for lang, features, centroids, sizes, cosines in fitted.collect()
    ]
    return LanguageModel(idf, sorted(profiles, key=lambda profile: profile.language))


def identify_languages(
    documents: DataFrame, model: LanguageModel, tolerance: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (nearest-centroid cosine similarity) and ``rejected``, based on the full ``text``.

    A text is rejected if its score is below ``1 - tolerance`` times the typical score for its language and length;
    ``lang_pred`` still holds the nearest language. Ties are broken alphabetically. A text that is null or has no
    letters is labelled ``und``, scores 0 and is rejected. A model with no languages labels every text ``und`` and
    doesn't reject those with letters. Rows are classified independently, so duplicates are kept and empty input
    produces empty output. Other columns pass through; existing columns with the output names are overwritten.
    """
    prediction_col = unique_column_name(documents, "verdict")
    predictions = documents.withColumn(
        prediction_col, _predict_language(model, tolerance)
    )
    return predictions.withColumns(
        {
            name: F.col(prediction_col)[name]
            for name in ("lang_pred", "score", "rejected")
        }
    ).drop(prediction_col)


def drop_rejected(
    documents: DataFrame, model: LanguageModel, tolerance: float = 0.4
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving all columns unchanged."""
    return documents.filter(~_predict_language(model, tolerance)["rejected"])


def _predict_language(model: LanguageModel, tolerance: float) -> Column:
    vectorizer = NgramVectorizer(word_characters())

    def predict(text: str, dense_buffer: np.ndarray) -> tuple[str, float, bool]:
        features, weights = vectorizer.unit_vector(text, model.idf)
        if not len(features) or not model.profiles:
            return UNDETERMINED, 0.0, not len(features)
        dense_buffer[features] = weights
        scores = [
            float((dense_buffer.take(profile.features) @ profile.centroids).max())
            for profile in model.profiles
        ]
        dense_buffer[features] = 0
        best_score = max(scores)
        best_profile = model.profiles[scores.index(best_score)]
        return (
            best_profile.language,
            min(best_score, 1.0),
            bool(
                best_score < (1 - tolerance) * best_profile.usual_cosine(len(features))
            ),
        )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_batch(texts: pa.Array) -> pa.Array:
        dense_buffer = np.zeros(1 << FEATURE_BITS, np.float32)
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
        }
        return pa.array(
            [predict(text, dense_buffer) for text in iter_python_values(texts)],
            pa.struct(fields),
        )

    return predict_batch(text_or_empty())


def _inverse_document_frequencies(
    labelled: DataFrame, vectorizer: NgramVectorizer
) -> np.ndarray:
    """Compute smoothed IDF weights. Each task counts into one dense array whose last slot holds its document count."""
    num_slots = (1 << FEATURE_BITS) + 1

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(num_slots, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for text in iter_python_values(batch["text"]):
                doc_counts[vectorizer.count(text)[0]] += 1
        yield pa.record_batch(
            {"slot": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    totals = (
        labelled.select("text")
        .mapInArrow(count_document_frequencies, "slot long, texts long")
        .groupBy("slot")
        .sum("texts")
        .toArrow()
    )
    doc_counts = np.zeros(num_slots)
    doc_counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.float32(1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1])))


def _sample_per_language(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample each language's texts by hash alone, so that only the sampled texts are shuffled.

    A language's count gives an estimate of its hash cutoff, so only slightly more hashes than needed are sorted.
    """
    hashed = labelled.select("lang", F.xxhash64("text").alias("draw"), "text")
    distinct_hashes = materialize(hashed.select("lang", "draw").distinct())
    counts = distinct_hashes.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    with_counts = distinct_hashes.join(
        F.broadcast(labelled.sparkSession.createDataFrame(counts)), "lang"
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    candidates = with_counts.filter(
        expected_rank <= 1.25 * texts_per_language + 64
    ).withColumn("place", rank)
    sampled_keys = materialize(
        candidates.filter(F.col("place") <= texts_per_language).select("lang", "draw")
    )
    return hashed.join(
        F.broadcast(sampled_keys), ["lang", "draw"], "left_semi"
    ).dropDuplicates(["lang", "draw"])


def _fit_centroids(vectors: pa.Table, num_centroids: int) -> dict:
    """Run spherical k-means on a language's top-weighted features, seeded by quantiles of similarity to its mean."""
    (features, offsets), (weights, _) = flatten_lists(
        vectors["features"]
    ), flatten_lists(vectors["weights"])
    total_weights = np.bincount(features, weights)
    top_features = np.sort(
        np.argsort(-total_weights, kind="stable")[
            : min(FEATURES_PER_LANGUAGE, np.count_nonzero(total_weights))
        ]
    )
    rows = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    is_top_feature = np.isin(features, top_features)
    matrix = np.zeros((len(vectors), len(top_features)), np.float32)
    matrix[
        rows[is_top_feature], np.searchsorted(top_features, features[is_top_feature])
    ] = weights[is_top_feature]

    num_centroids = max(1, min(num_centroids, len(matrix) // _MIN_TEXTS_PER_CENTROID))
    assignments = (
        np.argsort(np.argsort(matrix @ matrix.sum(axis=0), kind="stable"))
        * num_centroids
        // len(matrix)
    )
    for _ in range(_K_MEANS_ITERATIONS):
        sums = matrix.T @ np.float32(assignments[:, None] == np.unique(assignments))
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=0), np.finfo(np.float32).tiny
        )
        cosines = matrix @ centroids
        assignments = cosines.argmax(axis=1)

    log_sizes = np.log2(np.maximum(np.diff(offsets), 1))
    best_cosines = cosines.max(axis=1)
    bucket_masks = [
        log_sizes.astype(int) == bucket for bucket in np.unique(log_sizes.astype(int))
    ]
    return {
        "lang": vectors["lang"][0].as_py(),
        "features": top_features,
        "centroids": centroids.ravel(),
        "sizes": [float(np.median(log_sizes[mask])) for mask in bucket_masks],
        "cosines": [float(np.median(best_cosines[mask])) for mask in bucket_masks],
    }


@cache
def word_characters() -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, that is true for Unicode letters and marks."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(sys.maxunicode + 1)
        ]
    )
