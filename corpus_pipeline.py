"""Build packed training sequences from raw documents: language filtering, document and substring dedup, and packing.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages but the last
preserve their input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.llm import jaccard, language, substrings
from frostline.llm.jobs import build_packing_plan, read_corpus
from frostline.operators.columns import repartition_small_scan
from frostline.session import resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop those that match no known language.

    Documents whose text is null or has no letters are also dropped. Labels and ids are optional.
    """
    docs = repartition_small_scan(docs)
    return language.drop_rejected(docs, language.fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the lowest id. Rows with a null id are kept."""
    return jaccard.drop_near_duplicates(repartition_small_scan(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that also occur in a document with a lower id, and drop documents that end up empty.

    Rows with null or empty text, or with a null id, pass through unchanged.
    """
    return substrings.drop_repeated_passages(repartition_small_scan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return each chunk's position. Null text is treated as empty."""
    return build_packing_plan(repartition_small_scan(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under the stage name in ``output_dir`` (default: a new shared directory).
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
