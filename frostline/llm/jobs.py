"""Jobs that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm import (
    bpe,
    chat,
    fingerprints,
    jaccard,
    language,
    layouts,
    packing,
    search,
    sharding,
    substrings,
    warc,
)
from frostline.operators.columns import repartition_small_scan
from frostline.session import resolve_output_dir

QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20
NUM_SHARDS = 8

NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS whole
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.whole, other.whole)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % {QUERY_SAMPLE_INTERVAL} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= {NUM_NEIGHBOURS}
"""

ARCHIVED_PAGES_SQL = f"""
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) AS original FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= {warc.MIN_REVISIT_BYTES} AND original IS NOT NULL, 'revisit', 'response') AS record_type,
    if(payload_bytes >= {warc.MIN_REVISIT_BYTES}, original, NULL) AS refers_to
FROM originals
"""


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet`` from a data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's sequence and offset."""
    return build_packing_plan(repartition_small_scan(read_corpus(spark, data_dir)))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return the sequence and offset of every document piece, with a checksum in place of its token ids."""
    pieces = packing.split_documents(documents)
    return packing.assign_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each sequence's token ids and piece lengths."""
    return packing.pack_documents(repartition_small_scan(read_corpus(spark, data_dir)))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training text, with the assistant spans as the loss mask."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias(
        "record"
    )
    records = read_corpus(spark, data_dir, "conversations").select(
        "conv_id", F.col("turn").alias("position"), record
    )
    return chat.format_chats(layouts.normalize_turns(records))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's bottom-k fingerprint and estimated distinct shingle count."""
    fingerprinted = fingerprints.fingerprint_documents(read_corpus(spark, data_dir))
    return fingerprinted.select("doc_id", "fingerprint", "distinct_shingles")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A third is held out of training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = repartition_small_scan(read_corpus(spark, data_dir)).withColumn(
        "held_out", held_out
    )
    model = language.fit_languages(documents.filter(~F.col("held_out")))
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and the digests of its token ids and decoded text."""
    documents = repartition_small_scan(read_corpus(spark, data_dir))
    return bpe.round_trip(documents).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    archive_dir = f"{resolve_output_dir(spark, output_dir)}/warc"
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign all documents to shards of roughly equal byte size.

    ``law`` names the balancing strategy. ``grown_shard``, a document's shard if one more shard were added, is null
    because this strategy would move every shard boundary.
    """
    assignments = sharding.shard_documents(read_corpus(spark, data_dir), shards)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any passage of 50 or more words that appears in an earlier document."""
    return substrings.remove_repeated_passages(
        repartition_small_scan(read_corpus(spark, data_dir))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantized inner product, excluding self-matches."""
    vectors = search.quantize(read_corpus(spark, data_dir, "embeddings"))
    return search.top_k_search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
        skip_own_id=True,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return jaccard.similarity_classes(
        repartition_small_scan(read_corpus(spark, data_dir))
    )
