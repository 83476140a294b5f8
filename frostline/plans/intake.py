"""Ingestion jobs: decode broker message dialects, parse staging lines and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import cargo
from frostline.functions.numbers import count_where
from frostline.functions.strict_json import variant_as_type
from frostline.sources import lines
from frostline.sources.inputs import read_table
from frostline.sources.messages import (
    DIALECT_FIELDS,
    FIRMWARE_FIELD_ALIASES,
    TOPIC_FILTER,
    parse_json_messages,
    matches_topic,
    parse_payloads,
    payload_error_expr,
    extract_reading_field,
)
from frostline.sources.tables import publish_table, publish_tables

# Fields extracted from extended messages, with their types. An ml_state key identifies the dialect, even if it is null.
EXTENDED_FIELDS = {
    "device_id": "string",
    "timestamp": "bigint",
    "shock_event": "boolean",
    "ml_confidence": "double",
    "ml_state": "variant",
    "ml_label": "string",
    "ml_reason": "string",
    "accel_x": "double",
    "accel_y": "double",
    "accel_z": "double",
}


def decode_dialects(messages: DataFrame, topic_filter: str = TOPIC_FILTER) -> DataFrame:
    """Decode each message's dialect, flags and road label, and mark alerts that a single-dialect bridge would drop."""
    fields = {"device_id": "string", "ml_state": "variant", **DIALECT_FIELDS}
    dialect = (
        F.when(F.isnotnull("body.ml_state"), "extended")
        .when(F.isnotnull("body.ml_shock_prediction"), "firmware")
        .when(F.isnotnull("body.is_shock"), "bridge")
        .otherwise("other")
    )

    def is_alert_lost(flag_col: str) -> Column:
        return F.col(flag_col) & ~variant_as_type(
            F.col(f"body.{flag_col}"), "boolean"
        ).eqNullSafe(True)

    decoded = parse_json_messages(messages, fields, topic_filter).select(
        "message_id",
        extract_reading_field("device_id"),
        dialect.alias("dialect"),
        *(
            extract_reading_field(name, all_dialects=True)
            for name in FIRMWARE_FIELD_ALIASES
        ),
        "body",
    )
    return decoded.withColumn(
        "alert_lost", is_alert_lost("is_shock") | is_alert_lost("is_spoil")
    ).drop("body")


@job
def message_dialect_decode(
    spark: SparkSession, data_dir: str, topic_filter: str = TOPIC_FILTER
) -> DataFrame:
    """Decode flags and road labels from every message dialect, and mark the alerts that the strict bridge drops."""
    return decode_dialects(read_table(spark, data_dir, "broker_messages"), topic_filter)


def decode_extended(messages: DataFrame, topic_filter: str = TOPIC_FILTER) -> DataFrame:
    """Extract typed fields from messages that have a motion state, without type coercion or default values."""
    # Pre-filter to avoid parsing every payload: the key can only appear literally or through JSON escapes.
    payload_text = F.col("payload").cast("string")
    candidates = messages.filter(
        payload_text.contains("ml_state") | payload_text.contains("\\")
    )
    decoded = parse_json_messages(candidates, EXTENDED_FIELDS, topic_filter).select(
        "message_id", "body.*"
    )
    return decoded.filter(F.isnotnull("ml_state")).withColumn(
        "ml_state", variant_as_type(F.col("ml_state"), "bigint")
    )


@job
def extended_payload_decode(
    spark: SparkSession, data_dir: str, topic_filter: str = TOPIC_FILTER
) -> DataFrame:
    """Extract the accelerometer values and motion state that the bridge discards from extended messages."""
    return decode_extended(read_table(spark, data_dir, "broker_messages"), topic_filter)


def rejected_messages(
    messages: DataFrame, topic_filter: str = TOPIC_FILTER
) -> DataFrame:
    """Return messages that fail the topic filter or payload parsing, unmodified, with the rejection ``reason``."""
    reason = F.when(~matches_topic(topic_filter), "off_topic").otherwise(
        payload_error_expr()
    )
    rejected = parse_payloads(messages, {"timestamp": "variant"}).filter(
        ~matches_topic(topic_filter) | F.isnull("body")
    )
    return rejected.select(*messages.columns, reason.alias("reason"))


@job
def message_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic_filter: str = TOPIC_FILTER,
) -> DataFrame:
    """Quarantine broker messages that yield no reading in ``rejected_messages``, and list their rejection reasons."""
    rejected = rejected_messages(
        read_table(spark, data_dir, "broker_messages"), topic_filter
    )
    quarantined = publish_table(rejected, "rejected_messages", output_dir)
    payload_bytes = F.octet_length("payload").cast("bigint")
    return quarantined.select(
        "message_id", "topic", "reason", payload_bytes.alias("payload_bytes")
    )


def count_lines_by_file(parsed_lines: DataFrame) -> DataFrame:
    """Count accepted and rejected lines per file."""
    return parsed_lines.groupBy("file_id").agg(
        count_where(F.isnull("reason")).alias("accepted_count"),
        F.count("reason").alias("rejected_count"),
    )


@job
def staging_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the staging lines that fail validation, with the rejection reason.

    Writes the lines to ``rejected_lines`` and the per-file counts to ``staging_file_counts``.
    """
    parsed_lines = lines.parse_staging(read_table(spark, data_dir, "staging_lines"))
    tables = {
        "rejected_lines": lines.rejected(parsed_lines),
        "staging_file_counts": count_lines_by_file(parsed_lines),
    }
    return publish_tables(tables, output_dir)["rejected_lines"]


def assess_frozen_goods(
    staging_lines: DataFrame, limit: float = cargo.FROZEN_LIMIT
) -> DataFrame:
    """Return each frozen-goods van's status: spoiled if any temperature exceeds ``limit``, ignoring device flags."""
    is_thawed = F.col("temp_c") > limit
    device_stats = (
        lines.parse_frozen_goods_readings(staging_lines)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.max("temp_c").alias("max_temp"),
            count_where(is_thawed).alias("thawed_readings"),
            F.min(F.when(is_thawed, F.col("timestamp"))).alias("first_thaw_ts"),
        )
    )
    return device_stats.withColumn("status", cargo.status(F.col("thawed_readings") > 0))


@job
def frozen_cargo_status(
    spark: SparkSession, data_dir: str, limit: float = cargo.FROZEN_LIMIT
) -> DataFrame:
    """Parse readings in the frozen-goods staging layout and check each van against the frozen temperature limit."""
    return assess_frozen_goods(read_table(spark, data_dir, "staging_lines"), limit)
