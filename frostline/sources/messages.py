"""MQTT topic filtering and JSON payload decoding for broker messages.

Payloads come in three dialects. The firmware sends ``ml_shock_prediction``, ``ml_road_surface`` and
``ml_spoilage_risk`` as strings; the bridge dialect uses ``is_shock``, ``road_surface`` and ``is_spoil``; extended
messages add accelerometer and motion state fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions import strict_json
from frostline.functions.times import format_iso_timestamp
from frostline.operators.columns import compute_once, repartition_small_scan
from frostline.sources import schemas

TOPIC_PREFIX = "fleet/telemetry/"
TOPIC_FILTER = f"{TOPIC_PREFIX}#"

# JSON keys read by the bridge, mapped to their data type and the default for missing or wrongly typed values.
BRIDGE_FIELDS = {
    "device_id": ("string", "unknown"),
    "temp_c": ("double", 0.0),
    "humidity": ("double", 0.0),
    "is_shock": ("boolean", False),
    "road_surface": ("string", "Smooth"),
    "is_spoil": ("boolean", False),
    "latitude": ("double", 0.0),
    "longitude": ("double", 0.0),
    "timestamp": ("bigint", 0),
}

# Firmware aliases for three of the bridge fields.
FIRMWARE_FIELD_ALIASES = {
    "is_shock": "ml_shock_prediction",
    "road_surface": "ml_road_surface",
    "is_spoil": "ml_spoilage_risk",
}

# Data types for those fields and their aliases. Flags may be booleans or strings, so they are parsed as variants.
DIALECT_FIELDS = {
    key: "string" if name == "road_surface" else "variant"
    for name, alias in FIRMWARE_FIELD_ALIASES.items()
    for key in (name, alias)
}


def matches_topic(topic_filter: str = TOPIC_FILTER) -> Column:
    """Match ``topic`` against an MQTT filter, where ``+`` matches one level and a trailing ``#`` zero or more."""
    topic = F.col("topic")
    prefix = topic_filter.removesuffix("/#")
    if topic_filter == "#":
        return topic.isNotNull()
    if "+" not in prefix.split("/"):
        return (
            topic == prefix
            if prefix == topic_filter
            else (topic == prefix) | topic.startswith(f"{prefix}/")
        )
    pattern = "/".join(
        "[^/]*" if level == "+" else re.escape(level) for level in prefix.split("/")
    )
    return topic.rlike(
        rf"\A{pattern}" + (r"\z" if prefix == topic_filter else r"(?:/|\z)")
    )


def parse_payloads(df: DataFrame, fields: strict_json.Fields) -> DataFrame:
    """Add ``text`` (the payload decoded as UTF-8) and ``body`` (a typed struct, null unless it is one JSON object)."""
    text = F.col("text")
    fast_result = F.col("_quick")
    fallback_result = F.col("_careful")
    df.sparkSession.conf.set(strict_json.ALLOW_DUPLICATE_KEYS_SETTING, "true")
    parsed_df = (
        repartition_small_scan(df)
        .withColumn("text", strict_json.decode_utf8_lossy(F.col("payload")))
        .withColumn("text", strict_json.prune_to_parser_limits(text))
        .withColumn("_quick", strict_json.fast_parse(text, fields))
        .withColumn("_careful", strict_json.fallback_parse(text, fast_result, fields))
    )
    return compute_once(
        parsed_df,
        body=strict_json.build_typed_struct(text, fast_result, fallback_result, fields),
    ).drop("_quick", "_careful")


def parse_json_messages(
    df: DataFrame, fields: strict_json.Fields, topic_filter: str = TOPIC_FILTER
) -> DataFrame:
    """Return messages that match ``topic_filter`` and have a JSON object payload, parsed into ``body``."""
    return parse_payloads(df.filter(matches_topic(topic_filter)), fields).filter(
        F.isnotnull("body")
    )


def extract_reading_field(name: str, all_dialects: bool = False) -> Column:
    """Extract a ``body`` field or its bridge default. With ``all_dialects``, the firmware alias takes precedence."""
    data_type, default = BRIDGE_FIELDS[name]
    values = [F.col(f"body.{name}")]
    if all_dialects and name in FIRMWARE_FIELD_ALIASES:
        values.insert(0, F.col(f"body.{FIRMWARE_FIELD_ALIASES[name]}"))
        if data_type == "boolean":
            values = [strict_json.variant_as_boolean(value) for value in values]
    return F.coalesce(*values, F.lit(default)).alias(name)


def decode_readings(df: DataFrame, all_dialects: bool = False) -> DataFrame:
    """Decode messages into staging log rows. For invalid payloads, ``rejection`` holds the raw message and reason."""
    fields = {name: data_type for name, (data_type, _) in BRIDGE_FIELDS.items()} | (
        DIALECT_FIELDS if all_dialects else {}
    )
    rejection = F.struct(*df.columns, payload_error_expr().alias("reason"))
    return parse_payloads(df, fields).select(
        "message_id",
        *(extract_reading_field(name, all_dialects) for name in BRIDGE_FIELDS),
        format_iso_timestamp("received_at").alias("ingested_at"),
        F.when(F.isnull("body"), rejection).alias("rejection"),
    )


def payload_error_expr() -> Column:
    """Return a parsed payload's rejection reason: ``empty``, ``not_object``, ``invalid_json``, or null if valid."""
    return (
        F.when(F.isnotnull("body"), F.lit(None))
        .when(F.octet_length("payload") == 0, "empty")
        .when(strict_json.is_json(F.col("text")), "not_object")
        .otherwise("invalid_json")
    )


def staged_to_readings(staged_df: DataFrame) -> DataFrame:
    """Rename and cast the bridge's staging log columns to match the archive schema."""
    return staged_df.select(
        F.col("message_id").alias("reading_id"),
        *(
            F.col(source_name).cast(target_field.dataType).alias(target_field.name)
            for source_name, target_field in zip(
                schemas.STAGING_LOG.names[1:], schemas.STAGING
            )
        ),
    )
