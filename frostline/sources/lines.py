"""Parsing and validation of staging file and master log lines."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.functions.fields import (
    decimal_field,
    integer_field,
    plain_fields,
    quoted_fields,
    text_field,
    unquote,
)
from frostline.operators.columns import compute_once
from frostline.sources import schemas

# The first field of a header line in the standard and frozen-goods schemas, respectively.
HEADER_PREFIXES = ("device_id", "timestamp")

# Schema of the staging files written by frozen-goods vans.
FROZEN_GOODS_SCHEMA = (
    "timestamp bigint, device_id string, temp_c double, humidity double, vibration_z double, latitude double, "
    "longitude double, ml_shock_prediction string, ml_road_surface string, ml_spoilage_risk string, "
    "ml_anomaly_score double"
)

_PARSERS = {
    schemas.TEXT: text_field,
    schemas.NUMBER: decimal_field,
    schemas.WHOLE: integer_field,
}


def parse_staging(lines_df: DataFrame) -> DataFrame:
    """Add the ten parsed staging fields, ``field_count`` and a rejection ``reason`` (null for valid lines).

    Staging lines are never quoted. Floating-point fields may be empty or ``NaN``, and the timestamp may be empty.
    """
    null_tokens = {schemas.NUMBER: ("", "NaN"), schemas.WHOLE: ("",)}
    return _parse_lines(
        lines_df, schemas.STAGING, plain_fields, lambda field: field, null_tokens
    )


def parse_master_log(lines_df: DataFrame) -> DataFrame:
    """Add the eleven parsed master log fields, ``field_count`` and a rejection ``reason`` (null for valid lines).

    Lines are RFC 4180 records. The timestamp is required, since a missing one indicates a header or a row with shifted
    columns that was previously archived as data.
    """
    return _parse_lines(
        lines_df,
        schemas.MASTER_LOG,
        quoted_fields,
        unquote,
        {schemas.NUMBER: ("",), schemas.WHOLE: ()},
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``line_id`` and the typed fields for the valid lines of a parsed log."""
    return parsed_df.filter(F.isnull("reason")).drop(
        "file_id", "line", "field_count", "reason"
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines of a parsed log with their raw text and rejection reason."""
    return parsed_df.filter(F.isnotnull("reason")).select(
        "line_id", "file_id", "reason", "field_count", "line"
    )


def parse_frozen_goods_readings(lines_df: DataFrame) -> DataFrame:
    """Parse the staging lines that match the frozen-goods schema. Malformed numbers become null."""
    schema = StructType.fromDDL(FROZEN_GOODS_SCHEMA)
    split_df = compute_once(lines_df, _fields=plain_fields(F.col("line"))).filter(
        F.size("_fields") == len(schema)
    )
    typed_cols = [
        _PARSERS[field.dataType](F.get("_fields", index)).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return split_df.select(*typed_cols).dropna(subset=["timestamp", "device_id"])


def _parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    split_line: Callable[[Column], Column],
    decode_field: Callable[[Column], Column],
    null_tokens: dict[object, Sequence[str]],
) -> DataFrame:
    """Parse and validate lines. ``null_tokens`` maps each numeric type to the strings accepted as missing values."""
    raw_names = {field.name: f"_raw_{field.name}" for field in schema}
    raw_cols = {
        raw_names[name]: decode_field(F.get("_fields", index))
        for index, name in enumerate(schema.names)
    }
    typed_cols = {
        field.name: _PARSERS[field.dataType](F.col(raw_names[field.name]))
        for field in schema
    }
    malformed_checks = [
        F.isnull(field.name)
        & ~F.col(raw_names[field.name]).isin(*null_tokens[field.dataType])
        for field in schema
        if field.dataType in null_tokens
    ]
    field_count = F.col("field_count")
    reason = (
        F.when(F.col("line") == "", "blank")
        .when(field_count.isNull(), "bad_quoting")
        .when(
            F.col("device_id").isin(*HEADER_PREFIXES)
            & ((field_count != len(schema)) | F.col("_damaged")),
            "header",
        )
        .when(field_count < len(schema), "too_few_fields")
        .when(field_count > len(schema), "too_many_fields")
        .when(F.isnull("device_id"), "missing_device")
        .when(F.col("_damaged"), "bad_number")
    )
    split_df = lines_df.withColumn("_fields", split_line(F.col("line"))).withColumns(
        raw_cols
    )
    parsed_df = compute_once(
        split_df, **typed_cols, field_count=F.array_size("_fields")
    )
    parsed_df = parsed_df.withColumn("_damaged", reduce(operator.or_, malformed_checks))
    return parsed_df.select(
        *lines_df.columns, *schema.names, "field_count", reason.alias("reason")
    )
