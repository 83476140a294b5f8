"""Strict parsing of CSV lines and their fields.

Spark's CSV reader and casts are permissive: they trim whitespace and accept ``Infinity`` or ``1d`` as numbers. That
would let malformed lines through, so each field's format is validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"

# Matches one RFC 4180 field. Possessive quantifiers keep long fields from overflowing the regex engine's stack.
_CSV_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'


def decimal_field(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent as a double; null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def integer_field(text: Column) -> Column:
    """Parse a 64-bit integer; null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def text_field(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return F.when(text != "", text)


def plain_fields(line: Column) -> Column:
    """Split a line on every comma, with no quote handling."""
    return F.split(line, ",")


def quoted_fields(line: Column) -> Column:
    """Split an RFC 4180 record into fields, preserving their quotes; null if the line is malformed."""
    is_valid_record = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    is_plain = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    return F.when(is_plain, plain_fields(line)).when(is_valid_record, fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from an RFC 4180 field and unescape doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
