"""Strict RFC 8259 JSON parsing, with typed access to an object's top-level keys.

``from_json`` stops after the first value and ignores the rest. To detect trailing text, each payload is wrapped in an
array between two sentinels (``seal``) that hold its checksum. The array parses as [sentinel, value, sentinel] only if
the payload is exactly one value.

Nearly all payloads take the fast path, a single parse directly into the target types. It fails on both syntax errors
and type mismatches, and its output is then unreliable. Only those payloads take the fallback path, where they are
revalidated and parsed as variants, which preserve the original JSON types.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Fields = Mapping[str, str]
"""Maps keys to types: ``string``, ``boolean``, ``bigint``, ``double``, or ``variant`` for any value including null."""

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}

# Without this setting, an object value with duplicate keys is skipped as unparseable.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# The parser's key length limit is not configurable. Its nesting limit must stay because variants are built recursively.
_MAX_KEY_LENGTH = 50_000
_MAX_NESTING_DEPTH = 990

# Matches a string (plus the trailing colon for a key), a run of text with no strings or brackets, or one bracket.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.?)*+"?(?:[ \t\r\n]*+:)?|[^"\[\]{}]++|.'
_KEY_PATTERN = (
    r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"[ \t\r\n]*+:\z'
)

# Variant types accepted for each target type. A bigint must have no fraction or exponent.
_VARIANT_TYPES = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
}


def decode_utf8_lossy(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type and depth; never null.

    The parser skips the value without materializing it. Only a single value is valid both after a key and in an array.
    """

    def is_valid_when_wrapped(wrapper: Column) -> Column:
        document = F.concat(wrapper[0], text, wrapper[1])
        parsed = _parse_with_checksum(
            document,
            [],
            {**_STRICT_JSON_OPTIONS, "maxNestingDepth": _NO_LIMIT},
            seal=_checksum(text),
        )
        return F.exists(F.array(parsed), lambda result: _is_valid_parse(text, result))

    return F.forall(
        F.lit([['{"value":', "}"], ['{"value":[', "]}"]]), is_valid_when_wrapped
    ).eqNullSafe(True)


def prune_to_parser_limits(text: Column) -> Column:
    """Prune long keys and nested values from valid JSON that may exceed parser limits. Other text is unchanged."""

    def blank_long_key(token: Column) -> Column:
        return F.when(
            (F.octet_length(token) > _MAX_KEY_LENGTH) & token.rlike(_KEY_PATTERN), '"":'
        ).otherwise(token)

    def append_if_top_level(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        new_text = F.when(
            F.least(acc["depth"], depth) <= 1, F.concat(acc["text"], token)
        ).otherwise(acc["text"])
        return F.struct(depth.alias("depth"), new_text.alias("text"))

    tokens = F.transform(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), blank_long_key
    )
    pruned = F.aggregate(
        tokens,
        F.struct(F.lit(0).alias("depth"), F.lit("").alias("text")),
        append_if_top_level,
    )["text"]
    size = F.octet_length(text)
    may_be_deep = (size > _MAX_NESTING_DEPTH) & (
        F.regexp_count(text, F.lit(r"[\[{]")) > _MAX_NESTING_DEPTH
    )
    return F.when(
        ((size > _MAX_KEY_LENGTH) | may_be_deep) & is_json(F.array_join(tokens, "")),
        pruned,
    ).otherwise(text)


def fast_parse(text: Column, fields: Fields) -> Column:
    """Parse directly into the target types. Strings are read as variants, as the parser coerces any value to string."""
    ddl_fields = [
        f"`{key}`: {'variant' if dtype == 'string' else dtype}"
        for key, dtype in fields.items()
    ]
    return _parse_with_checksum(
        text, ddl_fields, _STRICT_JSON_OPTIONS, seal=_checksum(text)
    )


def fallback_parse(text: Column, fast_result: Column, fields: Fields) -> Column:
    """Reparse the fields as variants; null unless the fast parse failed and the text is a single JSON object."""
    variants = F.from_json(
        text, ", ".join(f"`{key}` variant" for key in fields), _STRICT_JSON_OPTIONS
    )
    return F.when(
        fast_result["damage"].isNotNull() & text.rlike(r"\A\s*\{") & is_json(text),
        variants,
    )


def build_typed_struct(
    text: Column, fast_result: Column, fallback_result: Column, fields: Fields
) -> Column:
    """Build a typed struct from the fast or fallback parse; null unless the text is a single JSON object.

    Duplicate keys resolve to the last value. Missing, null or wrongly typed values become null; nothing is coerced.
    """
    parsed = F.get(fast_result["elements"], 1)
    fast_cols = [
        (
            variant_as_type(parsed[key], dtype) if dtype == "string" else parsed[key]
        ).alias(key)
        for key, dtype in fields.items()
    ]
    fallback_cols = [
        variant_as_type(fallback_result[key], dtype).alias(key)
        for key, dtype in fields.items()
    ]
    is_fast_valid = _is_valid_parse(text, fast_result) & parsed.isNotNull()
    return F.when(is_fast_valid, F.struct(*fast_cols)).when(
        fallback_result.isNotNull(), F.struct(*fallback_cols)
    )


def variant_as_type(value: Column, dtype: str) -> Column:
    """Cast a variant to ``dtype`` if its original JSON type matches, otherwise return null."""
    if dtype == "variant":
        return value
    source_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(source_type.isin(_VARIANT_TYPES[dtype]), value.try_cast(dtype))


def variant_as_boolean(value: Column) -> Column:
    """Parse a variant holding a boolean or the string "true" or "false" (case-insensitive); null otherwise."""
    text = F.lower(value.try_cast("string"))
    return F.when(text == "false", False).when(text == "true", True)


def _checksum(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def _parse_with_checksum(
    text: Column, ddl_fields: list[str], options: Mapping[str, str], seal: Column
) -> Column:
    sentinel = F.concat(F.lit('{"seal":"'), seal, F.lit('"}'))
    document = F.concat(
        F.lit('{"elements":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    element_schema = ", ".join([*ddl_fields, "seal: string"])
    return F.from_json(
        document, f"elements array<struct<{element_schema}>>, damage string", options
    )


def _is_valid_parse(text: Column, parsed: Column) -> Column:
    checksums = parsed["elements"]["seal"]
    checksums_match = (
        (F.size(checksums) == 3)
        & (F.get(checksums, 0) == _checksum(text))
        & (F.get(checksums, 2) == F.get(checksums, 0))
    )
    return parsed["damage"].isNull() & checksums_match
