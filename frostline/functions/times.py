"""Helpers for device timestamps, ISO 8601 strings and bridge-to-archive lag, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.functions.numbers import as_column

MINUTE = 60
HOUR = 3600
DAY = 86400

# Valid epoch seconds range from 1 to the start of 2100; the bridge writes 0 for a missing timestamp.
MAX_EPOCH_SECONDS = 4102444800

# Thresholds for the dashboard's lag gauge, in seconds.
LATE_FROM = 15
LATE_UNTIL = 60

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
)
_DIGITS_PATTERN = r"\A\d+\z"


def is_valid_epoch(column: Column | str = "timestamp") -> Column:
    """Return whether epoch seconds are within the valid range."""
    return as_column(column).between(1, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(column: Column | str = "timestamp") -> Column:
    """Convert epoch seconds to a timestamp; null if out of range."""
    return F.when(is_valid_epoch(column), F.timestamp_seconds(column))


def parse_iso_timestamp(column: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with optional fractional seconds and zone (default UTC); null if invalid.

    Spark's cast validates the date but also accepts padded and date-only strings, so a regex checks the format first.
    """
    text = as_column(column)
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    text_with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(text_with_zone)
    )


def parse_log_timestamp(column: Column | str = "timestamp") -> Column:
    """Parse a location log timestamp given as epoch seconds or an ISO 8601 string; null if invalid."""
    text = as_column(column)
    return F.when(
        text.rlike(_DIGITS_PATTERN), epoch_to_timestamp(text.try_cast("bigint"))
    ).otherwise(parse_iso_timestamp(text))


def format_iso_timestamp(column: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffffZ``."""
    micros = F.unix_micros(column)
    micros_of_day = F.pmod(micros, DAY * 1_000_000)

    def format_part(unit_micros: int, modulus: int, width: int) -> Column:
        return F.lpad(
            (F.floor(micros_of_day / unit_micros) % modulus).cast("string"), width, "0"
        )

    date = utc_date((micros - micros_of_day) / 1_000_000).cast("string")
    second = 1_000_000
    time = F.concat_ws(
        ":",
        format_part(HOUR * second, 24, 2),
        format_part(MINUTE * second, 60, 2),
        format_part(second, 60, 2),
    )
    return F.concat(
        date, F.lit("T"), time, F.lit("."), format_part(1, 1_000_000, 6), F.lit("Z")
    )


def utc_date(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(epoch_seconds) / DAY).cast("int"))


def ceil_to_epoch_second(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding up."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(timestamp) + 999_999))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in seconds, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def sync_lag() -> Column:
    """Return an archive row's bridge-to-archive lag in seconds; null if either timestamp is invalid."""
    return seconds_between(
        parse_iso_timestamp("ingested_at"), parse_iso_timestamp("processed_at")
    )


def lag_band(column: Column | str) -> Column:
    """Classify a lag into a gauge band: ``normal``, ``late`` or ``over``."""
    lag = as_column(column)
    return (
        F.when(lag < LATE_FROM, "normal")
        .when(lag <= LATE_UNTIL, "late")
        .when(lag > LATE_UNTIL, "over")
    )
