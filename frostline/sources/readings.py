"""Filtering and cleaning of archive and location log rows for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.geo import has_gps_fix
from frostline.functions.numbers import finite_or_null, finite_columns, is_finite
from frostline.functions.times import (
    is_valid_epoch,
    parse_iso_timestamp,
    parse_log_timestamp,
    seconds_between,
)
from frostline.operators.columns import compute_once
from frostline.operators.sequences import HotKeys, ChunkedSequences


def get_timestamped_readings(archive_df: DataFrame) -> DataFrame:
    """Return archive rows with a device ID and a valid timestamp, setting non-finite ``temp_c`` values to null."""
    return archive_df.filter(F.isnotnull("device_id") & is_valid_epoch()).withColumn(
        "temp_c", finite_or_null("temp_c")
    )


def get_temperature_points(archive_df: DataFrame) -> DataFrame:
    """Return time series points from rows with a device ID, a valid timestamp and a finite temperature."""
    is_valid = F.isnotnull("device_id") & is_valid_epoch() & is_finite("temp_c")
    return archive_df.filter(is_valid).select(
        "reading_id", "device_id", "timestamp", "temp_c"
    )


def build_temperature_series(archive_df: DataFrame) -> ChunkedSequences:
    """Build each device's temperature series, ordered by timestamp with ``reading_id`` as the tiebreaker."""
    hot_keys = HotKeys.find(archive_df, "device_id")
    return ChunkedSequences.cut_hot_keys(
        get_temperature_points(archive_df), hot_keys, ["timestamp", "reading_id"]
    )


def with_sync_lag(archive_df: DataFrame) -> DataFrame:
    """Add the ``ingested_time`` and ``processed_time`` timestamps, and the ``sync_lag`` between them in seconds."""
    parsed_df = compute_once(
        archive_df,
        ingested_time=parse_iso_timestamp("ingested_at"),
        processed_time=parse_iso_timestamp("processed_at"),
    )
    return parsed_df.withColumn(
        "sync_lag", seconds_between("ingested_time", "processed_time")
    )


def parse_positions(location_log_df: DataFrame) -> DataFrame:
    """Parse every log row's timestamp into ``logged_at``. Invalid timestamps and non-finite coordinates become null."""
    parsed_df = compute_once(location_log_df, logged_at=parse_log_timestamp())
    return parsed_df.select(
        "device_id", "logged_at", *finite_columns("latitude", "longitude")
    )


def get_valid_fixes(location_log_df: DataFrame) -> DataFrame:
    """Return parsed log rows that have a device ID, a parseable timestamp and a valid GPS fix."""
    fixes_df = location_log_df.filter(F.isnotnull("device_id") & has_gps_fix())
    return (
        compute_once(fixes_df, logged_at=parse_log_timestamp())
        .filter(F.isnotnull("logged_at"))
        .drop("timestamp")
    )
