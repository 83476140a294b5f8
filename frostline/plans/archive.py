"""Datasets derived from the archive: typed, deduplicated, unioned with legacy readings, and exported as JSON."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions.flags import (
    SHOCK,
    SPOILAGE_RISK_COLUMN,
    dashboard_flag,
    worker_flag,
)
from frostline.functions.motion import ACCEL_COLUMNS
from frostline.functions.numbers import finite_or_null, finite_columns
from frostline.functions.times import epoch_to_timestamp, is_valid_epoch, lag_band
from frostline.sources import schemas
from frostline.sources.files import TEXT_LINES
from frostline.sources.inputs import read_table
from frostline.sources.readings import with_sync_lag
from frostline.sources.tables import export, publish_table

log = logging.getLogger(__name__)


def clean_archive(archive: DataFrame) -> DataFrame:
    """Add parsed timestamps, worker and dashboard flags, and sync lag to every row, preserving all raw values."""
    return with_sync_lag(archive).withColumns(
        {
            "raw_temp_c": F.col("temp_c"),
            "temp_c": finite_or_null("temp_c"),
            "is_shock": worker_flag(SHOCK),
            "is_spoil": worker_flag(SPOILAGE_RISK_COLUMN),
            "dashboard_shock": dashboard_flag(SHOCK),
            "dashboard_spoil": dashboard_flag(SPOILAGE_RISK_COLUMN),
            "event_time": epoch_to_timestamp(),
            "lag_band": lag_band("sync_lag"),
        }
    )


@job
def telemetry_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned archive for downstream analysis and return its typed columns."""
    published = publish_table(
        clean_archive(read_table(spark, data_dir, "telemetry")),
        "telemetry_clean",
        output_dir,
    )
    flag_cols = ("is_shock", "is_spoil", "dashboard_shock", "dashboard_spoil")
    time_cols = ("event_time", "ingested_time", "processed_time")
    return published.select(
        "reading_id",
        "device_id",
        "temp_c",
        *flag_cols,
        *time_cols,
        "sync_lag",
        "lag_band",
    )


def history(archive: DataFrame, legacy_readings: DataFrame) -> DataFrame:
    """Union current and legacy readings, filling columns missing from either schema with null."""
    common_cols = [
        "device_id",
        "timestamp",
        *finite_columns("temp_c", "humidity", "latitude", "longitude"),
    ]
    current = archive.select(
        F.lit("current").alias("source"),
        *common_cols,
        "ml_road_surface",
        *(F.lit(None).cast("double").alias(axis) for axis in ACCEL_COLUMNS),
        worker_flag(SHOCK).alias("is_shock"),
        worker_flag(SPOILAGE_RISK_COLUMN).alias("is_spoil"),
    )
    legacy = legacy_readings.select(
        F.lit("legacy").alias("source"),
        *common_cols,
        *finite_columns(*ACCEL_COLUMNS),
        F.col("shock_event").eqNullSafe(True).alias("is_shock"),
    )
    return current.unionByName(legacy, allowMissingColumns=True)


@job
def unified_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine readings from the current and legacy schemas into one history table."""
    history_df = history(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "legacy_readings"),
    )
    return publish_table(history_df, "unified_history", output_dir)


def documents(archive: DataFrame) -> DataFrame:
    """Serialize each reading as a flat JSON ``document``. JSON has no NaN or infinity, so those become null."""
    columns = [
        (
            finite_or_null(field.name).alias(field.name)
            if field.dataType == schemas.NUMBER
            else field.name
        )
        for field in schemas.MASTER_LOG
    ]
    return archive.select(
        "reading_id",
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("document"),
    )


def write_documents(documents_df: DataFrame, output_dir: str | None) -> int:
    """Overwrite ``document_store`` with JSON lines and return the document count. Skip the write for empty input."""
    if documents_df.select().isEmpty():
        return 0
    observation = Observation()
    lines = documents_df.select("document").observe(
        observation, F.count("*").alias("documents")
    )
    export(lines, "document_store", output_dir, TEXT_LINES)
    return observation.get["documents"]


@job
def document_store_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the document store from the full archive, with one JSON document per reading."""
    documents_df = documents(read_table(spark, data_dir, "telemetry"))
    log.info("wrote %d documents", write_documents(documents_df, output_dir))
    return documents_df


def deduplicate(archive: DataFrame) -> DataFrame:
    """Keep the first row per device and timestamp, adding a ``copies`` count and a ``conflicting`` temperature flag.

    Rows without a device or a valid timestamp can't be matched, so their deduplication key includes ``reading_id``.
    """
    fallback_key = F.when(
        ~(F.isnotnull("device_id") & is_valid_epoch()).eqNullSafe(True),
        F.col("reading_id"),
    )
    value_cols = [
        name for name in archive.columns if name not in ("device_id", "timestamp")
    ]
    temperature = finite_or_null("temp_c")
    deduplicated = archive.groupBy("timestamp", "device_id", fallback_key).agg(
        F.min_by(F.struct(*value_cols), "reading_id").alias("first"),
        F.count("*").alias("copies"),
        (F.min(temperature) < F.max(temperature)).eqNullSafe(True).alias("conflicting"),
    )
    return deduplicated.select("*", "first.*").select(
        *archive.columns, "copies", "conflicting"
    )


@job
def reading_deduplication(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the archive by truck and timestamp into ``distinct_readings``, flagging conflicting duplicates."""
    published = publish_table(
        deduplicate(read_table(spark, data_dir, "telemetry")),
        "distinct_readings",
        output_dir,
    )
    return published.select(
        "reading_id",
        "device_id",
        "timestamp",
        *finite_columns("temp_c"),
        "ingested_at",
        "copies",
        "conflicting",
    )
