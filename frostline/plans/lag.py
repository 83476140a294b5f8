"""Sync lag metrics: the latency of readings between the bridge and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions.numbers import count_where, floor_to_multiple
from frostline.functions.times import (
    HOUR,
    parse_iso_timestamp,
    lag_band,
    seconds_between,
    utc_date,
)
from frostline.operators.sequences import ChunkedSequences, lag_value, running_sum
from frostline.sources.inputs import read_table
from frostline.sources.readings import with_sync_lag

# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000


def build_batch_sequence(batches: DataFrame) -> ChunkedSequences:
    """Build a single sequence from rows with unique ``processed_at`` values, chunked by their date-hour prefix."""
    return ChunkedSequences.cut_by(
        batches,
        [],
        ["processed_at"],
        F.left("processed_at", F.lit(len("YYYY-MM-DDTHH"))),
    )


def build_batch_report(archive: DataFrame) -> DataFrame:
    """Return one row of metrics per archive batch. The maximum lag is measured from the batch's earliest arrival."""
    batches = archive.groupBy("processed_at").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("device_id").alias("device_count"),
        F.min(parse_iso_timestamp("ingested_at")).alias("first_arrival"),
    )
    ordered_batches = build_batch_sequence(batches).scan(
        rows_so_far=running_sum("row_count"), before=lag_value("processed_at")
    )
    processed_time = parse_iso_timestamp("processed_at")
    return ordered_batches.select(
        "processed_at",
        "row_count",
        "device_count",
        seconds_between("first_arrival", processed_time).alias("max_lag"),
        "rows_so_far",
        seconds_between(parse_iso_timestamp("before"), processed_time).alias(
            "seconds_since_previous"
        ),
    )


@job
def archive_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive batch's size, lag and time since the previous batch, to detect worker outages."""
    return build_batch_report(read_table(spark, data_dir, "telemetry"))


def _get_readings_with_lag(archive: DataFrame) -> DataFrame:
    return with_sync_lag(archive).filter(F.isnotnull("sync_lag"))


def compute_hourly_lag(archive: DataFrame) -> DataFrame:
    """Compute the mean lag, maximum lag and reading count per lag band for each UTC ingestion hour."""
    hour_start = F.timestamp_seconds(
        floor_to_multiple(F.unix_seconds("ingested_time"), HOUR)
    )
    banded_readings = _get_readings_with_lag(archive).select(
        hour_start.alias("hour_start"), "sync_lag", lag_band("sync_lag").alias("band")
    )
    return banded_readings.groupBy("hour_start").agg(
        F.count("*").alias("reading_count"),
        F.avg("sync_lag").alias("avg_lag"),
        F.max("sync_lag").alias("max_lag"),
        *(
            count_where(F.col("band") == band).alias(f"{band}_count")
            for band in ("normal", "late", "over")
        ),
    )


@job
def sync_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly bridge-to-archive lag, using the same bands as the dashboard gauge."""
    return compute_hourly_lag(read_table(spark, data_dir, "telemetry"))


def compute_lag_percentiles(archive: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 lag per UTC processing date, using a mergeable sketch of bounded size."""
    daily_stats = (
        _get_readings_with_lag(archive)
        .groupBy(utc_date(F.unix_seconds("processed_time")).alias("processed_date"))
        .agg(
            F.count("*").alias("reading_count"),
            F.percentile_approx(
                "sync_lag", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY
            ).alias("lags"),
            F.max("sync_lag").alias("max_lag"),
        )
    )
    quantile_exprs = ("lags[0] AS p50", "lags[1] AS p95", "lags[2] AS p99")
    return daily_stats.selectExpr(
        "processed_date", "reading_count", *quantile_exprs, "max_lag"
    )


@job
def approx_sync_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail sync lag, which the dashboard gauge's mean does not show."""
    return compute_lag_percentiles(read_table(spark, data_dir, "telemetry"))
