"""Data quality audits of the archive: inconsistent flag parsing, clock skew, sensor failures and reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import cargo
from frostline.functions.flags import (
    SHOCK,
    SPOILAGE_RISK_COLUMN,
    dashboard_flag,
    worker_flag,
)
from frostline.functions.geo import has_gps_fix
from frostline.functions.numbers import all_finite, count_where, finite_or_null
from frostline.functions.times import (
    is_valid_epoch,
    parse_iso_timestamp,
    seconds_between,
)
from frostline.operators.columns import compute_once
from frostline.operators.runs import longest_run
from frostline.operators.sequences import (
    HotKeys,
    ChunkedSequences,
    key_row_count,
    lag_value,
    row_number,
    running_max,
)
from frostline.session import materialize
from frostline.sources.inputs import read_table
from frostline.sources.readings import (
    build_temperature_series,
    get_timestamped_readings,
)

# Trucks report every ten seconds; more than a minute without a report is a gap.
REPORT_INTERVAL_SECONDS = 10
GAP_THRESHOLD_SECONDS = 60


def count_flag_variants(archive: DataFrame) -> DataFrame:
    """Count rows and trucks per raw flag value, and show how the worker and dashboard rules parse each value."""
    device_counts = archive.groupBy("device_id", SHOCK, SPOILAGE_RISK_COLUMN).count()
    variants = (
        device_counts.unpivot(
            ["device_id", "count"],
            [SHOCK, SPOILAGE_RISK_COLUMN],
            "flag_column",
            "raw_value",
        )
        .groupBy("flag_column", "raw_value")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("device_id").alias("device_count"),
        )
    )
    worker = worker_flag("raw_value")
    dashboard = dashboard_flag("raw_value")
    return variants.withColumns(
        {
            "worker_flag": worker,
            "dashboard_flag": dashboard,
            "disagree": worker != dashboard,
        }
    )


@job
def flag_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which raw flag values the worker and the dashboard parse differently, and how many rows are affected."""
    return count_flag_variants(read_table(spark, data_dir, "telemetry"))


def compare_losses(archive: DataFrame) -> DataFrame:
    """Compare each device's report loss (one load if spoiled) with its dashboard loss (one load per spoilage alert)."""
    temperature = finite_or_null("temp_c")
    device_stats = archive.groupBy("device_id").agg(
        F.max(temperature).alias("max_temp"),
        count_where(worker_flag(SHOCK)).alias("total_shocks"),
        count_where(dashboard_flag(SPOILAGE_RISK_COLUMN)).alias("spoilage_alerts"),
        count_where(temperature <= cargo.COLD_LIMIT).alias("cold_readings"),
    )
    in_report = F.isnotnull("device_id") & cargo.is_spoiled()
    on_dashboard = F.col("spoilage_alerts") > 0
    seen_by = (
        F.when(in_report & on_dashboard, "both")
        .when(in_report, "report_only")
        .when(on_dashboard, "dashboard_only")
        .otherwise("neither")
    )
    return device_stats.select(
        "device_id",
        cargo.financial_loss(in_report).alias("report_loss"),
        "spoilage_alerts",
        (F.col("spoilage_alerts") * cargo.CARGO_VALUE).alias("dashboard_loss"),
        seen_by.alias("seen_by"),
        "cold_readings",
    )


@job
def loss_definition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile report and dashboard losses per truck, and find safe trucks with spoilage alerts."""
    return compare_losses(read_table(spark, data_dir, "telemetry"))


def audit_clocks(archive: DataFrame) -> DataFrame:
    """Summarize each truck's offsets from event time to ingestion time, and count its out-of-order readings.

    The median is exact. It is selected by rank, so a truck's offsets never have to be held in memory at once.
    """
    readings = get_timestamped_readings(archive).select(
        "device_id", "reading_id", "timestamp", "ingested_at"
    )
    arrivals = (
        compute_once(readings, arrived=parse_iso_timestamp("ingested_at"))
        .filter(F.isnotnull("arrived"))
        .withColumn(
            "offset", seconds_between(F.timestamp_seconds("timestamp"), "arrived")
        )
    )
    hot_keys = HotKeys.find(archive, "device_id")
    by_arrival = ChunkedSequences.cut_hot_keys(
        arrivals, hot_keys, ["arrived", "reading_id"]
    )
    with_prev_max = by_arrival.scan(
        latest_before=running_max("timestamp", include_row=False)
    )
    if hot_keys.keys:
        # Splitting hot keys reads the input three times, so materialize it to avoid repeating the sort by arrival.
        with_prev_max = materialize(with_prev_max.drop("ingested_at", "arrived"))
    ranked = ChunkedSequences.cut_hot_keys(
        with_prev_max, hot_keys, ["offset", "reading_id"]
    ).scan(rank=row_number(), size=key_row_count())
    return ranked.groupBy("device_id").agg(
        F.expr("count(*) AS reading_count"),
        F.expr("min(offset) AS min_offset"),
        F.expr("max(IF(rank = (size + 1) DIV 2, offset, NULL)) AS median_offset"),
        F.expr("max(offset) AS max_offset"),
        F.expr("count_if(timestamp < latest_before) AS out_of_order"),
    )


@job
def device_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trucks with clock skew or late uploads by comparing event times with ingestion times."""
    return audit_clocks(read_table(spark, data_dir, "telemetry"))


def audit_sensor_health(archive: DataFrame) -> DataFrame:
    """Count each truck's readings with missing values and find its longest run of constant temperature."""
    fault_counts = (
        archive.filter(F.isnotnull("device_id"))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("reading_count"),
            count_where(~all_finite("temp_c")).alias("missing_temp"),
            count_where(~all_finite("humidity")).alias("missing_humidity"),
            count_where(~has_gps_fix()).alias("no_fix"),
            (F.count("*") - count_where(is_valid_epoch())).alias("no_clock"),
        )
    )
    with_runs = fault_counts.join(
        longest_run(build_temperature_series(archive), "temp_c"), "device_id", "left"
    )
    return with_runs.select(
        *fault_counts.columns, F.zeroifnull("longest_run").alias("longest_flat_run")
    )


@job
def sensor_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dead or stuck probes and missing GPS fixes, which make a truck look safe or misplace it on the map."""
    return audit_sensor_health(read_table(spark, data_dir, "telemetry"))


def build_timestamp_sequences(archive: DataFrame) -> ChunkedSequences:
    """Build each truck's ordered sequence of distinct timestamps, with their max ``temp_c`` and ``breach_count``."""
    per_timestamp = (
        get_timestamped_readings(archive)
        .groupBy("device_id", "timestamp")
        .agg(
            F.max("temp_c").alias("temp_c"),
            count_where(cargo.is_breach("temp_c")).alias("breach_count"),
        )
    )
    return ChunkedSequences.cut_hot_keys(
        per_timestamp, HotKeys.find(archive, "device_id"), ["timestamp"]
    )


def find_reporting_gaps(archive: DataFrame) -> DataFrame:
    """Find gaps between each truck's consecutive timestamps, with the temperature before and after each gap."""
    intervals = (
        build_timestamp_sequences(archive)
        .scan(before=lag_value(F.struct("timestamp", "temp_c")))
        .selectExpr(
            "device_id",
            "before.timestamp AS gap_start",
            "timestamp AS gap_end",
            "timestamp - before.timestamp AS gap_seconds",
            f"(timestamp - before.timestamp - 1) DIV {REPORT_INTERVAL_SECONDS} AS missed_reports",
            "before.temp_c AS temp_before",
            "temp_c AS temp_after",
        )
    )
    return intervals.filter(F.col("gap_seconds") > GAP_THRESHOLD_SECONDS)


@job
def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each truck's ten-second reporting, during which its cargo was unmonitored."""
    return find_reporting_gaps(read_table(spark, data_dir, "telemetry"))
