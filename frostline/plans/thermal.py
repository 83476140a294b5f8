"""Cargo temperature analytics: excursions, time in range, trends, and time windows around shocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import cargo
from frostline.functions.flags import SHOCK, worker_flag
from frostline.functions.numbers import (
    count_where,
    floor_to_multiple,
    is_finite,
    sum_or_zero,
)
from frostline.functions.times import DAY, HOUR, MINUTE
from frostline.operators.joins import lookup_join, range_join
from frostline.operators.runs import find_runs
from frostline.operators.sequences import HotKeys, ChunkedSequences, lead_value
from frostline.plans.false_losses import with_spike_flags
from frostline.sources.inputs import read_table
from frostline.sources.readings import (
    build_temperature_series,
    get_temperature_points,
    get_timestamped_readings,
)

# A temperature is carried forward to the next reading only if the gap is at most this many seconds.
MAX_HOLD_SECONDS = 60

# Length of the temperature window on each side of a shock, in seconds.
SHOCK_WINDOW_SECONDS = 300

# Mean kinetic temperature constants, in kelvin: standard activation energy (83.144 kJ/mol) / gas constant, and 0 Celsius.
ACTIVATION_KELVIN = 10000.0
ZERO_CELSIUS = 273.15

# Sentinel values, in degrees Celsius, that a probe reports after a reset and when disconnected, respectively.
PROBE_FAULT_CODES = (85.0, -127.0)

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 400


def find_excursions(archive: DataFrame) -> DataFrame:
    """Return one row per run of consecutive readings above the temperature limit, with its recovery timestamp."""
    is_warm = cargo.is_breach("temp_c")
    timestamp = F.col("timestamp")
    return (
        find_runs(build_temperature_series(archive), is_warm)
        .groupBy("device_id", "spell")
        .agg(
            F.max(F.when(F.col("opens"), F.col("reading_id"))).alias(
                "first_reading_id"
            ),
            F.min(timestamp).alias("start_ts"),
            F.max(F.when(is_warm, timestamp)).alias("end_ts"),
            F.max(F.when(~is_warm, timestamp)).alias("recovered_ts"),
            count_where(is_warm).alias("reading_count"),
            F.max("temp_c").alias("peak_temp"),
        )
        .drop("spell")
    )


@job
def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each truck's excursions above 8 degrees Celsius, with peak temperature and recovery time."""
    return find_excursions(read_table(spark, data_dir, "telemetry"))


def compute_time_in_range(archive: DataFrame) -> DataFrame:
    """Compute each truck's cold, in-range, warm and unobserved seconds, and its degree-minutes above the limit."""
    intervals = build_temperature_series(archive).scan(next_ts=lead_value("timestamp"))
    seconds = F.col("next_ts") - F.col("timestamp")
    temperature = F.col("temp_c")
    is_observed = seconds <= MAX_HOLD_SECONDS
    is_cold = temperature <= cargo.COLD_LIMIT
    is_warm = cargo.is_breach(temperature)

    def sum_seconds_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, seconds))

    return intervals.groupBy("device_id").agg(
        sum_seconds_where(is_observed & is_cold).alias("cold_seconds"),
        sum_seconds_where(is_observed & ~is_cold & ~is_warm).alias("in_range_seconds"),
        sum_seconds_where(is_observed & is_warm).alias("warm_seconds"),
        sum_seconds_where(~is_observed).alias("unobserved_seconds"),
        (
            sum_or_zero(
                F.when(
                    is_observed & is_warm, (temperature - cargo.WARM_LIMIT) * seconds
                )
            )
            / MINUTE
        ).alias("degree_minutes"),
    )


@job
def time_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each truck's cargo was below, within and above the temperature range, and its heat exposure."""
    return compute_time_in_range(read_table(spark, data_dir, "telemetry"))


def compute_mean_kinetic_temperatures(archive: DataFrame) -> DataFrame:
    """Compute each truck's mean kinetic temperature (MKT): the constant temperature causing equivalent degradation.

    Degradation follows the Arrhenius equation, so warm periods carry more weight than in an arithmetic mean. Unobserved
    time is excluded. A single faulty reading of 85 degrees Celsius contributes as much as hours of real heat exposure,
    so the limit check uses ``cleaned_kinetic_temp``, which excludes spikes and probe fault codes (``faulty_seconds``).
    """
    latest_temp = F.max_by("temp_c", "reading_id").alias("temp_c")
    points = (
        get_temperature_points(archive)
        .groupBy("device_id", "timestamp")
        .agg(latest_temp)
    )
    intervals = with_spike_flags(
        ChunkedSequences.cut_hot_keys(
            points, HotKeys.find(archive, "device_id"), ["timestamp"]
        )
    )
    seconds = F.col("after.timestamp") - F.col("timestamp")
    kelvin = F.col("temp_c") + ZERO_CELSIUS
    is_faulty = F.col("is_spike") | F.col("temp_c").isin(*PROBE_FAULT_CODES)

    def kinetic_temp_expr(weight: Column) -> Column:
        mean_rate = F.sum(weight * F.exp(-ACTIVATION_KELVIN / kelvin)) / F.sum(weight)
        return F.try_divide(F.lit(-ACTIVATION_KELVIN), F.log(mean_rate)) - ZERO_CELSIUS

    cleaned_kinetic_temp = kinetic_temp_expr(F.when(~is_faulty, seconds))
    return (
        intervals.filter(seconds.between(1, MAX_HOLD_SECONDS) & (kelvin > 0))
        .groupBy("device_id")
        .agg(
            F.sum(seconds).alias("observed_seconds"),
            (F.sum(seconds * F.col("temp_c")) / F.sum(seconds)).alias("mean_temp"),
            kinetic_temp_expr(seconds).alias("kinetic_temp"),
            F.max("temp_c").alias("max_temp"),
            sum_or_zero(F.when(is_faulty, seconds)).alias("faulty_seconds"),
            cleaned_kinetic_temp.alias("cleaned_kinetic_temp"),
            (
                F.bool_or(~is_faulty & cargo.is_breach("temp_c"))
                & cargo.is_breach(cleaned_kinetic_temp)
            ).alias("above_limit"),
        )
    )


@job
def mean_kinetic_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's mean kinetic temperature, which receivers use to assess cargo damage from excursions."""
    return compute_mean_kinetic_temperatures(read_table(spark, data_dir, "telemetry"))


def roll_up_temperatures(archive: DataFrame) -> DataFrame:
    """Aggregate each truck's temperatures by minute, then roll the minute aggregates up to hours and days."""
    minute_stats = (
        get_temperature_points(archive)
        .groupBy(
            F.lit(MINUTE).alias("level_seconds"),
            "device_id",
            floor_to_multiple("timestamp", MINUTE).alias("bucket_start"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.min("temp_c").alias("min_temp"),
            F.sum("temp_c").alias("temp_sum"),
            F.max("temp_c").alias("max_temp"),
            count_where(cargo.is_breach("temp_c")).alias("breach_count"),
        )
    )
    rollups = (
        minute_stats.withColumn("level_seconds", F.explode(F.lit([HOUR, DAY])))
        .groupBy(
            "level_seconds",
            "device_id",
            floor_to_multiple("bucket_start", F.col("level_seconds")),
        )
        .agg(
            F.sum("reading_count"),
            F.min("min_temp"),
            F.sum("temp_sum"),
            F.max("max_temp"),
            F.sum("breach_count"),
        )
    )
    all_levels = minute_stats.union(rollups).withColumn(
        "temp_sum", F.col("temp_sum") / F.col("reading_count")
    )
    return all_levels.withColumnRenamed("temp_sum", "avg_temp")


@job
def temperature_trend_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each truck's temperature series to minutes, hours and days, preserving peaks for zoomable charts."""
    return roll_up_temperatures(read_table(spark, data_dir, "telemetry"))


def summarize_shock_windows(archive: DataFrame) -> DataFrame:
    """Compute the reading count and peak temperature in the windows before and after each shock.

    Shocks and readings are both reduced to one row per truck and second before the range join.
    """
    key_cols = ["device_id", "timestamp"]
    shocks = (
        get_timestamped_readings(archive)
        .filter(worker_flag(SHOCK))
        .select("reading_id", *key_cols)
    )
    per_second_stats = (
        get_temperature_points(archive)
        .groupBy("device_id", F.col("timestamp").alias("read_at"))
        .agg(F.count("*").alias("readings"), F.max("temp_c").alias("max_temp"))
    )
    window_start = F.col("timestamp") - SHOCK_WINDOW_SECONDS
    shock_keys = shocks.select(*key_cols).distinct()
    window_readings = range_join(
        shock_keys,
        per_second_stats,
        "device_id",
        window_start,
        2 * SHOCK_WINDOW_SECONDS,
        "read_at",
    )
    window_stats = window_readings.groupBy(*key_cols).agg(
        F.expr("sum(readings) FILTER (WHERE read_at < timestamp) AS readings_before"),
        F.expr("sum(readings) FILTER (WHERE read_at > timestamp) AS readings_after"),
        F.expr("max(max_temp) FILTER (WHERE read_at < timestamp) AS max_temp_before"),
        F.expr("max(max_temp) FILTER (WHERE read_at > timestamp) AS max_temp_after"),
    )
    is_new_breach = (
        ~cargo.is_breach("max_temp_before") & cargo.is_breach("max_temp_after")
    ).eqNullSafe(True)
    enriched_shocks = lookup_join(shocks, window_stats, key_cols, "left").fillna(
        0, ["readings_before", "readings_after"]
    )
    return enriched_shocks.withColumn("new_breach", is_new_breach)


@job
def shock_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare temperatures before and after each shock to find impacts that were followed by a breach."""
    return summarize_shock_windows(read_table(spark, data_dir, "telemetry"))


def compute_temperature_percentiles(archive: DataFrame) -> DataFrame:
    """Compute each truck's exact min and max temperature, and estimate percentiles with a bounded, mergeable sketch."""
    device_stats = (
        archive.filter(F.isnotnull("device_id") & is_finite("temp_c"))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.min("temp_c").alias("min_temp"),
            F.percentile_approx("temp_c", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY).alias(
                "temps"
            ),
            F.max("temp_c").alias("max_temp"),
        )
    )
    quantile_exprs = ("temps[0] AS p05", "temps[1] AS p50", "temps[2] AS p95")
    return device_stats.selectExpr(
        "device_id", "reading_count", "min_temp", *quantile_exprs, "max_temp"
    )


@job
def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each truck's temperature percentiles, a measure of thermal stability that is robust to probe spikes."""
    return compute_temperature_percentiles(read_table(spark, data_dir, "telemetry"))
