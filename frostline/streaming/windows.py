"""Windowed streaming jobs: 10-second downsampling and 5-minute sliding temperature monitoring.

Late data can update a window of any age, so a streaming aggregation would need unbounded state.
Instead, each batch merges its partial aggregates into a rollup table and the query stays stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import cargo
from frostline.functions.flags import SHOCK, worker_flag
from frostline.functions.numbers import floor_to_multiple
from frostline.functions.times import MINUTE
from frostline.session import resolve_output_dir
from frostline.sources.inputs import stream_table
from frostline.sources.readings import get_temperature_points, get_timestamped_readings
from frostline.sources.tables import RollupTable
from frostline.streaming.runner import TriggerConfig, Stream

SLOT_SECONDS = 10
PERIOD_SECONDS = 300

# The mean must exceed the warning limit by more than this, so floating-point summation order can't change the level.
_MEAN_TOLERANCE = 1e-9


def get_slot_table(spark: SparkSession, output_dir: str) -> RollupTable:
    """Return the rollup table of the latest reading, row count, max temperature and shock flag per truck and slot."""
    return RollupTable(
        spark,
        f"{output_dir}/thinned_readings",
        "slot_start bigint, device_id string, last struct<timestamp: bigint, reading_id: bigint, temp_c: double>, "
        "row_count bigint, max_temp double, any_shock boolean",
        keys=["slot_start", "device_id"],
        combine={
            "last": F.max,
            "row_count": F.sum,
            "max_temp": F.max,
            "any_shock": F.bool_or,
        },
    )


@job
def stream_ten_second_downsample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Downsample the stream to one reading per truck every 10 seconds, preserving shocks and peak temperatures."""
    base_dir = resolve_output_dir(spark, output_dir)
    slot_table = get_slot_table(spark, base_dir)
    partial_aggs = get_timestamped_readings(
        stream_table(spark, data_dir, "telemetry", pace.max_files_per_batch)
    ).select(
        floor_to_multiple("timestamp", SLOT_SECONDS).alias("slot_start"),
        "device_id",
        F.struct("timestamp", "reading_id", "temp_c").alias("last"),
        F.lit(1).alias("row_count"),
        F.col("temp_c").alias("max_temp"),
        worker_flag(SHOCK).alias("any_shock"),
    )
    Stream(partial_aggs, slot_table.roll_in, [slot_table]).run(pace)
    latest_cols = ("last.reading_id", "last.timestamp", "last.temp_c")
    return slot_table.read().select(
        "device_id", "slot_start", *latest_cols, "row_count", "max_temp", "any_shock"
    )


def get_period_table(spark: SparkSession, output_dir: str) -> RollupTable:
    """Return the rollup table of temperature count, sum and max per truck and sliding window."""
    return RollupTable(
        spark,
        f"{output_dir}/temperature_periods",
        "period_start bigint, device_id string, reading_count bigint, temp_sum double, max_temp double",
        keys=["period_start", "device_id"],
        combine={"reading_count": F.sum, "temp_sum": F.sum, "max_temp": F.max},
    )


def classify_periods(periods: DataFrame) -> DataFrame:
    """Compute each window's mean temperature and alert level: ``BREACH``, ``WARNING`` or ``OK``."""
    mean = F.col("temp_sum") / F.col("reading_count")
    level = (
        F.when(cargo.is_breach("max_temp"), "BREACH")
        .when(mean - cargo.WARNING_LIMIT > _MEAN_TOLERANCE, "WARNING")
        .otherwise("OK")
    )
    return periods.select(
        "device_id",
        "period_start",
        "reading_count",
        mean.alias("avg_temp"),
        "max_temp",
        level.alias("level"),
    )


@job
def stream_sliding_temperature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Check each truck's temperature against the report's two thresholds in 5-minute windows sliding every minute."""
    base_dir = resolve_output_dir(spark, output_dir)
    period_table = get_period_table(spark, base_dir)
    points = get_temperature_points(
        stream_table(spark, data_dir, "telemetry", pace.max_files_per_batch)
    ).drop("reading_id")

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Pre-aggregate by minute before exploding each row into its five overlapping windows.
        minute_aggs = batch_df.groupBy(
            "device_id", floor_to_multiple("timestamp", MINUTE).alias("minute")
        ).agg(
            F.count("*").alias("reading_count"),
            F.sum("temp_c").alias("temp_sum"),
            F.max("temp_c").alias("max_temp"),
        )
        period_starts = F.sequence(
            F.col("minute") - (PERIOD_SECONDS - MINUTE), "minute", F.lit(MINUTE)
        )
        period_table.roll_in(
            batch_id, minute_aggs.withColumn("period_start", F.explode(period_starts))
        )

    Stream(points, process_batch, [period_table]).run(pace)
    return classify_periods(period_table.read())
