"""Detect likely false positives in the loss report: faulty probes, invalid device IDs and shared device IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import cargo
from frostline.functions.numbers import count_where
from frostline.functions.times import HOUR
from frostline.operators.joins import lookup_join
from frostline.operators.sequences import ChunkedSequences, lead_value, lag_value
from frostline.plans.audits import GAP_THRESHOLD_SECONDS, build_timestamp_sequences
from frostline.plans.positions import compute_legs
from frostline.plans.reports import assess_devices
from frostline.session import materialize
from frostline.sources.inputs import read_table
from frostline.sources.lines import HEADER_PREFIXES

# Cargo air can't plausibly warm by this many degrees and cool down again between consecutive readings.
SPIKE_DEGREES = 10.0

# Default values the bridge uses when a message has no device ID.
PLACEHOLDER_IDS = ("unknown", "")

# Upper bounds on plausible truck speed and GPS position error.
MAX_SPEED_KMH = 200.0
GPS_TOLERANCE_KM = 25.0

# An ID is shared if more than this fraction of its legs are impossible jumps. One bad GPS fix causes only two jumps.
SHARED_ID_JUMP_RATE = 0.01


def with_spike_flags(sequences: ChunkedSequences) -> DataFrame:
    """Add the adjacent points (``before``, ``after``) and an ``is_spike`` flag for each truck and timestamp.

    A spike is more than ``SPIKE_DEGREES`` above both adjacent points, which must be close in time and within the limit.
    """

    def is_spike_relative_to(neighbour_col: str) -> Column:
        neighbour_ts = F.col(f"{neighbour_col}.timestamp")
        neighbour_temp = F.col(f"{neighbour_col}.temp_c")
        is_within_gap = (
            F.abs(neighbour_ts - F.col("timestamp")) <= GAP_THRESHOLD_SECONDS
        )
        return (
            is_within_gap
            & ~cargo.is_breach(neighbour_temp)
            & (F.col("temp_c") - neighbour_temp > SPIKE_DEGREES)
        )

    point = F.struct("timestamp", "temp_c")
    with_neighbours = sequences.scan(before=lag_value(point), after=lead_value(point))
    return with_neighbours.withColumn(
        "is_spike",
        (is_spike_relative_to("before") & is_spike_relative_to("after")).eqNullSafe(
            True
        ),
    )


def audit_spoilage_verdicts(archive: DataFrame) -> DataFrame:
    """Count each spoiled truck's breach readings that are spikes, and flag trucks where spikes are the only cause."""
    spike_points = with_spike_flags(build_timestamp_sequences(archive)).filter(
        "is_spike"
    )
    spikes_by_device = spike_points.groupBy("device_id").agg(
        F.sum("breach_count").alias("spikes")
    )
    breach_count = F.col("spoilage_count") - F.col("total_shocks")
    spike_count = F.zeroifnull("spikes")
    is_doubtful = F.col("spoilage_count") == spike_count
    spoiled_devices = assess_devices(archive).filter("status = 'SPOILED'")
    return spoiled_devices.join(spikes_by_device, "device_id", "left").select(
        "device_id",
        "total_shocks",
        breach_count.alias("breach_readings"),
        spike_count.alias("spike_readings"),
        is_doubtful.alias("doubtful"),
        cargo.financial_loss(is_doubtful).alias("loss_in_doubt"),
    )


@job
def doubtful_spoilage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trucks marked as spoiled only because of probe spikes, before their cargo is written off."""
    return audit_spoilage_verdicts(read_table(spark, data_dir, "telemetry"))


def find_invalid_device_ids(archive: DataFrame) -> DataFrame:
    """Return the report's invalid or non-canonical device IDs, with the ``problem`` and the loss attributed to each.

    IDs that differ only in case or surrounding spaces are one truck. The spelling with the most readings is canonical.
    """
    normalized_id = F.lower(F.trim("device_id"))
    invalid_reason = (
        F.when(F.col("device_id").isin(*HEADER_PREFIXES), "header")
        .when(F.col("device_id").rlike(r"\A\d{10}\z"), "shifted_row")
        .when(normalized_id.isin(*PLACEHOLDER_IDS), "placeholder")
    )
    devices = assess_devices(archive).select(
        "device_id",
        "reading_count",
        "financial_loss",
        normalized_id.alias("plain"),
        invalid_reason.alias("junk"),
    )
    devices = materialize(devices)
    most_frequent_id = F.min_by(
        "device_id", F.struct(-F.col("reading_count"), "device_id")
    )
    canonical_ids = (
        devices.filter(F.isnull("junk"))
        .groupBy("plain")
        .agg(most_frequent_id.alias("belongs_to"))
    )
    invalid_ids = lookup_join(devices, canonical_ids, ["plain"], "left").filter(
        "junk IS NOT NULL OR device_id != belongs_to"
    )
    return invalid_ids.selectExpr(
        "device_id",
        "coalesce(junk, 'other_spelling') AS problem",
        "belongs_to",
        "reading_count",
        "financial_loss",
    )


@job
def stray_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List device IDs in the report that are actually headers, shifted rows, placeholders or spelling variants."""
    return find_invalid_device_ids(read_table(spark, data_dir, "telemetry"))


def find_impossible_jumps(location_log: DataFrame) -> DataFrame:
    """Return device IDs with legs that imply an impossible speed, flagging those with frequent jumps as ``shared``."""
    is_jump = (
        F.col("leg_km") > GPS_TOLERANCE_KM + MAX_SPEED_KMH * F.col("leg_seconds") / HOUR
    )
    jump_stats = (
        compute_legs(location_log)
        .groupBy("device_id")
        .agg(
            F.count("leg_km").alias("leg_count"),
            count_where(is_jump).alias("jump_count"),
            F.max(F.when(is_jump, F.col("leg_km"))).alias("longest_jump_km"),
        )
    )
    jump_count = F.col("jump_count")
    return jump_stats.filter(jump_count > 0).withColumn(
        "shared",
        (jump_count > 2) & (jump_count > SHARED_ID_JUMP_RATE * F.col("leg_count")),
    )


@job
def shared_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use GPS jumps to detect IDs shared by several trucks, where one truck's breach is attributed to all of them."""
    return find_impossible_jumps(read_table(spark, data_dir, "location_log"))
