"""Normalize the location log, compute distances travelled, and find the last known position for each alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions.flags import is_alert
from frostline.functions.geo import great_circle_km, has_gps_fix
from frostline.functions.numbers import sum_or_zero
from frostline.functions.times import ceil_to_epoch_second, seconds_between, utc_date
from frostline.operators.sequences import (
    HotKeys,
    ChunkedSequences,
    lag_value,
    running_max,
)
from frostline.sources.inputs import read_table
from frostline.sources.readings import (
    get_valid_fixes,
    get_timestamped_readings,
    parse_positions,
)
from frostline.sources.tables import publish_table

GPS_FIX_COLS = ("logged_at", "latitude", "longitude")


def position_reports(location_log: DataFrame) -> DataFrame:
    """Parse and deduplicate the location log, adding an occurrence count (``copies``) and a ``usable`` flag."""
    reports = (
        parse_positions(location_log)
        .groupBy("device_id", *GPS_FIX_COLS)
        .agg(F.count("*").alias("copies"))
    )
    return reports.withColumn(
        "usable", F.isnotnull("device_id") & F.isnotnull("logged_at") & has_gps_fix()
    )


@job
def location_log_normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the location log's mixed timestamp formats, deduplicate, and write the typed table ``position_reports``."""
    location_log = read_table(spark, data_dir, "location_log", missing_ok=True)
    return publish_table(position_reports(location_log), "position_reports", output_dir)


def compute_legs(location_log: DataFrame) -> DataFrame:
    """Return distinct GPS fixes with the ``leg_km`` and ``leg_seconds`` since the truck's previous fix, if any."""
    hot_keys = HotKeys.find(location_log, "device_id")
    tracks = ChunkedSequences.cut_hot_keys(
        get_valid_fixes(location_log).distinct(), hot_keys, GPS_FIX_COLS
    )
    endpoint_cols = (
        F.col(name)
        for name in ("before.latitude", "before.longitude", "latitude", "longitude")
    )
    leg_metrics = {
        "leg_km": great_circle_km(*endpoint_cols),
        "leg_seconds": seconds_between("before.logged_at", "logged_at"),
    }
    return (
        tracks.scan(before=lag_value(F.struct(*GPS_FIX_COLS)))
        .withColumns(leg_metrics)
        .drop("before")
    )


def compute_daily_distance(location_log: DataFrame) -> DataFrame:
    """Aggregate GPS fix count and distance per truck and UTC day. Each leg is attributed to the day it ends."""
    return (
        compute_legs(location_log)
        .groupBy("device_id", utc_date(F.unix_seconds("logged_at")).alias("log_date"))
        .agg(
            F.count("*").alias("fix_count"),
            sum_or_zero("leg_km").alias("distance_km"),
            F.zeroifnull(F.max("leg_km")).alias("longest_leg_km"),
        )
    )


@job
def device_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each truck's daily distance from the location log."""
    return compute_daily_distance(read_table(spark, data_dir, "location_log"))


def locate_alerts(archive: DataFrame, location_log: DataFrame) -> DataFrame:
    """Join each alert to its truck's latest GPS fix at or before the alert time.

    This as-of join avoids generating alert-fix pairs by unioning both inputs into one sequence per truck and
    forward-filling the latest fix. Fix timestamps are rounded up to whole seconds, and fixes sort before alerts with
    the same timestamp.
    """
    alerts = (
        get_timestamped_readings(archive)
        .filter(is_alert())
        .select("device_id", "timestamp", "reading_id")
    )
    fixes = (
        get_valid_fixes(location_log)
        .groupBy(ceil_to_epoch_second("logged_at").alias("timestamp"), "device_id")
        .agg(F.max(F.struct(*GPS_FIX_COLS)).alias("fix"))
    )
    hot_keys = HotKeys.find(
        alerts.select("device_id").union(location_log.select("device_id")), "device_id"
    )
    alerts_and_fixes = alerts.unionByName(fixes, allowMissingColumns=True)
    events = ChunkedSequences.cut_hot_keys(
        alerts_and_fixes, hot_keys, ["timestamp", "reading_id"]
    )
    located_alerts = events.scan(latest=running_max("fix")).filter(
        F.isnotnull("reading_id")
    )
    fix_age = seconds_between("latest.logged_at", F.timestamp_seconds("timestamp"))
    return located_alerts.select(
        "reading_id", "device_id", "timestamp", "latest.*", fix_age.alias("fix_age")
    )


@job
def alert_last_known_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truck's last known position at the time of each alert, regardless of the position's age."""
    return locate_alerts(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "location_log"),
    )
