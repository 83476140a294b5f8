"""Streaming jobs for the live map: latest truck positions, map markers and alert bounding boxes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions.flags import is_alert, marker_color
from frostline.functions.numbers import floor_to_multiple
from frostline.functions.times import MINUTE, ceil_to_epoch_second, utc_date
from frostline.operators.joins import lookup_join, range_join
from frostline.plans.positions import GPS_FIX_COLS
from frostline.session import cached, resolve_output_dir
from frostline.sources.inputs import stream_table
from frostline.sources.readings import (
    get_valid_fixes,
    get_timestamped_readings,
    parse_positions,
)
from frostline.sources.tables import Table, UpsertTable
from frostline.streaming.runner import TriggerConfig, Stream

TRUCK_MINUTE_KEY = ["date", "device_id", "minute"]
_AREA_FIELDS = "fix_count bigint, south double, north double, west double, east double"
FIX_SUMMARIES_SCHEMA = (
    f"device_id string, minute bigint, half_second bigint, {_AREA_FIELDS}, date date"
)
ALERT_AREAS_SCHEMA = f"reading_id bigint, device_id string, minute bigint, timestamp bigint, {_AREA_FIELDS}, date date"


@job
def stream_latest_position(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each truck's latest position into ``current_positions``; late data never overwrites a newer row."""
    base_dir = resolve_output_dir(spark, output_dir)
    latest = (
        parse_positions(
            stream_table(spark, data_dir, "location_log", pace.max_files_per_batch)
        )
        .dropna(subset=["device_id", "logged_at"])
        .groupBy("device_id")
        .agg(F.max(F.struct(*GPS_FIX_COLS)).alias("fix"))
        .select("device_id", "fix.*")
    )
    table = UpsertTable(
        spark, f"{base_dir}/current_positions", latest.schema, keys=["device_id"]
    )
    Stream(latest, table.upsert, [table], mode="update", stateful=True).run(pace)
    return table.read()


def live_markers(location_log: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return the latest GPS fix and reading for each truck that has a fix.

    Aggregating the union of both inputs avoids a stream-stream join.
    """
    fixes = get_valid_fixes(location_log).select(
        "device_id", F.struct(*GPS_FIX_COLS).alias("fix")
    )
    readings = telemetry.dropna(subset=["device_id", "timestamp"]).select(
        "device_id",
        F.struct("timestamp", "reading_id", marker_color().alias("marker_color")).alias(
            "reading"
        ),
    )
    return (
        fixes.unionByName(readings, allowMissingColumns=True)
        .groupBy("device_id")
        .agg(F.max("fix").alias("fix"), F.max("reading").alias("reading"))
        .filter(F.isnotnull("fix"))
        .select("device_id", "fix.*", "reading.reading_id", "reading.marker_color")
    )


@job
def stream_map_markers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert one marker per truck into ``live_markers``, at its latest GPS fix and colored by its latest reading."""
    base_dir = resolve_output_dir(spark, output_dir)
    inputs = (
        stream_table(spark, data_dir, name, pace.max_files_per_batch)
        for name in ("location_log", "telemetry")
    )
    markers = live_markers(*inputs)
    table = UpsertTable(
        spark, f"{base_dir}/live_markers", markers.schema, keys=["device_id"]
    )
    Stream(markers, table.upsert, [table], mode="update", stateful=True).run(pace)
    return table.read()


class AlertAreas:
    """Maintains the bounding box of the GPS fixes in the minute before each alert.

    Each batch joins new alerts to all fixes and existing alerts to new fixes, so every pair is matched exactly once
    regardless of arrival order. Fixes are pre-aggregated per truck into two buckets per second: one for timestamps
    exactly on the second and one for fractional timestamps, since only the former match an alert at that second.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.fixes = Table(
            spark,
            f"{output_dir}/alert_area_fixes",
            FIX_SUMMARIES_SCHEMA,
            partition_by=["date"],
        )
        self.areas = UpsertTable(
            spark,
            f"{output_dir}/alert_areas",
            ALERT_AREAS_SCHEMA,
            keys=[*TRUCK_MINUTE_KEY, "reading_id"],
            partition_by=["date"],
        )

    def update(self, batch_id: int, batch_df: DataFrame) -> None:
        """Process a mixed batch of alerts (non-null ``reading_id``) and GPS fixes (null ``reading_id``)."""
        with cached(batch_df) as events:
            self.fixes.append(
                batch_id, _summarize_fixes(events.filter(F.isnull("reading_id")))
            )
            fixes = self.fixes.read_batch(batch_id)
            alerts = _with_empty_area(events.filter(F.isnotnull("reading_id")))
            existing_fixes = self.fixes.read_matching(
                _expand_minute_keys(alerts, -MINUTE), TRUCK_MINUTE_KEY, before=batch_id
            )
            existing_alerts = self.areas.read_matching(
                _expand_minute_keys(fixes, MINUTE), TRUCK_MINUTE_KEY, before=batch_id
            )
            new_areas = _expand_alert_areas(
                alerts, fixes.unionByName(existing_fixes), "left"
            )
            self.areas.upsert(
                batch_id,
                new_areas.unionByName(
                    _expand_alert_areas(existing_alerts, fixes, "inner")
                ),
            )


def _with_minute_bucket(df: DataFrame, epoch_seconds: Column) -> DataFrame:
    return df.withColumn("minute", floor_to_multiple(epoch_seconds, MINUTE)).withColumn(
        "date", utc_date("minute")
    )


def _expand_minute_keys(df: DataFrame, offset_seconds: int) -> DataFrame:
    """Return lookup keys for each row's minute bucket and the bucket ``offset_seconds`` away."""
    shifted = df.select(
        "device_id", "minute", F.explode(F.lit([0, offset_seconds])).alias("shift")
    )
    return _with_minute_bucket(shifted, F.col("minute") + F.col("shift"))


def _summarize_fixes(fixes: DataFrame) -> DataFrame:
    epoch_seconds = F.unix_seconds("logged_at")
    return (
        _with_minute_bucket(fixes, epoch_seconds)
        .groupBy(
            *TRUCK_MINUTE_KEY,
            (epoch_seconds + ceil_to_epoch_second("logged_at")).alias("half_second"),
        )
        .agg(
            F.count("*").alias("fix_count"),
            F.min("latitude").alias("south"),
            F.max("latitude").alias("north"),
            F.min("longitude").alias("west"),
            F.max("longitude").alias("east"),
        )
    )


def _with_empty_area(alerts: DataFrame) -> DataFrame:
    null_bounds = (
        f"CAST(NULL AS double) AS {bound}"
        for bound in ("south", "north", "west", "east")
    )
    bucketed = _with_minute_bucket(alerts, F.col("timestamp"))
    return bucketed.selectExpr(
        *TRUCK_MINUTE_KEY, "reading_id", "timestamp", "0L AS fix_count", *null_bounds
    )


def _expand_alert_areas(alerts: DataFrame, fixes: DataFrame, how: str) -> DataFrame:
    """Merge fix summaries into each alert's bounding box. Alerts with the same truck and timestamp share one lookup."""
    join_keys = ["device_id", "timestamp"]
    range_start = 2 * (F.col("timestamp") - MINUTE)
    matched = range_join(
        alerts.select(*join_keys).distinct(),
        fixes,
        "device_id",
        range_start,
        2 * MINUTE,
        "half_second",
    )
    area_updates = matched.groupBy(*join_keys).agg(
        F.sum("fix_count").alias("more_fixes"),
        F.min("south").alias("more_south"),
        F.max("north").alias("more_north"),
        F.min("west").alias("more_west"),
        F.max("east").alias("more_east"),
    )
    return lookup_join(alerts, area_updates, join_keys, how).selectExpr(
        *TRUCK_MINUTE_KEY,
        "reading_id",
        "timestamp",
        "fix_count + zeroifnull(more_fixes) AS fix_count",
        "least(south, more_south) AS south",
        "greatest(north, more_north) AS north",
        "least(west, more_west) AS west",
        "greatest(east, more_east) AS east",
    )


@job
def stream_alert_area(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join streaming alerts to the location log to get the area each truck covered in the minute before its alert."""
    base_dir = resolve_output_dir(spark, output_dir)
    telemetry = stream_table(spark, data_dir, "telemetry", pace.max_files_per_batch)
    location_log = stream_table(
        spark, data_dir, "location_log", pace.max_files_per_batch
    )
    alerts = (
        get_timestamped_readings(telemetry)
        .filter(is_alert())
        .select("reading_id", "device_id", "timestamp")
    )
    events = alerts.unionByName(get_valid_fixes(location_log), allowMissingColumns=True)
    matcher = AlertAreas(spark, base_dir)
    Stream(events, matcher.update, [matcher.fixes, matcher.areas]).run(pace)
    return matcher.areas.read().drop("date", "minute", "timestamp")
