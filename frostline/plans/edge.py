"""Batch replay of the trucks' on-device inference over recorded sensor ticks.

Repeated uploads produce exact duplicate ticks. Each job selects only the columns it needs before deduplicating, which
keeps the shuffle narrow and lets map-side aggregation collapse heavily duplicated ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import motion
from frostline.functions.numbers import (
    all_finite,
    finite_or_null,
    finite_columns,
    round_to_hundredths,
    sum_or_zero,
)
from frostline.models import deployed
from frostline.models.tree import predict, predict_probability
from frostline.operators.sequences import (
    HotKeys,
    ChunkedSequences,
    lead_value,
    running_max,
)
from frostline.operators.throttle import throttle
from frostline.sources.inputs import read_table
from frostline.sources.messages import TOPIC_PREFIX
from frostline.sources.schemas import STAGING
from frostline.sources.tables import publish_table

TICK_KEY = ("run_id", "uptime_ms", "device_id")
LABEL_COLS = ("ml_shock_prediction", "ml_road_surface", "ml_spoilage_risk")


def _deduplicate_ticks(ticks: DataFrame, *columns: Column | str) -> DataFrame:
    return ticks.select(*TICK_KEY, *columns).distinct()


def _build_run_sequences(ticks: DataFrame, *columns: Column | str) -> ChunkedSequences:
    return ChunkedSequences.cut_hot_keys(
        _deduplicate_ticks(ticks, *columns),
        HotKeys.find(ticks, "run_id"),
        ["uptime_ms"],
    )


def score_shocks(ticks: DataFrame) -> DataFrame:
    """Return the shock model's class probabilities and alert flag for each tick."""
    return _deduplicate_ticks(ticks, "accel_x", "accel_z").select(
        *TICK_KEY,
        predict_probability(deployed.SHOCK_TREE, 0).alias("p_no_shock"),
        predict_probability(deployed.SHOCK_TREE, 1).alias("p_shock"),
        deployed.is_shock().alias("is_shock"),
    )


@job
def shock_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sensor tick with the deployed shock model."""
    return score_shocks(read_table(spark, data_dir, "sensor_ticks"))


def score_road_surfaces(ticks: DataFrame) -> DataFrame:
    """Return the road surface model's class probabilities, predicted class and label for each tick."""
    return _deduplicate_ticks(ticks, *motion.ACCEL_COLUMNS).select(
        *TICK_KEY,
        *(
            predict_probability(deployed.ROAD_TREE, road_class).alias(
                f"p_{label.lower()}"
            )
            for road_class, label in enumerate(deployed.ROAD_LABELS)
        ),
        predict(deployed.ROAD_TREE).alias("road_class"),
        deployed.road_surface().alias("road_surface"),
    )


@job
def road_surface_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sensor tick with the deployed road surface model."""
    return score_road_surfaces(read_table(spark, data_dir, "sensor_ticks"))


def score_spoilage(ticks: DataFrame) -> DataFrame:
    """Return the spoilage model's class probabilities and its calibrated and uncalibrated alert flags for each tick."""
    return _deduplicate_ticks(ticks, "temp_c", "humidity").select(
        *TICK_KEY,
        finite_or_null(F.expr(deployed.CALIBRATED_TEMP)).alias("calibrated_temp"),
        predict_probability(deployed.CALIBRATED_SPOILAGE_TREE, 0).alias("p_safe"),
        predict_probability(deployed.CALIBRATED_SPOILAGE_TREE, 1).alias("p_spoil"),
        deployed.is_spoil(calibrated=True).alias("is_spoil"),
        deployed.is_spoil(calibrated=False).alias("is_spoil_uncalibrated"),
    )


@job
def spoilage_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sensor tick with the deployed spoilage model, with and without the firmware's bench calibration."""
    return score_spoilage(read_table(spark, data_dir, "sensor_ticks"))


def with_motion_features(df: DataFrame) -> DataFrame:
    """Add the motion features and ``ml_state``, derived from the accelerometer columns."""
    return df.withColumns(motion.motion_features()).withColumn(
        "ml_state", motion.motion_state()
    )


def classify_motion_states(ticks: DataFrame) -> DataFrame:
    """Return each tick's motion features and state. All are null if any accelerometer axis is invalid."""
    state_cols = {
        "ml_label": motion.motion_label("ml_state"),
        "ml_reason": motion.motion_reason("ml_state"),
        "shock_event": F.col("ml_state") == motion.SHOCK,
    }
    return (
        with_motion_features(_deduplicate_ticks(ticks, *motion.ACCEL_COLUMNS))
        .drop(*motion.ACCEL_COLUMNS)
        .withColumns(state_cols)
    )


@job
def motion_state_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive motion features from the accelerometer and classify each tick as parked, driving, vibrating or shocked."""
    return classify_motion_states(read_table(spark, data_dir, "sensor_ticks"))


def compute_motion_durations(ticks: DataFrame) -> DataFrame:
    """Aggregate tick count and duration by truck and motion state. A tick lasts until the next tick in its run."""
    ticks_with_next = _build_run_sequences(
        with_motion_features(ticks), "ml_state"
    ).scan(next_ms=lead_value("uptime_ms"))
    state_totals = ticks_with_next.groupBy("device_id", "ml_state").agg(
        F.count("*").alias("tick_count"),
        sum_or_zero(F.col("next_ms") - F.col("uptime_ms")).alias("duration_ms"),
    )
    return state_totals.select(
        "device_id",
        F.coalesce(motion.motion_label("ml_state"), F.lit("UNKNOWN")).alias("ml_label"),
        "tick_count",
        "duration_ms",
        F.try_divide(
            "duration_ms", F.sum("duration_ms").over(Window.partitionBy("device_id"))
        ).alias("time_share"),
    )


@job
def motion_time_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each truck was parked, driving, vibrating and in shock."""
    return compute_motion_durations(read_table(spark, data_dir, "sensor_ticks"))


def compute_banner_states(ticks: DataFrame) -> DataFrame:
    """Return the display state after each tick. The latch is set exactly when the last shock follows the last reset."""
    runs = _build_run_sequences(
        ticks,
        deployed.is_shock().alias("is_shock"),
        deployed.is_spoil(calibrated=True).alias("is_spoil"),
    )
    is_shock = F.col("is_shock")
    uptime = F.col("uptime_ms")
    states = runs.scan(
        shocked_at=running_max(F.when(is_shock, uptime)),
        changed_at=running_max(F.when(is_shock | deployed.may_clear_latch(), uptime)),
    )
    is_latched = F.expr("(shocked_at = changed_at) IS TRUE")
    banner = (
        F.when(is_latched, "SHOCK").when(F.col("is_spoil"), "SPOIL").otherwise("OK")
    )
    return states.select(
        *TICK_KEY,
        "is_shock",
        "is_spoil",
        is_latched.alias("latched"),
        banner.alias("banner"),
    )


@job
def latched_alert_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the cab display's banner at each tick: a latched shock, a spoilage warning or OK."""
    return compute_banner_states(read_table(spark, data_dir, "sensor_ticks"))


def published_messages(
    ticks: DataFrame, interval_ms: int = deployed.PUBLISH_INTERVAL_MS
) -> DataFrame:
    """Return the ticks the firmware publishes, with their ``topic``, JSON ``payload`` and selected payload fields."""
    runs = _build_run_sequences(
        ticks,
        "boot_epoch",
        "temp_c",
        *finite_columns("humidity", "latitude", "longitude"),
        deployed.is_shock().alias("is_shock"),
        deployed.road_surface().alias("ml_road_surface"),
        deployed.is_spoil(calibrated=True).alias("is_spoil"),
    )
    published_ticks = throttle(runs, interval_ms, first_due=interval_ms).withColumns(
        {
            "topic": F.concat(F.lit(TOPIC_PREFIX), "device_id"),
            "timestamp": F.expr("boot_epoch + uptime_ms DIV 1000"),
            "temp_c": round_to_hundredths("temp_c"),
            "ml_shock_prediction": F.col("is_shock").cast("string"),
            "ml_spoilage_risk": F.col("is_spoil").cast("string"),
        }
    )
    message = F.struct(
        "device_id",
        "temp_c",
        "humidity",
        *LABEL_COLS,
        "latitude",
        "longitude",
        "timestamp",
    )
    payload = F.to_json(message, {"ignoreNullFields": "false"}).alias("payload")
    return published_ticks.select(
        *TICK_KEY, "topic", "timestamp", "temp_c", *LABEL_COLS, payload
    )


@job
def edge_scoring_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the firmware on recorded ticks: score them and write one message per ten seconds of each run."""
    messages = published_messages(read_table(spark, data_dir, "sensor_ticks"))
    return publish_table(messages, "published_messages", output_dir).drop("payload")


def label_legacy_readings(readings: DataFrame) -> DataFrame:
    """Return labeled legacy readings in the staging schema. A label is null if a required sensor value is invalid."""
    has_valid_accel = all_finite(*motion.ACCEL_COLUMNS)
    has_valid_climate = all_finite("temp_c", "humidity")
    labels = {
        "ml_shock_prediction": F.when(
            has_valid_accel, deployed.is_shock().cast("string")
        ),
        "ml_road_surface": F.when(has_valid_accel, deployed.road_surface()),
        "ml_spoilage_risk": F.when(
            has_valid_climate, deployed.is_spoil(calibrated=False).cast("string")
        ),
    }
    return readings.withColumns(labels).select(*STAGING.names)


@job
def legacy_label_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate legacy readings to the current schema in ``migrated_readings``, scoring them with the deployed models."""
    migrated_readings = label_legacy_readings(
        read_table(spark, data_dir, "legacy_readings")
    )
    return publish_table(migrated_readings, "migrated_readings", output_dir).select(
        "device_id", "timestamp", *LABEL_COLS
    )
