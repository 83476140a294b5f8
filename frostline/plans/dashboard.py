"""Operations dashboard widgets. Flags are parsed with the dashboard rule, which matches three exact strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import cargo
from frostline.functions.flags import (
    SHOCK,
    SPOILAGE_RISK_COLUMN,
    dashboard_flag,
    is_alert,
    marker_color,
)
from frostline.functions.numbers import count_where, finite_columns, sum_or_zero
from frostline.functions.times import lag_band, sync_lag
from frostline.models.deployed import ROAD_LABELS
from frostline.operators.joins import get_latest_rows, lookup_join, share_of_total
from frostline.operators.sequences import row_number
from frostline.plans.forecasts import forecast_fleet
from frostline.session import materialize, resolve_output_dir, run_concurrently
from frostline.sources.inputs import read_table
from frostline.sources.readings import (
    build_temperature_series,
    parse_positions,
    with_sync_lag,
)
from frostline.sources.tables import publish_table, publish_tables

ALERT_LOG_LENGTH = 10

_SUMMARY_KEY = ("device_id", "ml_road_surface")
_SUMMARY_SUM_COLS = (
    "reading_count",
    "total_shocks",
    "total_spoilage",
    "lag_sum",
    "lag_count",
)


def _alert_count_exprs() -> list[Column]:
    return [
        count_where(dashboard_flag(SHOCK)).alias("total_shocks"),
        count_where(dashboard_flag(SPOILAGE_RISK_COLUMN)).alias("total_spoilage"),
    ]


def _get_latest_alerts(archive: DataFrame, length: int = ALERT_LOG_LENGTH) -> DataFrame:
    return (
        archive.filter(is_alert())
        .orderBy(F.desc_nulls_last("timestamp"), "reading_id")
        .limit(length)
    )


def summarize(archive: DataFrame, prev_summary: DataFrame | None = None) -> DataFrame:
    """Aggregate readings for the stat boxes, lag gauge, road mix, alert log and actions, merging any ``prev_summary``.

    The result holds totals per truck and road label, plus separate rows with the latest alerts in an ``alert`` struct.
    """
    totals = (
        with_sync_lag(archive)
        .groupBy(*_SUMMARY_KEY)
        .agg(
            F.count("*"), *_alert_count_exprs(), F.sum("sync_lag"), F.count("sync_lag")
        )
        .toDF(*_SUMMARY_KEY, *_SUMMARY_SUM_COLS)
    )
    if prev_summary is not None:
        prev_totals, prev_alerts = _split_summary(prev_summary)
        totals = (
            totals.union(prev_totals)
            .groupBy(*_SUMMARY_KEY)
            .sum(*_SUMMARY_SUM_COLS)
            .toDF(*totals.columns)
        )
        archive = archive.unionByName(prev_alerts)
    return totals.unionByName(
        _get_latest_alerts(archive).select(F.struct("*").alias("alert")),
        allowMissingColumns=True,
    )


def _split_summary(summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    return summary.filter(F.isnull("alert")).drop("alert"), summary.filter(
        F.isnotnull("alert")
    ).select("alert.*")


def fleet_overview(summary: DataFrame) -> DataFrame:
    """Build a single row with the stat boxes, lag gauge, road counts and actions. Null devices count as one truck."""
    totals, alerts = _split_summary(summary)
    surface = F.col("ml_road_surface")
    reading_count = F.col("reading_count")
    fleet_stats = totals.agg(
        sum_or_zero(reading_count).alias("reading_count"),
        F.count_distinct(F.struct("device_id")).alias("active_trucks"),
        sum_or_zero("total_shocks").alias("total_shocks"),
        sum_or_zero("total_spoilage").alias("total_spoilage"),
        *(
            sum_or_zero(F.when(surface == label, reading_count)).alias(
                f"{label.lower()}_count"
            )
            for label in ROAD_LABELS
        ),
        F.try_divide(F.sum("lag_sum"), F.sum("lag_count")).alias("avg_sync_lag"),
    )
    alert_ids = F.sort_array(F.collect_list(F.struct("alert_no", "reading_id")))[
        "reading_id"
    ]
    latest_alerts = build_alert_log(alerts).select(alert_ids).scalar()
    return _with_actions(fleet_stats).withColumns(
        {"latest_alerts": latest_alerts, "lag_band": lag_band("avg_sync_lag")}
    )


def build_summary_widgets(summary: DataFrame) -> dict[str, DataFrame]:
    """Build the road mix, alert log and actions widgets, keyed by table name."""
    totals, alerts = _split_summary(summary)
    surface_counts = totals.groupBy("ml_road_surface").agg(
        F.sum("reading_count").alias("reading_count")
    )
    alert_totals = totals.agg(
        *(sum_or_zero(name).alias(name) for name in ("total_shocks", "total_spoilage"))
    )
    return {
        "road_surface_mix": _with_shares(surface_counts),
        "critical_alert_log": build_alert_log(alerts),
        "prescriptive_actions": _with_actions(alert_totals),
    }


def build_gps_ticker(location_log: DataFrame) -> DataFrame:
    """Return each device's latest log rows, including ties, with the ticker text and sorted by device."""
    latest_positions = get_latest_rows(
        parse_positions(location_log), "device_id", "logged_at"
    )
    has_position = F.isnotnull("latitude") & F.isnotnull("longitude")
    ticker = F.when(
        has_position, F.format_string("GPS: %.4f | %.4f", "latitude", "longitude")
    )
    # Salt the sort with the partition id so that many identical rows can still be spread across tasks.
    return latest_positions.withColumn("ticker", ticker).orderBy(
        "device_id", "latitude", "longitude", F.spark_partition_id()
    )


@job
def live_gps_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each truck's latest logged position, keeping ties. A missing location log is treated as empty."""
    return build_gps_ticker(
        read_table(spark, data_dir, "location_log", missing_ok=True)
    )


def build_map_markers(location_log: DataFrame, archive: DataFrame) -> DataFrame:
    """Join each truck's latest positions to its latest readings, keeping ties on both sides.

    A stuck clock can produce many tied readings, and Spark only handles skew on that side in an inner join. Trucks
    without readings therefore get a null placeholder reading, which avoids an outer join.
    """
    positions = parse_positions(location_log.filter(F.isnotnull("device_id")))
    readings = archive.filter(F.isnotnull("device_id")).select(
        "device_id",
        "timestamp",
        "reading_id",
        *finite_columns("temp_c"),
        marker_color().alias("marker_color"),
    )
    latest_positions, latest_readings = run_concurrently(
        archive.sparkSession,
        lambda: get_latest_rows(positions, "device_id", "logged_at"),
        lambda: get_latest_rows(readings, "device_id", "timestamp").drop("timestamp"),
    )
    unmatched_devices = (
        latest_positions.select("device_id")
        .distinct()
        .join(latest_readings.select("device_id").distinct(), "device_id", "anti")
    )
    return lookup_join(
        latest_positions,
        latest_readings.unionByName(unmatched_devices, allowMissingColumns=True),
        ["device_id"],
    )


@job
def fleet_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place a red or green marker at each truck's latest position, based on its latest archived reading's flags."""
    return build_map_markers(
        read_table(spark, data_dir, "location_log"),
        read_table(spark, data_dir, "telemetry"),
    )


def build_timeline(archive: DataFrame) -> DataFrame:
    """Build each truck's temperature series, with a sequence number and the headroom to the limit for each point."""
    return (
        build_temperature_series(archive)
        .scan(point_no=row_number())
        .select(
            "reading_id",
            "device_id",
            "point_no",
            F.timestamp_seconds("timestamp").alias("event_time"),
            "temp_c",
            cargo.is_breach("temp_c").alias("breach"),
            (cargo.WARM_LIMIT - F.col("temp_c")).alias("headroom"),
        )
    )


@job
def temperature_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's temperature time series, compared against the limit of 8 degrees Celsius."""
    return build_timeline(read_table(spark, data_dir, "telemetry"))


def compute_surface_distribution(archive: DataFrame) -> DataFrame:
    """Count readings per reported road label, with each label's share of the total."""
    return _with_shares(
        archive.groupBy("ml_road_surface").agg(F.count("*").alias("reading_count"))
    )


def _with_shares(counts: DataFrame) -> DataFrame:
    return counts.withColumn("share", share_of_total(counts, "reading_count"))


@job
def road_surface_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's distribution of reported road surfaces, as counts and shares."""
    return compute_surface_distribution(read_table(spark, data_dir, "telemetry"))


def build_alert_log(archive: DataFrame, length: int = ALERT_LOG_LENGTH) -> DataFrame:
    """Return the latest alerts, numbered. Each partition keeps its top N rows, so lag is parsed only for those."""
    latest_alerts = _get_latest_alerts(archive, length)
    entry = F.struct(
        F.isnull("timestamp").alias("untimed"),
        F.bitwise_not("timestamp").alias("age"),
        "reading_id",
        "device_id",
        "timestamp",
        *finite_columns("temp_c"),
        "ml_road_surface",
        sync_lag().alias("sync_delay"),
    )
    ranked = latest_alerts.agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    ).select(F.posexplode("entries"))
    return ranked.select((F.col("pos") + 1).alias("alert_no"), "col.*").drop(
        "untimed", "age"
    )


@job
def critical_alert_log(
    spark: SparkSession, data_dir: str, length: int = ALERT_LOG_LENGTH
) -> DataFrame:
    """List the fleet's ten most recent shock or spoilage alerts, with their sync delay."""
    return build_alert_log(read_table(spark, data_dir, "telemetry"), length)


def recommend_actions(archive: DataFrame) -> DataFrame:
    """Return a single row of recommended actions. Unlike the report, the dashboard counts a loss per spoilage alert."""
    return _with_actions(archive.agg(*_alert_count_exprs()))


def _with_actions(totals: DataFrame) -> DataFrame:
    loss = F.col("total_spoilage") * cargo.CARGO_VALUE
    loss_text = F.format_string(
        "ASSET SPOILAGE: -$%s USD Revenue Loss.", F.format_number(loss, 0)
    )
    return totals.withColumns(
        {
            "financial_loss": loss,
            "route_action": F.when(
                cargo.needs_reroute("total_shocks"), "REROUTE"
            ).otherwise("NOMINAL"),
            "loss_message": F.when(loss > 0, loss_text).otherwise(
                "Zero Thermal Losses."
            ),
        }
    )


@job
def prescriptive_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to reroute the fleet, and report the loss from spoilage alerts."""
    return recommend_actions(read_table(spark, data_dir, "telemetry"))


@job
def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite all dashboard widget tables and return the fleet overview.

    Each input's files are listed once, so all widgets use the same snapshot even while the worker appends. A missing
    archive or location log is treated as empty.
    """
    archive = read_table(spark, data_dir, "telemetry", missing_ok=True)
    location_log = read_table(spark, data_dir, "location_log", missing_ok=True)
    target_dir = resolve_output_dir(spark, output_dir)

    def publish_summary_widgets() -> DataFrame:
        summary = materialize(summarize(archive))
        located_trucks = (
            location_log.select("device_id")
            .distinct()
            .select(F.count("*"))
            .scalar()
            .alias("located_trucks")
        )
        overview_cols = (
            "active_trucks",
            located_trucks,
            "total_shocks",
            "total_spoilage",
            "avg_sync_lag",
            "lag_band",
        )
        tables = {
            "fleet_overview": fleet_overview(summary).select(*overview_cols),
            **build_summary_widgets(summary),
        }
        return publish_tables(tables, target_dir)["fleet_overview"]

    overview, *_ = run_concurrently(
        spark,
        publish_summary_widgets,
        lambda: publish_table(
            build_gps_ticker(location_log), "live_gps_ticker", target_dir
        ),
        lambda: publish_table(
            build_timeline(archive), "temperature_timeline", target_dir
        ),
        lambda: publish_table(
            forecast_fleet(archive), "fleet_thermal_forecast", target_dir
        ),
    )
    return overview
