"""Streaming fleet-wide metrics, each computed from constant or near-constant state."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import cargo, trend
from frostline.functions.numbers import floor_to_multiple, is_finite
from frostline.functions.times import DAY, HOUR, is_valid_epoch
from frostline.plans.dashboard import fleet_overview, summarize, build_summary_widgets
from frostline.plans.forecasts import HORIZON_SECONDS
from frostline.session import resolve_output_dir, run_concurrently
from frostline.sources.inputs import stream_table
from frostline.sources.readings import get_timestamped_readings
from frostline.sources.schemas import TELEMETRY
from frostline.sources.tables import Table, create_empty_df
from frostline.streaming.runner import TriggerConfig, Stream

FLEET_OVERVIEW_SCHEMA = (
    "reading_count bigint, active_trucks bigint, total_shocks bigint, total_spoilage bigint, "
    "latest_alerts array<bigint>, smooth_count bigint, bumpy_count bigint, severe_count bigint, financial_loss double, "
    "route_action string, avg_sync_lag double, lag_band string"
)

# Sketches have 2^14 registers, for a standard error of 0.8% in 8 kB.
_HLL_LG_CONFIG_K = 14


def _run_overwrite_stream(
    table: Table,
    agg_df: DataFrame,
    pace: TriggerConfig,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    def overwrite_table(batch_id: int, batch_df: DataFrame) -> None:
        table.replace(transform(batch_df), batch_id)

    Stream(agg_df, overwrite_table, [table], mode="complete", stateful=True).run(pace)


class LiveOverview:
    """Maintains the dashboard's overview, road mix, alert log and actions from a summary overwritten on each batch.

    Widgets are written after the summary with the same batch ID. A restart completes any interrupted widget writes.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.summary = Table(spark, f"{base_dir}/summary")
        self.overview = Table(
            spark, f"{base_dir}/fleet_overview", FLEET_OVERVIEW_SCHEMA
        )
        names = ("road_surface_mix", "critical_alert_log", "prescriptive_actions")
        self.widgets = {
            "fleet_overview": self.overview,
            **{name: Table(spark, f"{base_dir}/{name}") for name in names},
        }

    def update(self, batch_id: int, readings: DataFrame) -> None:
        """Merge a batch of readings into the summary and refresh the widgets."""
        summary = self.summary.replace(
            summarize(readings, self.summary.read() if batch_id else None), batch_id
        )
        widget_dfs = {
            "fleet_overview": self._overview_of(summary),
            **build_summary_widgets(summary),
        }
        run_concurrently(
            self.spark,
            *(
                partial(self.widgets[name].replace, df, batch_id)
                for name, df in widget_dfs.items()
            ),
        )

    def read(self) -> DataFrame:
        """Return the single-row overview, which contains zeros before the first batch."""
        if self.overview.parts():
            return self.overview.read()
        return self._overview_of(summarize(create_empty_df(self.spark, TELEMETRY)))

    def _overview_of(self, summary: DataFrame) -> DataFrame:
        return fleet_overview(summary).select(*self.overview.schema.names)


@job
def stream_fleet_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the stat boxes, lag gauge, road mix, alert log and actions in ``live_dashboard``."""
    overview = LiveOverview(
        spark, f"{resolve_output_dir(spark, output_dir)}/live_dashboard"
    )
    readings = stream_table(spark, data_dir, "telemetry", pace.max_files_per_batch)
    Stream(
        readings, overview.update, [overview.summary, *overview.widgets.values()]
    ).run(pace)
    return overview.read()


def thermal_trend(telemetry: DataFrame) -> DataFrame:
    """Compute the fleet's temperature trend as one row, using regression moments that a stream can merge."""
    latest_ts = F.col("last_ts")
    forecast_temp = trend.predict_temperature(latest_ts + HORIZON_SECONDS)
    return (
        telemetry.filter(is_valid_epoch() & is_finite("temp_c"))
        .agg(*trend.regression_moments())
        .select(
            "reading_count",
            trend.mean_temperature().alias("avg_temp"),
            "last_ts",
            (trend.slope() * HOUR).alias("slope_per_hour"),
            trend.predict_temperature(latest_ts).alias("fit_now"),
            forecast_temp.alias("fit_12h"),
            cargo.is_breach(forecast_temp).alias("breach_expected"),
        )
    )


@job
def stream_thermal_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the fleet's 12-hour forecast in ``thermal_trend`` without refitting on the whole archive."""
    base_dir = resolve_output_dir(spark, output_dir)
    forecast = thermal_trend(
        stream_table(spark, data_dir, "telemetry", pace.max_files_per_batch)
    )
    table = Table(spark, f"{base_dir}/thermal_trend", forecast.schema)
    _run_overwrite_stream(table, forecast, pace)
    return (
        table.read()
        if table.parts()
        else thermal_trend(create_empty_df(spark, TELEMETRY))
    )


def build_hourly_sketches(telemetry: DataFrame) -> DataFrame:
    """Compute the reading count and a HyperLogLog sketch of device IDs per hour.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return (
        get_timestamped_readings(telemetry)
        .groupBy(floor_to_multiple("timestamp", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64("device_id"), _HLL_LG_CONFIG_K).alias("trucks"),
        )
    )


def active_trucks(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trucks per hour, per day and overall by merging the hourly sketches."""
    grains = f"stack(3, 'hour', hour, 'day', hour - hour % {DAY}, 'all', 0L) AS (grain, period_start)"
    return (
        sketches.selectExpr(grains, "readings", "trucks")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("reading_count"),
            F.hll_sketch_estimate(F.hll_union_agg("trucks")).alias("active_trucks"),
        )
    )


@job
def approx_active_trucks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain approximate hourly, daily and overall distinct truck counts in ``active_trucks`` without storing IDs."""
    base_dir = resolve_output_dir(spark, output_dir)
    schema = (
        "grain string, period_start bigint, reading_count bigint, active_trucks bigint"
    )
    table = Table(spark, f"{base_dir}/active_trucks", schema)
    sketches = build_hourly_sketches(
        stream_table(spark, data_dir, "telemetry", pace.max_files_per_batch)
    )
    _run_overwrite_stream(table, sketches, pace, active_trucks)
    return table.read()
