"""Linear regression temperature forecasts for the fleet and for each truck."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import cargo, trend
from frostline.functions.numbers import finite_columns
from frostline.functions.times import HOUR, is_valid_epoch
from frostline.operators.joins import lookup_join
from frostline.sources.inputs import read_table
from frostline.sources.readings import get_temperature_points

HORIZON_HOURS = 12
HORIZON_SECONDS = HORIZON_HOURS * HOUR


def _extrapolate_trends(moments: DataFrame, start_col: str) -> DataFrame:
    """Expand each row of regression moments into hourly forecasts from ``start_col``, with confidence intervals."""
    forecast_ts = F.col("forecast_ts")
    return (
        moments.withColumn(
            "hours_ahead", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_HOURS)))
        )
        .withColumn("forecast_ts", F.col(start_col) + F.col("hours_ahead") * HOUR)
        .withColumns(
            {
                "fit": trend.predict_temperature(forecast_ts),
                "margin": trend.confidence_margin(forecast_ts),
            }
        )
        .selectExpr("*", "fit - margin AS lwr", "fit + margin AS upr")
    )


def forecast_fleet(archive: DataFrame) -> DataFrame:
    """Forecast the pooled fleet trend from the latest valid timestamp, even if that reading has no temperature."""
    readings = archive.filter(is_valid_epoch()).select(
        "timestamp", *finite_columns("temp_c")
    )
    moments = readings.agg(
        *trend.regression_moments(), F.max("timestamp").alias("now")
    ).filter("reading_count > 0")
    return _extrapolate_trends(moments, "now").select(
        "hours_ahead", "forecast_ts", "fit", "lwr", "upr", "reading_count"
    )


@job
def fleet_thermal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the fleet's temperature twelve hours ahead, with a 95% confidence interval for the mean."""
    return forecast_fleet(read_table(spark, data_dir, "telemetry"))


def fit_device_trends(points: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute regression moments for each truck with temperatures at three or more distinct timestamps."""
    moments = points.groupBy("device_id", *extra_keys).agg(
        *trend.regression_moments(),
        trend.has_three_distinct_timestamps().alias("enough"),
    )
    return moments.filter("enough").drop("enough")


def forecast_devices(archive: DataFrame) -> DataFrame:
    """Forecast each truck's trend from its latest temperature reading."""
    forecasts = _extrapolate_trends(
        fit_device_trends(get_temperature_points(archive)), "last_ts"
    )
    return forecasts.select(
        "device_id", "hours_ahead", "forecast_ts", "fit", "lwr", "upr"
    )


@job
def device_thermal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each truck's temperature twelve hours ahead, with a 95% confidence interval for the mean."""
    return forecast_devices(read_table(spark, data_dir, "telemetry"))


def predict_breaches(archive: DataFrame) -> DataFrame:
    """Return trucks whose fitted temperature is within the limit now but exceeds it by the end of the horizon."""
    last_ts = F.col("last_ts")
    trends = fit_device_trends(get_temperature_points(archive)).withColumns(
        {
            "fit_now": trend.predict_temperature(last_ts),
            "fit_12h": trend.predict_temperature(last_ts + HORIZON_SECONDS),
            "slope_per_hour": trend.slope() * HOUR,
        }
    )
    return trends.filter(
        ~cargo.is_breach("fit_now") & cargo.is_breach("fit_12h")
    ).select(
        "device_id",
        "last_ts",
        "fit_now",
        "fit_12h",
        "slope_per_hour",
        F.try_divide(cargo.WARM_LIMIT - F.col("fit_now"), "slope_per_hour").alias(
            "hours_to_breach"
        ),
        cargo.is_breach("max_temp").alias("breached_before"),
    )


@job
def breach_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trucks forecast to exceed the limit of 8 degrees Celsius within twelve hours."""
    return predict_breaches(read_table(spark, data_dir, "telemetry"))


def backtest(archive: DataFrame) -> DataFrame:
    """Hold out each truck's last twelve hours and compute the MAE of a trend and a mean fitted on the earlier data."""
    points = get_temperature_points(archive)
    cutoffs = points.groupBy("device_id").agg(
        F.min("timestamp").alias("began"),
        (F.max("timestamp") - HORIZON_SECONDS).alias("cutoff_ts"),
    )
    valid_cutoffs = cutoffs.filter("began < cutoff_ts").drop("began")
    trends = fit_device_trends(
        lookup_join(points, valid_cutoffs, ["device_id"]).filter(
            "timestamp <= cutoff_ts"
        ),
        "cutoff_ts",
    )
    test_points = lookup_join(points, trends, ["device_id"]).filter(
        "timestamp > cutoff_ts"
    )
    return test_points.groupBy(
        "device_id", "cutoff_ts", F.col("reading_count").alias("train_count")
    ).agg(
        F.count("*").alias("test_count"),
        F.avg(
            F.abs(F.col("temp_c") - trend.predict_temperature(F.col("timestamp")))
        ).alias("trend_mae"),
        F.avg(F.abs(F.col("temp_c") - trend.mean_temperature())).alias("baseline_mae"),
    )


@job
def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each truck's twelve-hour forecast against actual readings and compare it with a mean baseline."""
    return backtest(read_table(spark, data_dir, "telemetry"))
