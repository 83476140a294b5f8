"""Evaluate the deployed decision trees against truck-reported flags and labelled samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import motion
from frostline.functions.flags import SPOILAGE_RISK_COLUMN, worker_flag
from frostline.functions.numbers import all_finite
from frostline.models import deployed
from frostline.models.training import ROAD_MODEL, SHOCK_MODEL, SPOILAGE_MODEL, ModelSpec
from frostline.models.tree import predict
from frostline.operators.joins import share_of_total
from frostline.plans.edge import with_motion_features
from frostline.sources.inputs import read_table


def audit_spoilage_flags(archive: DataFrame) -> DataFrame:
    """Compare reported spoilage flags with the replayed firmware rule and aggregate the results per truck."""
    valid_readings = archive.filter(
        F.isnotnull("device_id")
        & F.isnotnull(SPOILAGE_RISK_COLUMN)
        & all_finite("temp_c", "humidity")
    )
    flags = valid_readings.select(
        "device_id",
        worker_flag(SPOILAGE_RISK_COLUMN).alias("reported"),
        deployed.is_spoil(calibrated=True).alias("replayed"),
    )
    return flags.groupBy("device_id").agg(
        F.expr("count(*) AS compared"),
        F.expr("count_if(replayed AND NOT reported) AS missed_alerts"),
        F.expr("count_if(reported AND NOT replayed) AS false_alerts"),
        F.expr("count_if(reported = replayed) / count(*) AS agreement"),
    )


@job
def spoilage_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trucks whose reported spoilage flags disagree with the deployed model's predictions on their readings."""
    return audit_spoilage_flags(read_table(spark, data_dir, "telemetry"))


def compare_shock_detectors(readings: DataFrame) -> DataFrame:
    """Count readings and distinct trucks for each combination of the three shock signals."""
    signals = with_motion_features(
        readings.filter(all_finite(*motion.ACCEL_COLUMNS))
    ).select(
        F.col("shock_event").alias("reported"),
        deployed.is_shock().alias("by_tree"),
        (F.col("ml_state") == motion.SHOCK).alias("by_motion"),
        "device_id",
    )
    counts = signals.groupBy("reported", "by_tree", "by_motion").agg(
        F.count("*").alias("reading_count"),
        F.count_distinct("device_id").alias("device_count"),
    )
    return counts.withColumn("share", share_of_total(counts, "reading_count"))


@job
def shock_detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three shock signals on legacy readings: the reported flag, the deployed tree and the motion rule."""
    return compare_shock_detectors(read_table(spark, data_dir, "legacy_readings"))


def build_predictions(
    samples: DataFrame, spec: ModelSpec, prediction: Column
) -> DataFrame:
    """Filter to usable samples and add ``model_name``, the label as ``target``, and the ``predicted`` class."""
    columns = {
        "model_name": F.lit(spec.name),
        "target": F.col(spec.target),
        "predicted": prediction,
    }
    return samples.filter(spec.is_usable()).withColumns(columns)


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count samples by model, label and predicted class, and add each model's accuracy."""
    counts = predictions.groupBy("model_name", "target", "predicted").agg(
        F.count("*").alias("sample_count")
    )
    model_window = Window.partitionBy("model_name")
    correct_count = F.expr("sum(IF(target = predicted, sample_count, 0))").over(
        model_window
    )
    return counts.withColumn(
        "accuracy", correct_count / F.sum("sample_count").over(model_window)
    )


@job
def deployed_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices and accuracy for the three deployed trees on the labelled samples."""
    prediction_exprs = {
        SHOCK_MODEL: deployed.is_shock().cast("int"),
        ROAD_MODEL: predict(deployed.ROAD_TREE),
        SPOILAGE_MODEL: predict(deployed.SPOILAGE_TREE),
    }
    scored_dfs = (
        build_predictions(
            read_table(spark, data_dir, spec.training_set), spec, prediction_exprs[spec]
        )
        for spec in prediction_exprs
    )
    return compute_confusion_matrix(
        reduce(
            DataFrame.union,
            (df.select("model_name", "target", "predicted") for df in scored_dfs),
        )
    )
