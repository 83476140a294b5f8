"""Feature drift between live truck sensor values and the tree models' training data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.catalog import job
from frostline.functions.numbers import count_where, is_finite, sum_or_zero
from frostline.models.training import EDGE_MODELS, ModelSpec
from frostline.operators.sequences import HotKeys, ChunkedSequences, running_sum
from frostline.session import materialize
from frostline.sources.inputs import read_table
from frostline.sources.tables import create_literal_df

MODEL_INPUTS = [(spec, feature) for spec in EDGE_MODELS for feature in spec.features]

_INPUT_COUNTS_SCHEMA = "input_no int, model_name string, feature string, train_count bigint, live_count bigint"


def compute_input_drift(
    ticks: DataFrame, training_sets: dict[ModelSpec, DataFrame]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between live and training values per model and feature.

    Counts are aggregated by value and the cumulative sums are computed in chunks, so no task sorts an entire feature.
    """
    features = sorted({feature for _, feature in MODEL_INPUTS})
    live_df = _unpivot_features(
        ticks.select("run_id", "uptime_ms", *features).distinct(), *EDGE_MODELS
    )
    train_dfs = (
        _unpivot_features(df.filter(spec.is_usable()), spec)
        for spec, df in training_sets.items()
    )
    values = live_df.withColumn("is_live", F.lit(True)).union(
        reduce(DataFrame.union, train_dfs).select("*", F.lit(False))
    )
    value_counts = materialize(
        values.groupBy("input_no", "value").agg(
            count_where(~F.col("is_live")).alias("train"),
            count_where("is_live").alias("live"),
        )
    )
    totals_by_input = {
        input_no: totals
        for input_no, *totals in value_counts.groupBy("input_no")
        .sum("train", "live")
        .collect()
    }
    sample_sizes = [
        totals_by_input.get(input_no, (0, 0)) for input_no in range(len(MODEL_INPUTS))
    ]
    train_count, live_count = (
        F.lit(list(sizes))[F.col("input_no")] for sizes in zip(*sample_sizes)
    )

    by_value = ChunkedSequences.cut_hot_keys(
        value_counts, HotKeys.find(value_counts, "input_no"), ["value"]
    )
    cumulative_counts = by_value.scan(
        train_so_far=running_sum("train"), live_so_far=running_sum("live")
    )
    cdf_diff = F.abs(
        F.try_divide("train_so_far", train_count)
        - F.try_divide("live_so_far", live_count)
    )
    is_out_of_range = (F.col("train_so_far") == 0) | (
        F.col("train_so_far") - F.col("train") == train_count
    )
    drift_metrics = cumulative_counts.groupBy("input_no").agg(
        F.max(cdf_diff).alias("distance"),
        sum_or_zero(F.when(is_out_of_range, F.col("live"))).alias("outside_count"),
    )

    input_rows = [
        (input_no, spec.name, feature, *sample_sizes[input_no])
        for input_no, (spec, feature) in enumerate(MODEL_INPUTS)
    ]
    inputs_df = create_literal_df(
        ticks.sparkSession, StructType.fromDDL(_INPUT_COUNTS_SCHEMA), input_rows
    )
    return inputs_df.join(
        drift_metrics.dropna(subset="distance"), "input_no", "left"
    ).drop("input_no")


def _unpivot_features(df: DataFrame, *specs: ModelSpec) -> DataFrame:
    """Unpivot the given models' features into ``(input_no, value)`` rows, keeping only finite values."""
    input_structs = (
        F.struct(F.lit(input_no).alias("input_no"), F.col(feature).alias("value"))
        for input_no, (spec, feature) in enumerate(MODEL_INPUTS)
        if spec in specs
    )
    return df.select(F.inline(F.array(*input_structs))).filter(is_finite("value"))


@job
def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of live sensor values from each model's training set, to show which sets need refreshing."""
    training_sets = {
        spec: read_table(spark, data_dir, spec.training_set) for spec in EDGE_MODELS
    }
    return compute_input_drift(
        read_table(spark, data_dir, "sensor_ticks"), training_sets
    )
