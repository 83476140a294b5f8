"""Train the edge decision trees and evaluate candidate models before rollout."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions.numbers import all_finite, count_where
from frostline.models import deployed
from frostline.models.training import (
    EDGE_MODELS,
    ROAD_MODEL,
    SPOILAGE_MODEL,
    TrainedModel,
    ModelSpec,
    load_model,
    save_model,
    train,
)
from frostline.models.tree import leaf_rule, predict, truncate_tree
from frostline.plans.model_checks import build_predictions
from frostline.session import resolve_output_dir, run_concurrently
from frostline.sources.inputs import read_table
from frostline.sources.tables import publish_table

NUM_FOLDS = 5
MAX_CV_DEPTH = 5

# Prefer a shallower tree if its accuracy is within 1 / _ACCURACY_SLACK of the best.
_ACCURACY_SLACK = 100


def _fold_expr() -> Column:
    return F.pmod("sample_id", NUM_FOLDS)


def _training_accuracy_expr(model: TrainedModel) -> Column:
    return F.lit(model.training_accuracy).cast("double")


@job
def train_edge_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the three edge models, save them as rules in ``models``, and return each sample's rule and prediction."""
    models_dir = f"{resolve_output_dir(spark, output_dir)}/models"

    def train_and_score(spec: ModelSpec) -> DataFrame:
        samples = read_table(spark, data_dir, spec.training_set)
        model = train(samples, spec)
        save_model(spark, model, models_dir)
        return build_predictions(samples, spec, predict(model.tree)).select(
            "model_name",
            "sample_id",
            "target",
            leaf_rule(model.tree).alias("rule"),
            "predicted",
            _training_accuracy_expr(model).alias("training_accuracy"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(train_and_score, spec) for spec in EDGE_MODELS)
        ),
    )


def evaluate_held_out(
    samples: DataFrame, spec: ModelSpec
) -> tuple[DataFrame, DataFrame]:
    """Train with fold 0 held out. Return its predictions and a one-row summary of training and holdout accuracy."""
    model = train(samples.filter(_fold_expr() != 0), spec)
    predictions = build_predictions(
        samples.filter(_fold_expr() == 0), spec, predict(model.tree)
    )
    accuracy = predictions.agg(
        F.lit(spec.name).alias("model_name"),
        F.lit(model.sample_count).cast("bigint").alias("training_count"),
        _training_accuracy_expr(model).alias("training_accuracy"),
        F.expr("count(*) AS held_out_count"),
        F.expr(
            "try_divide(count_if(target = predicted), count(*)) AS held_out_accuracy"
        ),
    )
    return (
        predictions.select("model_name", "sample_id", "target", "predicted"),
        accuracy,
    )


@job
def model_holdout_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the three trees on an 80/20 split, write ``model_accuracy``, and return the holdout predictions."""
    evaluation_tasks = (
        partial(evaluate_held_out, read_table(spark, data_dir, spec.training_set), spec)
        for spec in EDGE_MODELS
    )
    predictions, accuracies = zip(*run_concurrently(spark, *evaluation_tasks))
    publish_table(reduce(DataFrame.union, accuracies), "model_accuracy", output_dir)
    return reduce(DataFrame.union, predictions)


def cross_validate(samples: DataFrame, spec: ModelSpec) -> DataFrame:
    """Compute k-fold cross-validation accuracy for each tree depth and flag the selected depth.

    Truncating a greedy tree is equivalent to training it to that depth, so each fold is trained only once. All folds
    and depths are scored in a single pass.
    """
    training_tasks = (
        partial(train, samples.filter(_fold_expr() != fold), spec, MAX_CV_DEPTH)
        for fold in range(NUM_FOLDS)
    )
    trees = [
        model.tree for model in run_concurrently(samples.sparkSession, *training_tasks)
    ]

    def count_correct(depth: int) -> Column:
        fold_predictions = (
            F.when(F.col("fold") == fold, predict(truncate_tree(tree, depth)))
            for fold, tree in enumerate(trees)
        )
        return count_where(F.coalesce(*fold_predictions) == F.col(spec.target))

    usable_samples = samples.filter(spec.is_usable()).withColumn("fold", _fold_expr())
    correct_counts = F.array(
        *(count_correct(depth) for depth in range(1, MAX_CV_DEPTH + 1))
    )
    scores = usable_samples.agg(
        F.count("*").alias("sample_count"), correct_counts.alias("hits")
    )
    within_tolerance = f"transform(hits, hit -> (array_max(hits) - hit) * {_ACCURACY_SLACK} <= sample_count)"
    return scores.select(
        "*", F.posexplode("hits").alias("place", "hit_count")
    ).selectExpr(
        "place + 1 AS max_depth",
        "sample_count",
        "try_divide(hit_count, sample_count) AS cv_accuracy",
        f"place + 1 = array_position({within_tolerance}, true) AS chosen",
    )


@job
def road_tree_depth_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the road tree's depth by cross-validation, since deeper trees use more memory on the device.

    The smallest depth within one percentage point of the best accuracy is selected. A tree of that depth is trained on
    all samples and saved in ``candidate_models``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    samples = read_table(spark, data_dir, ROAD_MODEL.training_set)
    scores, max_depth_model = run_concurrently(
        spark,
        lambda: publish_table(
            cross_validate(samples, ROAD_MODEL), "road_tree_depths", output_path
        ),
        lambda: train(samples, ROAD_MODEL, MAX_CV_DEPTH),
    )
    depth = scores.filter("chosen").first().max_depth
    save_model(
        spark,
        replace(max_depth_model, tree=truncate_tree(max_depth_model.tree, depth)),
        f"{output_path}/candidate_models",
    )
    return scores


def compute_shadow_scores(archive: DataFrame, candidate: TrainedModel) -> DataFrame:
    """Score readings that have finite temperature and humidity with the deployed and candidate spoilage models."""
    scored = archive.filter(all_finite(*candidate.spec.features)).select(
        "reading_id",
        "device_id",
        deployed.is_spoil(calibrated=False).alias("deployed_spoil"),
        (predict(candidate.tree) == 1).alias("candidate_spoil"),
    )
    prediction_changed = F.col("deployed_spoil") != F.col("candidate_spoil")
    return scored.withColumns(
        {
            "changed": prediction_changed,
            "candidate_accuracy": _training_accuracy_expr(candidate),
        }
    )


@job
def spoilage_model_shadow_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the spoilage tree and shadow-score the full archive to show which alerts a rollout would change.

    The candidate is saved in ``candidate_models`` and reloaded, so scoring uses the artifact that would be deployed.
    """
    models_dir = f"{resolve_output_dir(spark, output_dir)}/candidate_models"
    save_model(
        spark,
        train(read_table(spark, data_dir, SPOILAGE_MODEL.training_set), SPOILAGE_MODEL),
        models_dir,
    )
    return compute_shadow_scores(
        read_table(spark, data_dir, "telemetry"),
        load_model(spark, models_dir, SPOILAGE_MODEL.name),
    )
