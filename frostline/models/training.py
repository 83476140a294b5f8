"""Train the trucks' decision trees with MLlib and export them as rules that can be scored without MLlib."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.motion import ACCEL_COLUMNS
from frostline.functions.numbers import all_finite
from frostline.models import tree as trees
from frostline.models.tree import Leaf, Split, Tree
from frostline.sources.files import TEXT_LINES
from frostline.sources.tables import Table, create_literal_df

log = logging.getLogger(__name__)

# Tree depth is limited by on-device memory. The fixed seed makes training reproducible.
MAX_DEPTH = 3
SEED = 42

# Candidate thresholds per feature. MLlib's default of 32 is too coarse for the spoilage rule's narrow limits.
NUM_SPLIT_THRESHOLDS = 1024

_SPLIT_LINE_PATTERN = re.compile(r"\s*If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class ModelSpec:
    """A model's name, training set, feature columns, target column and number of classes."""

    name: str
    training_set: str
    features: tuple[str, ...]
    target: str
    classes: int

    def is_usable(self) -> Column:
        """Return whether a sample has finite features and a valid label. The result is never null."""
        return all_finite(*self.features) & F.col(self.target).between(
            0, self.classes - 1
        ).eqNullSafe(True)


SHOCK_MODEL = ModelSpec(
    "model_shock", "shock_samples", ACCEL_COLUMNS, "target_shock", 2
)
ROAD_MODEL = ModelSpec("model_road", "road_samples", ACCEL_COLUMNS, "target_road", 3)
SPOILAGE_MODEL = ModelSpec(
    "model_spoilage", "spoilage_samples", ("temp_c", "humidity"), "target_spoilage", 2
)
EDGE_MODELS = (SHOCK_MODEL, ROAD_MODEL, SPOILAGE_MODEL)


@dataclass(frozen=True)
class TrainedModel:
    """A trained decision tree and the number of invalid samples excluded from training."""

    spec: ModelSpec
    tree: Tree
    unusable_samples: int

    @property
    def sample_count(self) -> int:
        """The number of training samples."""
        return sum(sum(leaf.counts) for leaf in trees.get_leaves(self.tree))

    @property
    def training_accuracy(self) -> float | None:
        """The fraction of training samples classified correctly, or None if there are no samples."""
        correct_count = sum(max(leaf.counts) for leaf in trees.get_leaves(self.tree))
        return correct_count / self.sample_count if self.sample_count else None


def train(
    samples: DataFrame, spec: ModelSpec, max_depth: int = MAX_DEPTH
) -> TrainedModel:
    """Fit a Gini decision tree to the valid samples. Only splits and per-leaf class counts reach the driver."""
    tree = _fit_splits(samples.filter(spec.is_usable()), spec, max_depth)
    leaf_class_key = F.when(
        spec.is_usable(), trees.leaf_index(tree) * spec.classes + F.col(spec.target)
    )
    counts = dict(samples.groupBy(leaf_class_key).count().collect())
    leaves = (
        Leaf(
            tuple(
                counts.get(leaf_index * spec.classes + label, 0)
                for label in range(spec.classes)
            )
        )
        for leaf_index in range(len(trees.get_leaves(tree)))
    )
    model = TrainedModel(spec, trees.with_leaves(tree, leaves), counts.get(None, 0))
    log.info(
        "%s: trained on %d samples (%d unusable), training accuracy %s",
        spec.name,
        model.sample_count,
        model.unusable_samples,
        model.training_accuracy,
    )
    return model


def save_model(spark: SparkSession, model: TrainedModel, models_dir: str) -> None:
    """Save a model under its name as one JSON document: metadata, tree, leaf rules and SQL scoring expression."""
    leaves = trees.get_leaves(model.tree)
    document = {
        **asdict(model),
        "sample_count": model.sample_count,
        "training_accuracy": model.training_accuracy,
        "rules": [
            {"rule": rule, "class_shares": leaf.shares, "predicted": leaf.predicted}
            for rule, leaf in zip(trees.rules(model.tree), leaves)
        ],
        "sql": trees.to_sql(model.tree, (leaf.predicted for leaf in leaves)),
    }
    table = _model_table(spark, models_dir, model.spec.name)
    table.replace(create_literal_df(spark, table.schema, [[json.dumps(document)]]))


def load_model(spark: SparkSession, models_dir: str, name: str) -> TrainedModel:
    """Load the latest model saved under ``name``."""
    row = _model_table(spark, models_dir, name).read().first()
    if row is None:
        raise FileNotFoundError(f"no model {name} in {models_dir}")
    document = json.loads(row.value)
    spec = ModelSpec(
        **{**document["spec"], "features": tuple(document["spec"]["features"])}
    )
    return TrainedModel(
        spec, trees.from_dict(document["tree"]), document["unusable_samples"]
    )


def _model_table(spark: SparkSession, models_dir: str, name: str) -> Table:
    return Table(spark, f"{models_dir}/{name}", "value string", TEXT_LINES)


def _fit_splits(valid_df: DataFrame, spec: ModelSpec, max_depth: int) -> Tree:
    if valid_df.isEmpty():
        return Leaf(())
    # Declaring the number of classes in the label metadata saves MLlib a pass over the data.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": spec.classes}}
    labelled_df = valid_df.select(
        *spec.features,
        F.col(spec.target).cast("double").alias("label", metadata=label_metadata),
    )
    assembled_df = VectorAssembler(
        inputCols=list(spec.features), outputCol="features"
    ).transform(labelled_df)
    model = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=NUM_SPLIT_THRESHOLDS, impurity="gini", seed=SEED
    ).fit(assembled_df)
    node_lines = (
        line
        for line in model.toDebugString.splitlines()
        if line.lstrip().startswith(("If", "Predict"))
    )
    return _parse_tree_nodes(node_lines, spec.features)


def _parse_tree_nodes(lines: Iterator[str], features: tuple[str, ...]) -> Tree:
    """Parse a tree from MLlib's debug string, which lists the nodes in pre-order."""
    split_match = _SPLIT_LINE_PATTERN.fullmatch(next(lines))
    if split_match is None:
        return Leaf(())
    return Split(
        features[int(split_match[1])],
        float(split_match[2]),
        _parse_tree_nodes(lines, features),
        _parse_tree_nodes(lines, features),
    )
