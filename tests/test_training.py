"""Tests that compare the trained decision trees with a reference greedy Gini tree that tries every threshold."""

from __future__ import annotations

import json
import operator
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.models import tree as trees
from frostline.models.training import (
    EDGE_MODELS,
    ROAD_MODEL,
    SPOILAGE_MODEL,
    ModelSpec,
    load_model,
    train,
)
from frostline.plans import model_training
from frostline.sources.inputs import read_table
from tests.support import (
    assert_rows_equal,
    make_input_df,
    read_input_rows,
    collect_rows,
    read_output_table,
    write_tables,
)


def load_valid_samples(
    data_dir: str, spec: ModelSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    columns = ["sample_id", spec.target, *spec.features]
    rows = [
        [row[column] for column in columns]
        for row in read_input_rows(data_dir, spec.training_set)
    ]
    samples = np.array(rows, dtype=float).reshape(-1, len(columns))
    samples = samples[
        np.isfinite(samples).all(axis=1) & np.isin(samples[:, 1], range(spec.classes))
    ]
    return samples[:, 0].astype(int), samples[:, 2:], samples[:, 1].astype(int)


def predict_with_greedy_tree(
    features: np.ndarray, labels: np.ndarray, test_features: np.ndarray, depth: int
) -> np.ndarray:
    best_split = (0.0, None, None)
    for feature in range(features.shape[1] if depth and len(set(labels)) > 1 else 0):
        order = np.argsort(features[:, feature])
        values = features[order, feature]
        counts = np.eye(3)[labels[order]].cumsum(axis=0)
        left_counts, right_counts = counts[:-1], counts[-1] - counts[:-1]
        purity = sum(
            (child**2).sum(axis=1) / child.sum(axis=1)
            for child in (left_counts, right_counts)
        ) * (values[1:] > values[:-1])
        if purity.max() > best_split[0]:
            best_split = (
                purity.max(),
                feature,
                values[purity.argmax() : purity.argmax() + 2].mean(),
            )
    _, feature, threshold = best_split
    predictions = np.full(len(test_features), np.bincount(labels, minlength=1).argmax())
    for compare in (operator.le, operator.gt) if feature is not None else ():
        train_mask = compare(features[:, feature], threshold)
        test_mask = compare(test_features[:, feature], threshold)
        predictions[test_mask] = predict_with_greedy_tree(
            features[train_mask],
            labels[train_mask],
            test_features[test_mask],
            depth - 1,
        )
    return predictions


def matches_rule(rule: str, sample: dict[str, float]) -> bool:
    conditions = (
        []
        if rule == "TRUE"
        else [condition.split() for condition in rule.split(" AND ")]
    )
    assert len(conditions) <= 3
    return all(
        {"<=": operator.le, ">": operator.gt}[op](sample[feature], float(threshold))
        for feature, op, threshold in conditions
    )


@pytest.fixture(params=["fleet_dir", "small_fleet_dir", "odd_dir"])
def samples_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_edge_models_have_consistent_rules_and_accuracy_close_to_baseline(
    spark, samples_dir
):
    result = collect_rows(model_training.train_edge_models(spark, samples_dir))
    for spec in EDGE_MODELS:
        ids, features, labels = load_valid_samples(samples_dir, spec)
        rows_by_id = {row[1]: row[2:] for row in result if row[0] == spec.name}
        assert sorted(row[1] for row in result if row[0] == spec.name) == sorted(ids)

        leaf_class_counts = defaultdict(Counter)
        for target, rule, _, _ in rows_by_id.values():
            leaf_class_counts[rule][target] += 1
        accuracy = np.mean(
            [target == predicted for target, _, predicted, _ in rows_by_id.values()]
        )
        for sample_id, values, label in zip(ids, features, labels):
            target, rule, predicted, reported_accuracy = rows_by_id[sample_id]
            assert [
                leaf_rule
                for leaf_rule in leaf_class_counts
                if matches_rule(leaf_rule, dict(zip(spec.features, values)))
            ] == [rule]
            assert predicted == max(
                sorted(leaf_class_counts[rule]), key=leaf_class_counts[rule].get
            )
            assert (target, reported_accuracy) == (label, pytest.approx(accuracy))

        baseline_accuracy = np.mean(
            predict_with_greedy_tree(features, labels, features, 3) == labels
        )
        assert accuracy >= baseline_accuracy - 0.02


def test_training_is_deterministic_and_saved_models_reproduce_predictions(
    spark, fleet_dir, tmp_path
):
    first_result = collect_rows(
        model_training.train_edge_models(spark, fleet_dir, str(tmp_path))
    )
    assert_rows_equal(
        model_training.train_edge_models(spark, fleet_dir, str(tmp_path)),
        first_result,
        tolerance=0,
    )
    for spec in EDGE_MODELS:
        model = load_model(spark, str(tmp_path / "models"), spec.name)
        samples_df = read_table(spark, fleet_dir, spec.training_set)
        assert model.spec == spec
        assert model.unusable_samples == samples_df.count() - model.sample_count > 0

        model_json = json.loads(
            max((tmp_path / "models" / spec.name).glob("part=*/*.txt")).read_text()
        )
        assert {leaf["rule"] for leaf in model_json["rules"]} == {
            row[3] for row in first_result if row[0] == spec.name
        }
        assert all(
            sum(leaf["class_shares"]) == pytest.approx(1)
            for leaf in model_json["rules"]
        )
        predictions_df = samples_df.filter(spec.is_usable()).select(
            "sample_id", trees.predict(model.tree), F.expr(model_json["sql"])
        )
        assert_rows_equal(
            predictions_df,
            [(row[1], row[4], row[4]) for row in first_result if row[0] == spec.name],
        )


def test_identical_features_produce_single_leaf(spark):
    rows = [
        {"temp_c": 4.0, "humidity": 50.0, "target_spoilage": label}
        for label in (1, 0, 0, 1)
    ]
    model = train(make_input_df(spark, "spoilage_samples", rows), SPOILAGE_MODEL)
    assert (trees.rules(model.tree), model.tree.predicted, model.training_accuracy) == (
        ["TRUE"],
        0,
        0.5,
    )


def test_training_jobs_run_without_samples(spark, empty_dir):
    assert model_training.train_edge_models(spark, empty_dir).count() == 0
    assert model_training.model_holdout_evaluation(spark, empty_dir).count() == 0
    assert model_training.spoilage_model_shadow_scoring(spark, empty_dir).count() == 0
    depths_df = model_training.road_tree_depth_selection(spark, empty_dir)
    assert_rows_equal(
        depths_df, [(depth, 0, None, depth == 1) for depth in range(1, 6)]
    )


def test_holdout_accuracy_is_close_to_baseline(spark, samples_dir, tmp_path):
    result = collect_rows(
        model_training.model_holdout_evaluation(spark, samples_dir, str(tmp_path))
    )
    reported_accuracies = dict(
        read_output_table(spark, tmp_path / "model_accuracy")
        .select("model_name", "held_out_accuracy")
        .collect()
    )
    for spec in EDGE_MODELS:
        ids, features, labels = load_valid_samples(samples_dir, spec)
        is_holdout = ids % 5 == 0
        rows = [row[1:] for row in result if row[0] == spec.name]
        assert sorted(row[:2] for row in rows) == sorted(
            zip(ids[is_holdout], labels[is_holdout])
        )
        accuracy = np.mean([target == predicted for _, target, predicted in rows])
        baseline_accuracy = np.mean(
            predict_with_greedy_tree(
                features[~is_holdout], labels[~is_holdout], features[is_holdout], 3
            )
            == labels[is_holdout]
        )
        assert reported_accuracies[spec.name] == pytest.approx(accuracy)
        assert accuracy >= baseline_accuracy - 0.02 - is_holdout.sum() ** -0.5


def test_holdout_labels_do_not_leak_into_predictions(spark, fleet_dir):
    samples_df = read_table(spark, fleet_dir, "road_samples")
    relabelled_df = samples_df.withColumn(
        "target_road", F.expr("IF(sample_id % 5 = 0, 2 - target_road, target_road)")
    )
    original_predictions_df, relabelled_predictions_df = (
        model_training.evaluate_held_out(df, ROAD_MODEL)[0].drop("target")
        for df in (samples_df, relabelled_df)
    )
    assert_rows_equal(original_predictions_df, collect_rows(relabelled_predictions_df))


def test_depth_is_chosen_by_cross_validation(spark, samples_dir, tmp_path):
    ids, features, labels = load_valid_samples(samples_dir, ROAD_MODEL)
    result = sorted(
        collect_rows(
            model_training.road_tree_depth_selection(spark, samples_dir, str(tmp_path))
        )
    )
    assert [row[:2] for row in result] == [(depth, len(ids)) for depth in range(1, 6)]
    for depth, _, accuracy, _ in result:
        fold_masks = (ids % 5 == fold for fold in range(5))
        correct_count = sum(
            (
                predict_with_greedy_tree(
                    features[~mask], labels[~mask], features[mask], depth
                )
                == labels[mask]
            ).sum()
            for mask in fold_masks
        )
        assert accuracy == pytest.approx(
            correct_count / len(ids), abs=0.02 + len(ids) ** -0.5
        )

    best_accuracy = max(row[2] for row in result)
    chosen_depth = min(
        depth for depth, _, accuracy, _ in result if accuracy >= best_accuracy - 0.01
    )
    assert [depth for depth, _, _, is_chosen in result if is_chosen] == [chosen_depth]
    saved_model = load_model(spark, str(tmp_path / "candidate_models"), ROAD_MODEL.name)
    retrained_model = train(
        read_table(spark, samples_dir, "road_samples"), ROAD_MODEL, chosen_depth
    )
    assert (saved_model.sample_count, saved_model.training_accuracy) == (
        len(ids),
        retrained_model.training_accuracy,
    )


def test_shadow_scoring_reports_extra_alerts_from_stricter_model(
    spark, odd_dir, tmp_path
):
    samples = [
        {
            "sample_id": step,
            "temp_c": step / 10,
            "humidity": 50.0,
            "target_spoilage": int(step > 70),
        }
        for step in range(120)
    ]
    telemetry_rows = read_input_rows(odd_dir, "telemetry")
    data_dir = write_tables(
        tmp_path, spoilage_samples=samples, telemetry=telemetry_rows
    )
    expected = []
    for row in telemetry_rows:
        if np.isfinite(np.array([row["temp_c"], row["humidity"]], dtype=float)).all():
            deployed = not (
                2.0002716779708862 < row["temp_c"] <= 8.00121283531189
                and row["humidity"] <= 75.0494270324707
            )
            candidate = row["temp_c"] > 7.05
            expected.append(
                (
                    row["reading_id"],
                    row["device_id"],
                    deployed,
                    candidate,
                    deployed != candidate,
                    1.0,
                )
            )
    assert_rows_equal(
        model_training.spoilage_model_shadow_scoring(spark, data_dir), expected
    )
