"""Tests for the decision tree, verifying its exported rules against unaggregated rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.models.encoding import FEATURES, FeatureEncoding
from crashlens.models.experiment import Experiment
from crashlens.models.polynomial import term_name
from crashlens.models.settings import Settings
from crashlens.models.tree import fit_tree
from crashlens.plans import predictions, tuning
from crashlens.plans.register import CollisionViews
from crashlens.runtime import create_literal_df
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import record, write_tables


@pytest.fixture(scope="module", autouse=True)
def head_start(start, small_dir, odd_dir, medium_dir):
    for data_dir in (small_dir, odd_dir):
        start(predictions.decision_tree_rules, data_dir)
        start(predictions.decision_tree_predictions, data_dir)
        start(predictions.tree_feature_importance, data_dir)
    start(tuning.tree_settings_search, medium_dir)


def impurity_mass(row_count, positives):
    return 2 * positives * (row_count - positives) / np.maximum(row_count, 1)


@pytest.mark.parametrize("data_dir", ["small", "odd"], indirect=True)
def test_rules_predictions_and_importance_match_same_greedy_tree(start, data_dir):
    rows = brute_force.load_weighted_stage(data_dir)
    train_mask = (rows["split"] == "train").to_numpy()
    labels = rows["label"].to_numpy()
    terms = brute_force.expand(brute_force.encode(rows[train_mask], rows))
    indicators = terms.loc[:, ~terms.columns.str.contains("hour")].to_numpy()
    rules = sorted(
        collect_rows(start(predictions.decision_tree_rules, data_dir).result())
    )
    assert 15 < rules[-1][0] <= 63

    node_masks = {1: np.ones(len(rows), bool)}
    expected_scores = []
    feature_gains = {name: [] for name in FEATURES}
    for node, term, threshold, row_count, positives, prediction in rules:
        node_train_mask = node_masks[node] & train_mask
        assert (row_count, positives, prediction) == (
            node_train_mask.sum(),
            labels[node_train_mask].sum(),
            2 * positives > row_count,
        )
        if term is None:
            leaf_rows = rows.loc[node_masks[node], ["collision_id", "split", "label"]]
            expected_scores += [
                (*row, node, positives / row_count, prediction)
                for row in leaf_rows.values.tolist()
            ]
            continue
        right_mask = terms[term].to_numpy() > threshold
        node_masks[2 * node], node_masks[2 * node + 1] = (
            node_masks[node] & ~right_mask,
            node_masks[node] & right_mask,
        )

        candidate_splits = np.column_stack([right_mask, indicators])[node_train_mask]
        right_counts = candidate_splits.sum(axis=0)
        right_positives = labels[node_train_mask] @ candidate_splits
        gains = (
            impurity_mass(row_count, positives)
            - impurity_mass(right_counts, right_positives)
            - impurity_mass(row_count - right_counts, positives - right_positives)
        )
        assert gains[0] > 0 and gains[0] >= gains.max() - 1e-9
        split_features = {
            factor.partition("=")[0] for factor in term.split(" * ")
        } & set(FEATURES)
        for name in split_features:
            feature_gains[name].append(gains[0] / len(split_features))

    assert_same_rows(
        start(predictions.decision_tree_predictions, data_dir).result(), expected_scores
    )
    total_gain = sum(map(sum, feature_gains.values()))
    importance = [
        (name, len(split_gains), sum(split_gains) / total_gain)
        for name, split_gains in feature_gains.items()
    ]
    assert_same_rows(
        start(predictions.tree_feature_importance, data_dir).result(), importance
    )


def test_tree_is_independent_of_test_labels_and_partitioning(spark, odd_dir):
    df = CollisionViews(spark, odd_dir).split()
    flipped_label = F.when(F.col("split") == "test", 1 - F.col("label")).otherwise(
        F.col("label")
    )
    modified_df = df.withColumn("label", flipped_label).repartition(5)
    assert Experiment(modified_df).tree() == Experiment(df).tree()


def test_truncated_deep_tree_equals_shallow_tree(spark, odd_dir):
    experiment = Experiment(CollisionViews(spark, odd_dir).split())
    settings = (Settings(max_depth=depth) for depth in (7, 3))
    deep_tree, shallow_tree = (
        fit_tree(experiment.train, experiment.encoding, s) for s in settings
    )
    assert deep_tree != shallow_tree and deep_tree.truncated(3) == shallow_tree


def test_splits_on_rare_level_among_many_cells(spark):
    cells_df = spark.range(40_001).selectExpr(
        "int(id % 30) AS a",
        "int(id div 30 % 40) AS b",
        "if(id < 40000, string(id div 1200), 'rare') AS c",
        "int(id = 40000) AS label",
        "1 AS count",
    )
    levels = {name: list(map(str, range(40))) for name in "abc"}
    encoding = FeatureEncoding(list(levels), levels | {"c": ["rare", *levels["c"]]})
    tree = fit_tree(cells_df, encoding, Settings(degree=1))
    assert [term_name(split.term) for split in tree.splits.values()] == ["c=rare"]


def test_class_weights_affect_splits_and_leaf_probabilities(spark):
    cells = [(3, 0, 90, 1.0), (3, 1, 1, 9.0), (20, 0, 10, 1.0), (20, 1, 5, 9.0)]
    cells = create_literal_df(
        spark, cells, "hour int, label int, count int, weight double"
    )
    encoding = FeatureEncoding(["hour"], {})
    assert fit_tree(cells, encoding).splits == {}
    tree = fit_tree(cells, encoding, weighted=True)
    assert tree.splits[1].threshold == 11.5
    assert [tree.nodes[leaf].probability for leaf in tree.leaves] == [9 / 99, 45 / 55]


def test_hyperparameter_search(start, medium_dir):
    trials = sorted(start(tuning.tree_settings_search, medium_dir).result().collect())
    validation = brute_force.load_weighted_stage(medium_dir).query("60 <= bucket < 80")
    assert [t[:2] for t in trials] == [
        (depth, weighted) for depth in (3, 5, 7) for weighted in (False, True)
    ]
    for t in trials:
        assert t.tp + t.fp + t.fn + t.tn == t.validation_rows == len(validation)
        assert t.tp + t.fn == t.positives == validation["label"].sum()
        assert 1 < t.leaves <= 2**t.max_depth
        assert t.balanced_accuracy == pytest.approx(
            (t.tp / t.positives + t.tn / (t.tn + t.fp)) / 2
        )
    best_trial = max(trials, key=lambda t: t.balanced_accuracy)
    assert [t for t in trials if t.chosen] == [
        best_trial
    ] and best_trial.balanced_accuracy > 0.58


def test_no_tree_is_selected_when_validation_set_lacks_a_class(spark, tmp_path):
    data_dir = write_tables(tmp_path, collisions=[record(i) for i in range(40)])
    trials = tuning.tree_settings_search(spark, data_dir).collect()
    assert [(t.balanced_accuracy, t.chosen) for t in trials] == [(None, False)] * 6
