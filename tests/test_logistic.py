"""Compare the logistic regression jobs against a dense reference solver fitted on unaggregated rows."""

import functools
import itertools

import numpy as np
import pandas as pd
import pytest

from crashlens.models.encoding import CATEGORICAL_FEATURES
from crashlens.models.settings import Settings
from crashlens.plans import model_quality, predictions, tuning
from crashlens.plans.register import CollisionViews
from crashlens.rules import SEVERITIES
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import make_edge_case_records, record, write_tables

TOLERANCE = 1e-5


@pytest.fixture(scope="module", autouse=True)
def head_start(start, small_dir, odd_dir):
    start(predictions.logistic_coefficients, small_dir)
    start(predictions.score_later_year, small_dir)
    start(predictions.three_level_severity_model, odd_dir)
    start(model_quality.logistic_threshold_sweep, odd_dir)
    start(model_quality.logistic_calibration, odd_dir)
    start(tuning.logistic_penalty_search, odd_dir)
    start(tuning.polynomial_degree_comparison, odd_dir)


@functools.cache
def exact(data_dir):
    train, test = brute_force.split_train_test(
        brute_force.load_weighted_stage(data_dir)
    )
    return brute_force.ReferenceLogisticRegression(train), test


def expected_scores(model, rows, *columns):
    probabilities = model.probabilities(rows)[:, 1].tolist()
    predicted_labels = [int(probability > 0.48) for probability in probabilities]
    return zip(*(rows[name] for name in columns), probabilities, predicted_labels)


def assert_predictions_are_exact(spark, data_dir):
    expected = expected_scores(*exact(data_dir), "collision_id", "label")
    scored_df = predictions.weighted_logistic_predictions(spark, data_dir)
    assert_same_rows(scored_df, expected, TOLERANCE)


@pytest.mark.parametrize("data_dir", ["small", "odd"], indirect=True)
def test_predictions_match_reference(spark, data_dir):
    assert_predictions_are_exact(spark, data_dir)


def test_settings_apply_to_split_fit_and_threshold(spark, odd_dir):
    rows = brute_force.load_weighted_stage(odd_dir)
    train = rows.query("bucket < 60")
    test = rows.query("bucket >= 60")
    probabilities = (
        brute_force.ReferenceLogisticRegression(train, 2, penalty=0.3)
        .probabilities(test)[:, 1]
        .tolist()
    )
    expected = zip(
        test["collision_id"],
        test["label"],
        probabilities,
        (int(p > 0.6) for p in probabilities),
    )
    settings = Settings(degree=2, penalty=0.3, threshold=0.6, test_percent=40)
    scored_df = predictions.weighted_logistic_predictions(
        spark, odd_dir, settings=settings
    )
    assert_same_rows(scored_df, expected, TOLERANCE)


def test_repeated_feature_rows_with_constant_time_match_reference(spark, tmp_path):
    repeated_records = [record(1000 + i, injured=int(i % 7 == 0)) for i in range(200)]
    collisions = [
        row | {"time_text": "7:07"}
        for row in make_edge_case_records(60, seed=8) + repeated_records
    ]
    assert_predictions_are_exact(spark, write_tables(tmp_path, collisions=collisions))


def test_converges_within_eight_iterations(spark, odd_dir):
    expected = expected_scores(*exact(odd_dir), "collision_id", "label")
    settings = Settings(max_iterations=8)
    scored_df = predictions.weighted_logistic_predictions(
        spark, odd_dir, settings=settings
    )
    assert_same_rows(scored_df, expected, 1e-7)


@pytest.mark.parametrize(
    "times", [("0:00", "0:00", "0:01", "17:45"), ("23:58", "23:59") * 2]
)
def test_handles_all_zero_and_low_variance_terms(spark, tmp_path, times):
    vehicles = ("Bike", "Bike", "Bus", "Sedan")
    collisions = [
        record(
            i,
            time_text=times[i % 4],
            vehicle=vehicles[i % 4],
            injured=int(i % 12 in (0, 4, 7)),
        )
        for i in range(120)
    ]
    assert_predictions_are_exact(spark, write_tables(tmp_path, collisions=collisions))


def test_zero_penalty_predicts_weighted_positive_rate_per_cell(spark, tmp_path):
    combinations = list(itertools.product(["Bike", "Bus"], ["3:10", "18:40"]))
    collisions = [
        record(i, vehicle=vehicle, time_text=time, injured=int(i % 7 <= i % 4))
        for i, (vehicle, time) in enumerate(combinations * 50)
    ]
    data_dir = write_tables(tmp_path, collisions=collisions)
    train, test = brute_force.split_train_test(
        brute_force.load_weighted_stage(data_dir)
    )
    cells = train.groupby(train["collision_id"] % 4)
    positive_rates = {
        cell: float(np.average(rows["label"], weights=rows["weight"]))
        for cell, rows in cells
    }
    settings = Settings(penalty=0.0)
    scored_df = predictions.weighted_logistic_predictions(
        spark, data_dir, settings=settings
    )
    expected = [
        (collision_id, positive_rates[collision_id % 4])
        for collision_id in test["collision_id"]
    ]
    assert_same_rows(
        scored_df.select("collision_id", "probability"), expected, TOLERANCE
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_is_predicted_with_certainty(spark, tmp_path, label):
    data_dir = write_tables(
        tmp_path, collisions=[record(i, injured=label) for i in range(30)]
    )
    scored_df = predictions.weighted_logistic_predictions(spark, data_dir)
    assert set(collect_rows(scored_df.drop("collision_id"))) == {
        (label, float(label), label)
    }
    explanations_df = predictions.explain_injury_scores(spark, data_dir)
    assert set(collect_rows(explanations_df.drop("collision_id"))) == {
        (label, float(label), *[None] * 6)
    }


def test_coefficients_match_reference(start, small_dir):
    model, _ = exact(small_dir)
    actual = (
        start(predictions.logistic_coefficients, small_dir)
        .result()
        .sort("slot")
        .toPandas()
    )
    assert list(actual["term"]) == ["intercept", *model.names]
    intercept, terms = actual.iloc[0], actual.iloc[1:]
    assert intercept["coefficient"] == pytest.approx(model.intercepts[1], abs=1e-4)
    assert terms["sd"].to_numpy() == pytest.approx(model.sd)
    assert (
        np.abs((terms["coefficient"] - model.slopes[:, 1]) * model.sd).max() < TOLERANCE
    )
    assert (terms["coefficient"][model.sd == 0] == 0).all()


def test_feature_effects_match_shapley_values(spark, odd_dir):
    model, test = exact(odd_dir)
    feature_groups = [
        "borough",
        "fractional_hour hour",
        "month",
        "factor_group",
        "vehicle_class",
    ]
    actual = (
        predictions.explain_injury_scores(spark, odd_dir)
        .toPandas()
        .set_index("collision_id")
    )
    assert len(actual) == len(test)
    log_odds = actual.iloc[:, 2:].sum(axis=1).to_numpy()
    assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(
        actual["probability"].to_numpy(), abs=1e-9
    )

    @functools.cache
    def evaluate_coalition(row_index, coalition):
        overrides = {
            column: test.at[row_index, column] for column in " ".join(coalition).split()
        }
        negative_probs, positive_probs = model.probabilities(
            model.train.assign(**overrides)
        ).T
        return np.log(positive_probs / negative_probs).mean()

    for row_index in test.drop_duplicates("borough").index:
        shapley_values = dict.fromkeys(feature_groups, 0.0)
        for order in itertools.permutations(feature_groups):
            coalition_values = [
                evaluate_coalition(row_index, frozenset(order[:size]))
                for size in range(6)
            ]
            for name, contribution in zip(order, np.diff(coalition_values)):
                shapley_values[name] += contribution / 120
        expected = pytest.approx(
            [evaluate_coalition(row_index, frozenset()), *shapley_values.values()],
            abs=1e-4,
        )
        assert list(actual.loc[test.at[row_index, "collision_id"]])[2:] == expected


def test_multiclass_severity_model_matches_reference(start, odd_dir):
    rows = brute_force.load_weighted_stage(odd_dir)
    levels = list(SEVERITIES.values())
    rows = brute_force.add_class_weights(
        rows.assign(label=rows["severity"].map(levels.index))
    )
    train, test = brute_force.split_train_test(rows)
    probabilities = brute_force.ReferenceLogisticRegression(train).probabilities(test)
    predicted_severities = [levels[i] for i in probabilities.argmax(axis=1)]
    expected = zip(
        test["collision_id"],
        test["severity"],
        *probabilities.T.tolist(),
        predicted_severities
    )
    actual_df = start(predictions.three_level_severity_model, odd_dir).result()
    assert_same_rows(actual_df, expected, TOLERANCE)


def test_missing_severity_class_has_zero_probability(spark, tmp_path):
    records = enumerate(make_edge_case_records(99, seed=9))
    collisions = [row | {"injured": 0, "killed": int(i % 3 == 2)} for i, row in records]
    data_dir = write_tables(tmp_path, collisions=collisions)
    train, test = brute_force.split_train_test(
        brute_force.load_weighted_stage(data_dir)
    )
    # A two-class multinomial fit splits each binary coefficient across both classes, halving the penalty.
    no_injury_probs, serious_probs = (
        brute_force.ReferenceLogisticRegression(train, penalty=0.5)
        .probabilities(test)
        .T.tolist()
    )
    actual_df = predictions.three_level_severity_model(spark, data_dir)
    expected = zip(
        test["collision_id"], no_injury_probs, [0.0] * len(test), serious_probs
    )
    assert_same_rows(
        actual_df.drop("severity", "predicted_severity"), expected, TOLERANCE
    )


def test_reloaded_model_scores_next_year(start, small_dir):
    model, _ = exact(small_dir)
    next_year_rows = brute_force.load_weighted_stage(
        small_dir, "complete WHERE year = 2023"
    )
    train_levels = {name: list(model.train[name]) for name in CATEGORICAL_FEATURES}
    next_year_rows["unseen"] = (
        ~next_year_rows[list(train_levels)].isin(train_levels).all(axis=1)
    )
    assert next_year_rows["unseen"].any()
    expected = expected_scores(model, next_year_rows, "collision_id", "label", "unseen")
    assert_same_rows(
        start(predictions.score_later_year, small_dir).result(), expected, TOLERANCE
    )


def test_threshold_sweep_and_calibration(start, odd_dir):
    model, test = exact(odd_dir)
    scored = test.assign(probability=model.probabilities(test)[:, 1].round(12))
    expected = [
        (
            percent,
            *brute_force.metrics(test["label"], scored["probability"] > percent / 100),
        )
        for percent in range(101)
    ]
    assert_same_rows(
        start(model_quality.logistic_threshold_sweep, odd_dir).result(), expected
    )
    deciles_df = start(model_quality.logistic_calibration, odd_dir).result()
    assert_same_rows(deciles_df, brute_force.calibration(scored), TOLERANCE)


def test_penalty_search(start, odd_dir):
    train, trials = exact(odd_dir)[0].train, []
    for penalty in (0.1, 1.0, 10.0):
        for fold in range(3):
            validation_mask = train["bucket"] % 3 == fold
            model = brute_force.ReferenceLogisticRegression(
                train[~validation_mask], penalty=penalty
            )
            trials.append(
                (
                    penalty,
                    fold,
                    int(validation_mask.sum()),
                    model.log_loss(train[validation_mask]),
                )
            )
    best_penalty = pd.DataFrame(trials).groupby(0)[3].mean().idxmin()
    expected = [(*trial, bool(trial[0] == best_penalty)) for trial in trials]
    assert_same_rows(
        start(tuning.logistic_penalty_search, odd_dir).result(), expected, TOLERANCE
    )


def test_degree_comparison(start, odd_dir):
    train, test = brute_force.split_train_test(brute_force.load_weighted_stage(odd_dir))
    expected = []
    for degree in (1, 2, 3):
        model = brute_force.ReferenceLogisticRegression(train, degree)
        probabilities = model.probabilities(test)[:, 1].round(12)
        auc, _ = brute_force.ranking_metrics(test["label"], probabilities)
        expected.append(
            (degree, len(model.names), model.objective, model.log_loss(test), auc)
        )
    actual_df = start(tuning.polynomial_degree_comparison, odd_dir).result()
    assert_same_rows(actual_df, expected, TOLERANCE)
