"""Test evaluation metrics on known scores and model quality on held-out collisions."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crashlens.operators import evaluation
from crashlens.plans import model_quality, predictions, tuning
from crashlens.rules import DIMENSIONS
from crashlens.runtime import create_literal_df
from tests import brute_force
from tests.comparing import assert_same_rows

EMPTY_INPUT_ROW_COUNTS = {
    predictions.decision_tree_rules: 0,
    predictions.tree_feature_importance: 6,
    predictions.logistic_coefficients: 10,
    predictions.three_level_severity_model: 0,
    model_quality.model_report: 2,
    model_quality.model_disagreement: 1,
    model_quality.model_ranking_quality: 3,
    model_quality.logistic_threshold_sweep: 101,
    model_quality.logistic_calibration: 0,
    tuning.logistic_penalty_search: 9,
    tuning.tree_settings_search: 6,
    tuning.polynomial_degree_comparison: 3,
}


@pytest.fixture(scope="module", autouse=True)
def head_start(start, medium_dir, empty_dir):
    start(predictions.decision_tree_predictions, medium_dir)
    start(predictions.weighted_logistic_predictions, medium_dir)
    start(model_quality.model_report, medium_dir)
    start(model_quality.model_disagreement, medium_dir)
    start(model_quality.model_ranking_quality, medium_dir)
    start(model_quality.model_errors_by_segment, medium_dir)
    for job in EMPTY_INPUT_ROW_COUNTS:
        start(job, empty_dir)


@pytest.mark.parametrize(
    ("matrix", "metrics"),
    [
        ((3, 1, 2, 4), (0.7, 0.75, 0.6, 2 / 3)),
        ((0, 0, 2, 8), (0.8, None, 0.0, None)),
        ((0, 1, 1, 0), (0.0, 0.0, 0.0, None)),
        ((0, 0, 0, 0), (None, None, None, None)),
    ],
)
def test_confusion_matrix_metrics(spark, matrix, metrics):
    cells = zip((1, 0, 1, 0), (1, 1, 0, 0), matrix)
    scored_df = create_literal_df(spark, cells, "label int, prediction int, count int")
    expected = ("m", sum(matrix), matrix[0] + matrix[2], *matrix, *metrics)
    assert_same_rows(evaluation.compare_models({"m": scored_df}), [expected])


def test_log_loss_is_finite_for_confident_misclassifications(spark):
    rows = [(0, 800.0, 1, 1.0), (1, -40.0, 1, 2.0), (1, float("inf"), 5, 1.0)]
    scored_df = create_literal_df(
        spark, rows, "label int, log_odds double, count int, weight double"
    )
    assert scored_df.agg(evaluation.weighted_log_loss()).first()[0] == 110


@pytest.mark.parametrize("size", [7, 500])
def test_metrics_handle_tied_scores_and_threshold_boundaries(spark, size):
    rng = random.Random(size)
    rows = [
        (i, i % 2, rng.choice([0.48, rng.randrange(101) / 100])) for i in range(size)
    ]
    scored_pdf = pd.DataFrame(rows, columns=["collision_id", "label", "probability"])
    scored_df = create_literal_df(
        spark, rows, "collision_id bigint, label int, probability double"
    )
    counts_df = scored_df.groupBy("label", "probability").count()

    expected_sweep = [
        (
            percent,
            *brute_force.metrics(
                scored_pdf["label"], scored_pdf["probability"] > percent / 100
            ),
        )
        for percent in range(101)
    ]
    assert_same_rows(evaluation.threshold_sweep(counts_df), expected_sweep)
    ranking_df = evaluation.compute_ranking_metrics(
        counts_df.withColumn("model", F.lit("m")), ["model"]
    )
    expected_aucs = brute_force.ranking_metrics(
        scored_pdf["label"], scored_pdf["probability"]
    )
    assert_same_rows(ranking_df, [("m", size, size // 2, *expected_aucs)])
    deciles_df = evaluation.calibration_deciles(counts_df, scored_df, "collision_id")
    assert_same_rows(deciles_df, brute_force.calibration(scored_pdf))


@pytest.fixture(scope="module")
def held_out(start, medium_dir):
    """Return the test set joined with each model's predictions, keyed by model name."""
    _, test_pdf = brute_force.split_train_test(
        brute_force.load_weighted_stage(medium_dir)
    )
    jobs = {
        "decision_tree": predictions.decision_tree_predictions,
        "logistic_regression": predictions.weighted_logistic_predictions,
    }
    return {
        name: test_pdf.merge(start(job, medium_dir).result().toPandas())
        for name, job in jobs.items()
    }


def test_model_report(start, medium_dir, held_out):
    train_pdf, _ = brute_force.split_train_test(
        brute_force.load_weighted_stage(medium_dir)
    )
    report_df = start(model_quality.model_report, medium_dir).result()
    expected = [
        (name, len(train_pdf), *brute_force.metrics(pdf["label"], pdf["prediction"]))
        for name, pdf in held_out.items()
    ]
    assert_same_rows(report_df, expected)
    assert report_df.select(F.min(evaluation.balanced_accuracy())).first()[0] > 0.56


def test_model_disagreement(start, medium_dir, held_out):
    tree_correct, regression_correct = (
        pdf["label"] == pdf["prediction"] for pdf in held_out.values()
    )
    _, _, both, only_regression, only_tree, neither, *_ = brute_force.metrics(
        tree_correct, regression_correct
    )
    mcnemar_stat = (only_tree - only_regression) ** 2 / (only_tree + only_regression)
    p_value = round(brute_force.chi_square_tail(mcnemar_stat, 1), 6)
    result_df = start(model_quality.model_disagreement, medium_dir).result()
    assert_same_rows(
        result_df, [(both, only_tree, only_regression, neither, mcnemar_stat, p_value)]
    )


def test_model_ranking_quality(start, medium_dir, held_out):
    baseline_pdf = (
        start(predictions.baseline_risk_scores, medium_dir).result().toPandas()
    )
    expected = [
        (
            name,
            len(pdf),
            sum(pdf.label),
            *brute_force.ranking_metrics(pdf.label, pdf.probability),
        )
        for name, pdf in (held_out | {"cell_rate": baseline_pdf}).items()
    ]
    result_df = start(model_quality.model_ranking_quality, medium_dir).result()
    assert_same_rows(result_df, expected, 1e-6)
    assert min(auc for *_, auc, _ in expected) > 0.58


def test_model_errors_by_segment(start, medium_dir, held_out):
    expected = [
        (
            name,
            column,
            str(level),
            *brute_force.metrics(segment["label"], segment["prediction"]),
        )
        for name, pdf in held_out.items()
        for column in DIMENSIONS
        for level, segment in pdf.groupby(column)
    ]
    assert_same_rows(
        start(model_quality.model_errors_by_segment, medium_dir).result(), expected
    )


@pytest.mark.parametrize(("job", "rows"), EMPTY_INPUT_ROW_COUNTS.items())
def test_jobs_handle_empty_input(start, empty_dir, job, rows):
    assert len(start(job, empty_dir).result().collect()) == rows
