"""Jobs that evaluate the injury models on the held-out test set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.models.baseline import RATE_KEYS, fit_rates
from crashlens.models.experiment import Experiment
from crashlens.models.settings import DEFAULTS, Settings
from crashlens.operators import evaluation
from crashlens.operators.counting import sum_by_level, fill_missing_keys
from crashlens.operators.sampling import TEST, TRAIN
from crashlens.plans.register import CollisionViews
from crashlens.rules import DIMENSIONS, STUDY_YEAR
from crashlens.runtime import materialize


def model_report(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each model's confusion matrix, accuracy, precision, recall and F1 on one split."""
    experiment = CollisionViews(spark, data_dir, clean_folder).experiment(
        year, settings
    )
    report_df = evaluation.compare_models(experiment.scored_test_cells())
    train_count = sum(experiment.class_counts.values()) - F.col("test_rows")
    return report_df.select(
        "model", train_count.alias("train_rows"), *report_df.columns[1:]
    )


def model_disagreement(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the test rows that only one model predicts correctly and run McNemar's test."""
    experiment = CollisionViews(spark, data_dir, clean_folder).experiment(
        year, settings
    )
    scored_df = experiment.test
    for name, model in zip(("tree", "regression"), experiment.both_models().values()):
        scored_df = model.score(scored_df).withColumnRenamed("prediction", name)
    return evaluation.mcnemar_test(scored_df, "tree", "regression")


def baseline_metrics(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute metrics for the always-negative, always-positive and historical-rate baselines."""
    split_df = CollisionViews(spark, data_dir, clean_folder).split(year, settings)
    counts_df = materialize(split_df.groupBy(*RATE_KEYS, "label", "split").count())
    train_df, test_df = (
        counts_df.filter(F.col("split") == split) for split in (TRAIN, TEST)
    )
    predictions = {
        "never": test_df.withColumn("prediction", F.lit(0)),
        "always": test_df.withColumn("prediction", F.lit(1)),
        "cell_rate": fit_rates(train_df).score(test_df),
    }
    return evaluation.compare_models(predictions).drop("positives")


def logistic_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sweep the regression's decision threshold in 1% steps to validate the chosen value."""
    experiment = CollisionViews(spark, data_dir, clean_folder).experiment(
        year, settings
    )
    return evaluation.threshold_sweep(experiment.regression().score(experiment.test))


def model_ranking_quality(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the baseline, tree and regression by ROC AUC and average precision."""
    experiment = CollisionViews(spark, data_dir, clean_folder).experiment(
        year, settings
    )
    predictions = {
        "cell_rate": fit_rates(experiment.train).score(experiment.test),
        **experiment.scored_test_cells(),
    }
    scores = {
        name: df.select("probability", "label", "count")
        for name, df in predictions.items()
    }
    metrics_df = evaluation.compute_ranking_metrics(
        evaluation.union_model_results(scores), ["model"]
    )
    return fill_missing_keys(
        metrics_df, zip(predictions), "model string", {"test_rows": 0, "positives": 0}
    )


def logistic_calibration(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare predicted and observed injury rates by risk decile.

    Shows the regression's lift, and how far the class weights inflate its probabilities.
    """
    experiment = CollisionViews(spark, data_dir, clean_folder).experiment(
        year, settings
    )
    model = experiment.regression()
    return evaluation.calibration_deciles(
        model.score(experiment.test), model.score(experiment.test_rows), "collision_id"
    )


def model_errors_by_segment(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Break down each model's confusion matrix and metrics by dimension and level."""
    split_df = CollisionViews(spark, data_dir, clean_folder).split(year, settings)
    experiment = Experiment(split_df, settings, keep=["day_part"])
    confusion_matrices = {
        name: evaluation.compute_confusion_matrix(scored_df, DIMENSIONS)
        for name, scored_df in experiment.scored_test_cells().items()
    }
    segments_df = sum_by_level(
        evaluation.union_model_results(confusion_matrices),
        DIMENSIONS,
        evaluation.CONFUSION_COLUMNS,
        by=["model"],
    )
    return evaluation.with_metrics(segments_df)
