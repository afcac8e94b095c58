"""Hyperparameter tuning: regularization, tree depth, class weights and polynomial degree."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.statistics import sum_if
from crashlens.models import polynomial
from crashlens.models.encoding import FeatureEncoding
from crashlens.models.experiment import Experiment
from crashlens.models.logistic import LogisticModel, fit_logistic, fit_logistic_path
from crashlens.models.settings import DEFAULTS, Settings
from crashlens.models.tree import fit_tree
from crashlens.operators import evaluation
from crashlens.plans.register import CollisionViews
from crashlens.rules import STUDY_YEAR
from crashlens.runtime import create_literal_df, run_concurrently

PENALTIES = (0.1, 1.0, 10.0)
FOLDS = 3
DEPTHS = (3, 5, 7)
DEGREES = (1, 2, 3)

# Fraction of the training buckets used to fit the trees; the rest are used for validation.
FITTING_SHARE = 0.75


def logistic_penalty_search(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cross-validate the logistic regression's regularization penalty on the training set.

    ``chosen`` marks the penalty with the lowest mean log loss; ties go to the larger penalty.
    """
    split_df = CollisionViews(spark, data_dir, clean_folder).split(year, settings)
    split_df = split_df.withColumn("fold", F.col("bucket") % FOLDS)
    train_df = Experiment(split_df, settings, keep=["fold"]).train

    def evaluate_fold(fold: int) -> list[tuple]:
        fit_df = train_df.filter(F.col("fold") != fold)
        val_df = train_df.filter(F.col("fold") == fold)
        models = fit_logistic_path(
            fit_df, FeatureEncoding.fit(fit_df), settings, PENALTIES
        )
        agg_exprs = sum_if(F.col("count")), evaluation.weighted_log_loss()
        return [
            (penalty, fold, *model.score(val_df).agg(*agg_exprs).first())
            for penalty, model in zip(PENALTIES, models)
        ]

    trials_by_fold = run_concurrently(
        spark, (partial(evaluate_fold, fold) for fold in range(FOLDS))
    )
    trials = sorted(trial for fold_trials in trials_by_fold for trial in fold_trials)

    def compute_mean_loss(penalty: float) -> float:
        losses = [
            loss
            for trial_penalty, _, num_rows, loss in trials
            if trial_penalty == penalty and num_rows
        ]
        return fmean(losses or [0.0])

    best_penalty = min(
        PENALTIES, key=lambda penalty: (compute_mean_loss(penalty), -penalty)
    )
    schema = "penalty double, fold int, validation_rows bigint, log_loss double"
    return create_literal_df(spark, trials, schema).withColumn(
        "chosen", F.col("penalty") == best_penalty
    )


def tree_settings_search(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a grid search over tree depth and class weighting, without using the test set.

    Only the deepest trees are fitted; shallower ones are derived by truncation. ``chosen`` marks
    the highest balanced accuracy, with ties going to the simpler tree. If the validation set is
    missing a class, the metric is undefined and no tree is chosen.
    """
    is_validation = F.col("bucket") >= (100 - settings.test_percent) * FITTING_SHARE
    split_df = CollisionViews(spark, data_dir, clean_folder).split(year, settings)
    train_df = Experiment(
        split_df.withColumn("validates", is_validation), settings, keep=["validates"]
    ).train
    fit_df = train_df.filter(~F.col("validates"))
    val_df = train_df.filter("validates")
    max_depth_settings = replace(settings, max_depth=max(DEPTHS))
    fit = partial(fit_tree, fit_df, FeatureEncoding.fit(fit_df), max_depth_settings)
    deepest_trees = run_concurrently(
        spark, (partial(fit, weighted=weighted) for weighted in (False, True))
    )

    def evaluate_tree(depth: int, weighted: bool) -> DataFrame:
        tree = deepest_trees[weighted].truncated(depth)
        return evaluation.compute_confusion_matrix(tree.score(val_df)).select(
            F.lit(depth).alias("max_depth"),
            F.lit(weighted).alias("weighted"),
            F.col("test_rows").alias("validation_rows"),
            "positives",
            F.lit(len(tree.splits) + 1).alias("leaves"),
            *("tp", "fp", "fn", "tn"),
        )

    trial_dfs = (
        evaluate_tree(depth, weighted) for depth in DEPTHS for weighted in (False, True)
    )
    rank_window = Window.orderBy(F.desc("balanced_accuracy"), "max_depth", "weighted")
    is_best = F.isnotnull("balanced_accuracy") & (F.row_number().over(rank_window) == 1)
    return (
        reduce(DataFrame.union, trial_dfs)
        .withColumn("balanced_accuracy", evaluation.balanced_accuracy())
        .withColumn("chosen", is_best)
    )


def polynomial_degree_comparison(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the regression at degrees 1, 2 and 3 to check whether the cubic expansion improves it."""
    experiment = CollisionViews(spark, data_dir, clean_folder).experiment(
        year, settings
    )
    train_df = experiment.train
    encoding = experiment.encoding

    def evaluate_degree(degree: int) -> tuple[tuple, DataFrame]:
        model = fit_logistic(train_df, encoding, replace(settings, degree=degree))
        scored_df = model.score(experiment.test).withColumn("degree", F.lit(degree))
        test_loss = scored_df.agg(evaluation.weighted_log_loss()).first()[0]
        num_terms = polynomial.term_count(encoding, degree)
        return (
            degree,
            num_terms,
            _compute_training_loss(model, train_df),
            test_loss,
        ), scored_df

    loss_rows, scored_dfs = zip(
        *run_concurrently(
            spark, (partial(evaluate_degree, degree) for degree in DEGREES)
        )
    )
    metrics_df = evaluation.compute_ranking_metrics(
        reduce(DataFrame.union, scored_dfs), ["degree"]
    )
    schema = "degree int, term_count int, objective double, test_log_loss double"
    return create_literal_df(spark, loss_rows, schema).join(
        metrics_df.select("degree", F.col("roc_auc").alias("test_auc")),
        "degree",
        "left",
    )


def _compute_training_loss(model: LogisticModel, train_df: DataFrame) -> float | None:
    """Compute the training objective: weighted log loss plus the L2 penalty."""
    loss = model.score(train_df).agg(evaluation.weighted_log_loss()).first()[0]
    if not model.coefficients:
        return loss
    squared_norm = F.sum(F.pow(F.col("sd") * F.col("coefficient"), 2))
    return (
        loss
        + model.settings.penalty
        / 2
        * model.describe_terms(train_df).agg(squared_norm).first()[0]
    )
