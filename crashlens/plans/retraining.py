"""Retrain the injury models on amended records and promote the best version for serving."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.statistics import sum_if
from crashlens.models.experiment import Experiment
from crashlens.models.logistic import LogisticModel
from crashlens.models.settings import DEFAULTS, Settings
from crashlens.models.tree import Tree
from crashlens.operators import cleaning, evaluation
from crashlens.operators.sampling import add_holdout_split
from crashlens.plans.register import CollisionViews
from crashlens.plans.updates import merge_amendments
from crashlens.rules import STUDY_YEAR
from crashlens.runtime import create_literal_df, run_concurrently, get_scratch_folder
from crashlens.sources.stored import overwrite_table

MODELS = {"decision_tree": Tree, "logistic_regression": LogisticModel}
VERSIONS = CURRENT, REFITTED = "current", "refitted"


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain both models on amended collisions and promote those that beat the current version.

    Current versions train on the original records for ``year``; refitted versions train on all
    years after the feed is merged. Each is saved to ``<model>/<version>`` in ``folder``, reloaded
    and evaluated on the amended holdout set. Both splits hash the collision id, so no test rows
    leak into training. A refitted model is promoted only if its balanced accuracy is strictly
    higher. The best version is saved to ``<model>/in_service``, and the results to ``versions``.
    """
    folder = folder or get_scratch_folder(spark, "retraining")
    views = CollisionViews(spark, data_dir)

    def build_amended_experiment() -> Experiment:
        merged_df = merge_amendments(spark, data_dir, f"{folder}/register")
        clean_df = cleaning.clean(merged_df, views.factor_groups, year=None)
        clean_df = cleaning.classify_vehicles(clean_df, views.vehicle_rules)
        split_df = add_holdout_split(
            clean_df, "collision_id", settings.test_percent, settings.seed
        )
        return Experiment(split_df, settings)

    def fit_and_save(version: str) -> Experiment:
        experiment = (
            build_amended_experiment()
            if version == REFITTED
            else views.experiment(year, settings)
        )
        for name, model in experiment.both_models().items():
            model.save(spark, f"{folder}/{name}/{version}")
        return experiment

    experiments = dict(
        zip(
            VERSIONS,
            run_concurrently(spark, (partial(fit_and_save, v) for v in VERSIONS)),
        )
    )

    def evaluate_model(name: str, version: str) -> tuple:
        model = MODELS[name].load(spark, f"{folder}/{name}/{version}")
        (train_rows,) = experiments[version].train.agg(sum_if(F.col("count"))).first()
        matrix = evaluation.compute_confusion_matrix(
            model.score(experiments[REFITTED].test)
        ).first()
        return name, version, train_rows, *matrix

    eval_jobs = (
        partial(evaluate_model, name, version)
        for name in MODELS
        for version in VERSIONS
    )
    count_fields = (
        f"{name} bigint" for name in ("train_rows", *evaluation.CONFUSION_COLUMNS)
    )
    schema = ", ".join(["model string", "version string", *count_fields])
    rank_window = Window.partitionBy("model").orderBy(
        F.desc("balanced_accuracy"), F.col("version") == REFITTED
    )
    results_df = (
        create_literal_df(spark, run_concurrently(spark, eval_jobs), schema)
        .withColumn("balanced_accuracy", evaluation.balanced_accuracy())
        .withColumn("in_service", F.row_number().over(rank_window) == 1)
    )
    for name, version in (
        results_df.filter("in_service").select("model", "version").collect()
    ):
        best_model = MODELS[name].load(spark, f"{folder}/{name}/{version}")
        best_model.save(spark, f"{folder}/{name}/in_service")
    return overwrite_table(results_df, f"{folder}/versions")


def load_promoted_model(
    spark: SparkSession, folder: str, name: str
) -> Tree | LogisticModel:
    """Load the model last promoted by ``retrain_and_promote``, never an unevaluated candidate."""
    return MODELS[name].load(spark, f"{folder}/{name}/in_service")
