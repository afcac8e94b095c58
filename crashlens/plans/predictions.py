"""Jobs that train the injury models, score collisions and explain the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.categories import first_match
from crashlens.models import polynomial
from crashlens.models.baseline import RATE_KEYS, fit_rates
from crashlens.models.encoding import FEATURES
from crashlens.models.experiment import Experiment
from crashlens.models.explanation import add_shapley_values
from crashlens.models.logistic import LogisticModel
from crashlens.models.settings import DEFAULTS, Settings
from crashlens.operators.sampling import TEST, TRAIN
from crashlens.plans.register import CollisionViews
from crashlens.rules import SEVERITIES, STUDY_YEAR
from crashlens.runtime import create_literal_df, materialize, get_scratch_folder

_SCORE = ("probability", "prediction")

# Maps each feature to the output column that holds its feature group's Shapley value.
_EFFECTS = {
    "borough": "borough_effect",
    "fractional_hour": "time_effect",
    "hour": "time_effect",
    "month": "month_effect",
    "factor_group": "factor_effect",
    "vehicle_class": "vehicle_effect",
}


def decision_tree_predictions(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the decision tree on the training set and predict injury for every collision."""
    split_df = CollisionViews(spark, data_dir, clean_folder).split(year, settings)
    scored_df = Experiment(split_df, settings).tree().score(split_df)
    return scored_df.select("collision_id", "split", "label", "leaf", *_SCORE)


def decision_tree_rules(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the fitted tree as readable rules, with the training row counts for each node.

    At node k, rows whose term is at most the threshold go to node 2k and the rest go to 2k + 1.
    """
    tree = (
        CollisionViews(spark, data_dir, clean_folder).experiment(year, settings).tree()
    )
    rules = []
    for node_id, node in tree.nodes.items():
        split = tree.splits.get(node_id)
        condition = (
            (polynomial.term_name(split.term), split.threshold)
            if split
            else (None, None)
        )
        rules.append(
            (node_id, *condition, node.rows, node.injury_rows, node.prediction)
        )
    schema = (
        "node_id int, term string, threshold double, "
        "train_rows bigint, injury_rows bigint, prediction int"
    )
    return create_literal_df(spark, rules, schema)


def tree_feature_importance(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each input column's share of the tree's total impurity reduction."""
    tree = (
        CollisionViews(spark, data_dir, clean_folder).experiment(year, settings).tree()
    )
    gains = tree.worth_by_column()
    total_gain = sum(map(sum, gains.values()))
    importances = [
        (
            (name, len(gains[name]), sum(gains[name]) / total_gain)
            if name in gains
            else (name, 0, 0.0)
        )
        for name in FEATURES
    ]
    return create_literal_df(
        spark, importances, "column_name string, splits int, importance double"
    )


def weighted_logistic_predictions(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the class-weighted logistic regression on cubic terms and score the test set."""
    experiment = CollisionViews(spark, data_dir, clean_folder).experiment(
        year, settings
    )
    scored_df = experiment.regression().score(experiment.test_rows)
    return scored_df.select("collision_id", "label", *_SCORE)


def explain_injury_scores(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Attribute each test collision's risk score to borough, time, month, factor and vehicle.

    The effects are Shapley values of the regression's log-odds, with the training set as
    background data. They are null if a class is missing from the training set.
    """
    experiment = CollisionViews(spark, data_dir, clean_folder).experiment(
        year, settings
    )
    model = experiment.regression()
    scored_df = model.score(experiment.test_rows)
    features_df = scored_df.select("collision_id", "label", "probability", *FEATURES)
    return add_shapley_values(features_df, model, experiment.train, _EFFECTS).drop(
        *FEATURES
    )


def logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each regression term's name, stddev and coefficient; slot -1 is the intercept."""
    experiment = CollisionViews(spark, data_dir, clean_folder).experiment(
        year, settings
    )
    model = experiment.regression()
    terms_df = model.describe_terms(experiment.train)
    schema = "slot int, term string, sd double, coefficient double"
    return create_literal_df(
        spark, [(-1, "intercept", None, model.intercept)], schema
    ).union(terms_df.select("slot", "term", "sd", "coefficient"))


def three_level_severity_model(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict test set severity with a multinomial regression weighted for class imbalance."""
    label = first_match(
        (F.col("severity") == s, i) for i, s in enumerate(SEVERITIES.values())
    )
    split_df = CollisionViews(spark, data_dir, clean_folder).split(year, settings)
    experiment = Experiment(split_df.withColumn("label", label), settings)
    prob_columns = {f"p_{name}": level for name, level in SEVERITIES.items()}
    model = experiment.regression(multinomial=True)
    scored_df = model.probabilities(experiment.test_rows, dict(enumerate(prob_columns)))
    prediction = first_match(
        (F.col(p) == F.greatest(*prob_columns), s) for p, s in prob_columns.items()
    )
    return scored_df.select(
        "collision_id",
        "severity",
        *prob_columns,
        prediction.alias("predicted_severity"),
    )


def score_later_year(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    folder: str | None = None,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save and reload the year's regression, then score the next year's cleaned collisions."""
    views = CollisionViews(spark, data_dir, clean_folder)
    folder = folder or get_scratch_folder(spark, "regression")
    views.experiment(year, settings).regression().save(spark, folder)
    model = LogisticModel.load(spark, folder)
    has_unseen = (model.encoding.unseen_levels() > 0).alias("has_unseen_level")
    return model.score(views.clean(year + 1)).select(
        "collision_id", "label", has_unseen, *_SCORE
    )


def baseline_risk_scores(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the test set using training injury rates per factor group and vehicle class."""
    split_df = CollisionViews(spark, data_dir, clean_folder).split(year, settings)
    train_counts_df = materialize(
        split_df.filter(F.col("split") == TRAIN).groupBy(*RATE_KEYS, "label").count()
    )
    test_df = split_df.filter(F.col("split") == TEST).select(
        "collision_id", "label", *RATE_KEYS
    )
    return (
        fit_rates(train_counts_df)
        .score(test_df)
        .select("collision_id", "label", "support", *_SCORE)
    )
