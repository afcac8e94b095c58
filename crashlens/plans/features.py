"""Feature engineering jobs: class weights, train/test split, encoding and feature screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.models import polynomial, screening
from crashlens.models.encoding import (
    CATEGORICAL_FEATURES,
    FEATURES,
    FeatureEncoding,
    index_levels,
)
from crashlens.operators.counting import sum_by_level
from crashlens.operators.sampling import (
    add_class_weights,
    class_counts,
    add_holdout_split,
)
from crashlens.plans.register import CollisionViews
from crashlens.rules import STUDY_YEAR
from crashlens.runtime import create_literal_df, materialize, get_scratch_folder


def _count_by_categories(clean_df: DataFrame) -> DataFrame:
    return clean_df.groupBy(*CATEGORICAL_FEATURES).count()


def class_weights(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Return the row count and balancing weight for each label."""
    counts = class_counts(
        CollisionViews(spark, data_dir, clean_folder).graded(year), "label"
    )
    return add_class_weights(
        create_literal_df(spark, zip(counts), "label int"), "label", counts
    )


def class_weighted_rows(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Weight each collision by inverse class frequency so both classes contribute equally."""
    labels_df = (
        CollisionViews(spark, data_dir, clean_folder)
        .graded(year)
        .select("collision_id", "label")
    )
    return add_class_weights(labels_df, "label", class_counts(labels_df, "label"))


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Assign an 80/20 train/test split that is deterministic across runs and clusters."""
    graded_df = CollisionViews(spark, data_dir, clean_folder).graded(year)
    return add_holdout_split(graded_df.select("collision_id"), "collision_id")


def category_indexes(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Index the levels of each categorical feature by descending frequency, starting at 0."""
    counts_df = _count_by_categories(
        CollisionViews(spark, data_dir, clean_folder).clean(year)
    )
    return index_levels(sum_by_level(counts_df, CATEGORICAL_FEATURES, ["count"]))


def feature_vectors(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Return each collision's label and feature vector (one-hot categories and time of day)."""
    clean_df = CollisionViews(spark, data_dir, clean_folder).clean(year)
    encoding = FeatureEncoding.fit(_count_by_categories(clean_df))
    return clean_df.select(
        "collision_id", "label", encoding.features().alias("features")
    )


def polynomial_features(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Return each collision's model inputs: its non-zero polynomial terms up to degree 3."""
    clean_df = CollisionViews(spark, data_dir, clean_folder).clean(year)
    encoding = FeatureEncoding.fit(_count_by_categories(clean_df))
    term_count = F.lit(polynomial.term_count(encoding)).alias("term_count")
    return polynomial.nonzero_terms(clean_df, encoding).select(
        "collision_id", term_count, "slots", "term_values"
    )


def encode_later_year(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    folder: str | None = None,
    clean_folder: str | None = None,
) -> DataFrame:
    """Save and reload the year's encoding, then encode the next year and count unseen levels."""
    views = CollisionViews(spark, data_dir, clean_folder)
    folder = folder or get_scratch_folder(spark, "encoding")
    FeatureEncoding.fit(_count_by_categories(views.clean(year))).save(spark, folder)
    encoding = FeatureEncoding.load(spark, folder)
    return views.clean(year + 1).select(
        "collision_id",
        encoding.features().alias("features"),
        encoding.unseen_levels().alias("unseen_levels"),
    )


def expanded_feature_stats(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Return each polynomial term's name, non-zero count, and class-weighted mean and stddev."""
    clean_df = CollisionViews(spark, data_dir, clean_folder).clean(year)
    counts_df = materialize(clean_df.groupBy(*FEATURES, "label").count())
    weighted_df = add_class_weights(
        counts_df, "label", class_counts(counts_df, "label", "count")
    )
    return polynomial.term_statistics(weighted_df, FeatureEncoding.fit(counts_df))


def chi_square_features(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Run a chi-square independence test between each encoded feature and the injury label."""
    return screening.chi_square_by_input(
        CollisionViews(spark, data_dir, clean_folder).clean(year)
    )


def best_single_splits(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Find the best decision stump for each encoded feature, as a baseline for the tree."""
    return screening.best_split_by_input(
        CollisionViews(spark, data_dir, clean_folder).clean(year)
    )
