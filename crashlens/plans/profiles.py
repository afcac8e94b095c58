"""Jobs that profile the raw collision data before cleaning drops any records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import categories, parsing
from crashlens.operators import cleaning, profiling
from crashlens.operators.counting import ranked_counts
from crashlens.plans.register import CollisionViews
from crashlens.rules import STUDY_YEAR
from crashlens.sources.tables import RECORD_COLUMNS

TOP_RAW_VALUES = 100
TOP_DAY_PARTS = 20


def profile_collisions(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Compute the year's row, null and exact distinct counts for each analysis column."""
    year_df = CollisionViews(spark, data_dir).scoped(year)
    return profiling.distinct_profile(year_df, cleaning.ANALYSIS_COLUMNS)


def null_profile_categorized(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Count nulls after categorization to show the impact of dropping incomplete rows."""
    columns = (*cleaning.ANALYSIS_COLUMNS, *cleaning.CATEGORY_COLUMNS)
    return profiling.null_profile(
        CollisionViews(spark, data_dir).categorized(year), columns
    )


def profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's monthly null count, cardinality and mode to detect source drift.

    Records without a valid date are grouped under the period 'invalid'.
    """
    date_text = F.col("date_text")
    period = F.when(
        parsing.is_date(date_text), parsing.extract_year_month(date_text)
    ).otherwise("invalid")
    columns = [name for name in RECORD_COLUMNS if name not in ("latitude", "longitude")]
    collisions_df = CollisionViews(spark, data_dir).raw().withColumn("period", period)
    return profiling.grouped_profile(collisions_df, ["period"], columns)


def factor_frequency(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Return the year's top 100 raw contributing factors, to help design the factor lookup."""
    return ranked_counts(
        CollisionViews(spark, data_dir).scoped(year), ["factor"], TOP_RAW_VALUES
    )


def vehicle_frequency(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Return the year's top 100 raw vehicle values, to help design the vehicle rules."""
    return ranked_counts(
        CollisionViews(spark, data_dir).scoped(year), ["vehicle"], TOP_RAW_VALUES
    )


def factor_group_counts(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Count the year's records per factor group; unmapped factors are grouped under null."""
    views = CollisionViews(spark, data_dir)
    factor_group = categories.recode(F.col("factor"), views.factor_groups)
    return views.scoped(year).groupBy(factor_group.alias("factor_group")).count()


def vehicle_class_counts(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Count the year's records per vehicle class; null and unmatched vehicles count as 'other'."""
    views = CollisionViews(spark, data_dir)
    classified_df = cleaning.classify_vehicles(views.scoped(year), views.vehicle_rules)
    return classified_df.groupBy("vehicle_class").count()


def day_part_counts(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Rank day parts by record count for the year; invalid times count as 'midnight'."""
    categorized_df = cleaning.categorize(
        CollisionViews(spark, data_dir).scoped(year), factor_groups={}
    )
    return ranked_counts(categorized_df, ["day_part"], TOP_DAY_PARTS)
