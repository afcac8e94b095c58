"""Low-cost approximate statistics for datasets too large to profile exactly every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.parsing import extract_year_month
from crashlens.operators import cleaning, sketches
from crashlens.operators.places import INTERSECTION_COLUMNS
from crashlens.operators.sampling import sample_by_key
from crashlens.plans.register import CollisionViews
from crashlens.rules import OTHER, STUDY_YEAR
from crashlens.runtime import get_scratch_folder
from crashlens.sources.stored import overwrite_table

SAMPLE_ONE_IN = 10
TIME_BINS = 32


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact null counts and approximate distinct counts per column of the full dataset."""
    raw_df = CollisionViews(spark, data_dir).raw()
    return sketches.estimate_column_profile(raw_df, raw_df.columns)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent factor, vehicle and street values in the full dataset.

    Every value with a frequency above 0.2% in its column is included, and none below 0.1%.
    """
    raw_df = CollisionViews(spark, data_dir).raw()
    return sketches.find_frequent_values(
        raw_df, ["factor", "vehicle", "street"], min_share=0.0015
    )


def approx_time_bins(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Compute 32 equal-frequency time bins per borough, as an alternative to fixed day parts."""
    graded_df = CollisionViews(spark, data_dir, clean_folder).graded(year)
    return sketches.compute_quantile_cuts(
        graded_df, ["borough"], "fractional_hour", TIME_BINS
    )


def approx_distinct_sites(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct intersections with crashes per borough and month; null keys mark totals.

    One sketch per borough and month is stored in ``folder``. Totals merge those sketches, so an
    intersection that appears in several months is counted once.
    """
    sketches_df = (
        CollisionViews(spark, data_dir)
        .scoped(year=None)
        .dropna(subset=INTERSECTION_COLUMNS)
        .groupBy(
            F.coalesce("borough", F.lit(OTHER)).alias("borough"),
            extract_year_month(F.col("date_text")).alias("period"),
        )
        .agg(
            F.count("*").alias("crashes"),
            sketches.distinct_sketch(*map(F.col, INTERSECTION_COLUMNS)).alias("sites"),
        )
    )
    stored = overwrite_table(
        sketches_df, folder or get_scratch_folder(spark, "site_sketches")
    )
    return stored.cube("borough", "period").agg(
        F.sum("crashes").alias("crashes"),
        F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("site_estimate"),
    )


def sampled_severity_estimates(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Estimate counts by factor group and severity from a 10% sample, with standard errors.

    Sampling runs first, so only a tenth of the records need to be cleaned.
    """
    views = CollisionViews(spark, data_dir)
    raw_sample = sample_by_key(views.raw(), "collision_id", SAMPLE_ONE_IN)
    clean_sample = cleaning.clean(raw_sample, views.factor_groups, year)
    sample_count = F.count("*")
    return clean_sample.groupBy("factor_group", "severity").agg(
        sample_count.alias("sample_rows"),
        (sample_count * SAMPLE_ONE_IN).alias("count_estimate"),
        F.sqrt(sample_count * SAMPLE_ONE_IN * (SAMPLE_ONE_IN - 1)).alias(
            "standard_error"
        ),
    )
