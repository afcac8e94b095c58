"""Associations of crash features with injury and with each other."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.statistics import chi_square_2x2
from crashlens.operators.cleaning import has_known_borough
from crashlens.operators.counting import (
    grand_total,
    injury_measures,
    sum_by_level,
    sum_by,
    fill_missing_keys,
)
from crashlens.operators.independence import EMPTY_TEST_RESULT, chi_square_tests
from crashlens.operators.joins import lookup_join
from crashlens.operators.loglinear import fit_without_interaction
from crashlens.operators.ranking import top_k
from crashlens.plans.register import CollisionViews
from crashlens.rules import DIMENSIONS, STUDY_YEAR
from crashlens.runtime import materialize

_INJURY_MEASURES = ("crashes", "injury_crashes")


def _aggregate_injury_counts(clean_df: DataFrame) -> DataFrame:
    return materialize(clean_df.groupBy(*DIMENSIONS).agg(*injury_measures()))


def injury_risk_by_level(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Return each level's injury rate, and its relative risk and odds ratio vs. other crashes."""
    cells = _aggregate_injury_counts(
        CollisionViews(spark, data_dir, clean_folder).clean(year)
    )
    crashes = F.col("crashes")
    injury = F.col("injury_crashes").cast("double")
    other_crashes = F.col("all_crashes") - crashes
    other_injury = F.col("all_injury_crashes") - injury
    return (
        sum_by_level(cells, DIMENSIONS, _INJURY_MEASURES)
        .withColumns(
            {f"all_{name}": grand_total(cells, name) for name in _INJURY_MEASURES}
        )
        .withColumns(
            {
                "injury_rate": injury / crashes,
                "relative_risk": F.try_divide(
                    injury / crashes, F.try_divide(other_injury, other_crashes)
                ),
                "odds_ratio": F.try_divide(
                    injury * (other_crashes - other_injury),
                    (crashes - injury) * other_injury,
                ),
            }
        )
        .drop("all_crashes", "all_injury_crashes")
    )


def adjusted_injury_odds(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Return each level's injury odds ratio, stratified by all other dimensions.

    This is the Mantel-Haenszel estimate. A difference from the crude odds ratio indicates
    confounding, for example because bikes are mostly ridden during the day.
    """
    cells = _aggregate_injury_counts(
        CollisionViews(spark, data_dir, clean_folder).clean(year)
    )

    def stratify(column: str) -> Column:
        covariates = (
            F.col(name).cast("string") for name in DIMENSIONS if name != column
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("level"),
            F.array(*covariates).alias("stratum"),
        )

    keys = ["column_name", "stratum"]
    stratified_df = cells.select(
        F.inline(F.array(*map(stratify, DIMENSIONS))), *_INJURY_MEASURES
    )
    strata = sum_by(stratified_df, keys, _INJURY_MEASURES).toDF(
        *keys, "all_crashes", "all_hurt"
    )
    injury = F.col("injury_crashes")
    non_injury = F.col("crashes") - F.col("injury_crashes")
    other_injury = F.col("all_hurt") - injury
    other_non_injury = F.col("all_crashes") - F.col("all_hurt") - non_injury
    odds_ratio = F.try_divide(
        F.sum(injury / F.col("all_crashes") * other_non_injury),
        F.sum(non_injury / F.col("all_crashes") * other_injury),
    )
    return (
        lookup_join(stratified_df, strata, keys)
        .groupBy("column_name", "level")
        .agg(F.sum("crashes").alias("crashes"), odds_ratio.alias("adjusted_odds_ratio"))
    )


def chi_square_by_column(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Test each dimension, the hour and the street for independence from severity."""
    columns = (*DIMENSIONS, "hour", "street")
    # Low-cardinality columns share a grouping set, so each row is hashed twice, not seven times.
    grouping_sets = [[*DIMENSIONS, "hour", "severity"], ["street", "severity"]]
    clean_df = CollisionViews(spark, data_dir, clean_folder).clean(year)
    counts = clean_df.groupingSets(grouping_sets, *columns, "severity").count()
    cells = sum_by_level(counts, columns, ["count"], by=["severity"]).filter(
        F.isnotnull("level")
    )
    tests = chi_square_tests(cells, ["column_name"], "level", "severity")
    return fill_missing_keys(
        tests, zip(columns), "column_name string", EMPTY_TEST_RESULT
    )


def feature_associations(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Measure the association between each pair of dimensions to detect confounding in reports."""

    def build_pair_struct(pair: tuple[str, str]) -> Column:
        names = (F.lit(name).alias(f"column_{side}") for name, side in zip(pair, "ab"))
        levels = (
            F.col(name).cast("string").alias(side) for name, side in zip(pair, "ab")
        )
        return F.struct(*names, *levels)

    pairs = list(combinations(DIMENSIONS, 2))
    keys = ["column_a", "column_b"]
    cells = (
        CollisionViews(spark, data_dir, clean_folder)
        .clean(year)
        .groupBy(*DIMENSIONS)
        .count()
    )
    pairs_df = cells.select(F.inline(F.array(*map(build_pair_struct, pairs))), "count")
    tests = chi_square_tests(
        sum_by(pairs_df, [*keys, "a", "b"], ["count"]), keys, "a", "b"
    )
    return fill_missing_keys(
        tests, pairs, "column_a string, column_b string", EMPTY_TEST_RESULT
    ).select(*keys, "statistic", "degrees_of_freedom", "cramers_v")


def interaction_screen(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Return the 100 two- or three-way level combinations most strongly associated with injury."""
    cells = _aggregate_injury_counts(
        CollisionViews(spark, data_dir, clean_folder).clean(year)
    )
    grouping_sets = [*combinations(DIMENSIONS, 2), *combinations(DIMENSIONS, 3)]
    level_labels = (
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in DIMENSIONS
    )
    totals = {f"all_{name}": grand_total(cells, name) for name in _INJURY_MEASURES}
    scored_df = (
        cells.groupingSets(grouping_sets, *DIMENSIONS)
        .agg(*(F.sum(name).alias(name) for name in _INJURY_MEASURES))
        .withColumns(totals)
        .select(
            F.concat_ws(" & ", *level_labels).alias("combination"),
            *_INJURY_MEASURES,
            chi_square_2x2(*map(F.col, (*_INJURY_MEASURES, *totals))).alias(
                "statistic"
            ),
        )
    )
    return top_k(scored_df, [F.round("statistic", 6).desc(), "combination"], 100)


def category_drift(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Measure drift in each level's share in the following year, to tell when to retrain models.

    A column's ``drift`` values sum to its population stability index (PSI).
    """
    columns = ("borough", "day_part", "factor_group", "vehicle_class", "severity")
    crash_year = F.year("crash_date")
    cells = materialize(
        CollisionViews(spark, data_dir, clean_folder)
        .clean_years([year, year + 1])
        .groupBy(*columns)
        .agg(
            F.count_if(crash_year == year).alias("base_count"),
            F.count_if(crash_year > year).alias("later_count"),
        )
    )
    shares = {
        f"{period}_share": F.try_divide(
            f"{period}_count", grand_total(cells, f"{period}_count")
        )
        for period in ("base", "later")
    }
    base = F.col("base_share")
    later = F.col("later_share")
    return (
        sum_by_level(cells, columns, ["base_count", "later_count"])
        .withColumns(shares)
        .withColumn("drift", (later - base) * F.log(F.try_divide(later, base)))
    )


def borough_day_part_interaction(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Compare observed severity counts by borough and day part with a no-interaction model.

    A count well above ``expected`` indicates elevated risk for that borough and day part.
    """
    keys = ("borough", "day_part", "severity")
    df = (
        CollisionViews(spark, data_dir, clean_folder)
        .graded(year)
        .filter(has_known_borough())
    )
    return fit_without_interaction(df.groupBy(*keys).count(), *keys)
