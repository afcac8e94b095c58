"""Crash severity reports by location, time, contributing factor and vehicle class."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.parsing import extract_year
from crashlens.operators import places
from crashlens.operators.calendar_days import score_days
from crashlens.operators.cleaning import classify_vehicles, has_known_borough
from crashlens.operators.counting import ranked_counts, severity_measures, sum_by
from crashlens.operators.ranking import order_by_count_desc, top_k_per_group
from crashlens.plans.register import CollisionViews
from crashlens.rules import DIMENSIONS, OTHER, SEVERITIES, STUDY_YEAR


class SeverityReport(NamedTuple):
    """A report of the ``limit`` most frequent combinations of ``keys`` and severity."""

    keys: tuple[str, ...]
    limit: int

    @property
    def name(self) -> str:
        """The report identifier, derived from its grouping keys."""
        return "_".join(self.keys)

    def includes(self) -> Column:
        """Return the row filter; reports grouped by borough exclude unknown boroughs."""
        return has_known_borough() if "borough" in self.keys else F.lit(True)

    def run(self, clean_df: DataFrame) -> DataFrame:
        """Compute this report from a DataFrame of cleaned collisions."""
        return ranked_counts(
            clean_df.filter(self.includes()), [*self.keys, "severity"], self.limit
        )


BY_BOROUGH = SeverityReport(("borough",), 20)
BY_DAY_PART = SeverityReport(("day_part",), 20)
BY_MONTH = SeverityReport(("month",), 100)
BY_BOROUGH_DAY_PART = SeverityReport(("borough", "day_part"), 20)
BY_FACTOR = SeverityReport(("factor_group",), 100)
BY_VEHICLE = SeverityReport(("vehicle_class",), 100)
REPORTS = (
    BY_BOROUGH,
    BY_DAY_PART,
    BY_MONTH,
    BY_BOROUGH_DAY_PART,
    BY_FACTOR,
    BY_VEHICLE,
)


def all_severity_reports(clean_df: DataFrame) -> DataFrame:
    """Compute all six reports in one scan, identified by ``report``; unused columns are null."""

    def build_report_struct(report: SeverityReport) -> Column:
        keys = (
            F.when(F.lit(name in report.keys), F.col(name)).alias(name)
            for name in DIMENSIONS
        )
        return F.struct(
            F.lit(report.name).alias("report"),
            F.lit(report.limit).alias("limit"),
            report.includes().alias("included"),
            *keys,
        )

    keys = [*DIMENSIONS, "severity"]
    exploded_df = (
        clean_df.groupBy(*keys)
        .count()
        .select(
            F.inline(F.array(*map(build_report_struct, REPORTS))), "severity", "count"
        )
        .filter("included")
    )
    counts_df = sum_by(exploded_df, ["report", "limit", *keys], ["count"])
    max_limit = max(report.limit for report in REPORTS)
    return (
        top_k_per_group(counts_df, ["report"], order_by_count_desc(keys), max_limit)
        .filter(F.col("position") <= F.col("limit"))
        .select("report", "position", *keys, "count")
    )


def severity_counts(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Count cleaned collisions by severity level."""
    return (
        CollisionViews(spark, data_dir, clean_folder)
        .graded(year)
        .groupBy("severity")
        .count()
    )


def severity_by_borough(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Return the 20 most frequent combinations of known borough and severity."""
    return BY_BOROUGH.run(CollisionViews(spark, data_dir, clean_folder).graded(year))


def severity_by_day_part(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Count collisions by day part and severity, ranked by descending count."""
    return BY_DAY_PART.run(CollisionViews(spark, data_dir, clean_folder).graded(year))


def severity_by_month(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Count collisions by month and severity, ranked by descending count."""
    return BY_MONTH.run(CollisionViews(spark, data_dir, clean_folder).graded(year))


def severity_by_borough_day_part(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Return the 20 most frequent combinations of known borough, day part and severity."""
    return BY_BOROUGH_DAY_PART.run(
        CollisionViews(spark, data_dir, clean_folder).graded(year)
    )


def severity_by_factor(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Count collisions by contributing factor group and severity, ranked by descending count."""
    return BY_FACTOR.run(CollisionViews(spark, data_dir, clean_folder).graded(year))


def severity_by_vehicle(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Count collisions by vehicle class and severity, ranked by descending count."""
    return BY_VEHICLE.run(CollisionViews(spark, data_dir, clean_folder).clean(year))


def severity_by_vehicle_pair(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Return severity counts by vehicle class pair, since severity depends on both vehicles.

    ``vehicle_2_class`` is null when no second vehicle was recorded.
    """
    views = CollisionViews(spark, data_dir, clean_folder)
    pairs_df = classify_vehicles(views.clean(year), views.vehicle_rules, "vehicle_2")
    second_class = F.when(F.isnotnull("vehicle_2"), F.col("vehicle_2_class")).alias(
        "vehicle_2_class"
    )
    return pairs_df.groupBy("vehicle_class", second_class).agg(*severity_measures())


def severity_by_weekday_hour(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Return severity counts by ISO weekday (1 = Monday, 7 = Sunday) and hour.

    Shows patterns that day parts are too coarse for, such as rush hours versus weekend nights.
    """
    weekday = (F.weekday("crash_date") + 1).alias("weekday")
    collisions_df = CollisionViews(spark, data_dir, clean_folder).graded(year)
    return collisions_df.groupBy(weekday, "hour").agg(*severity_measures())


def severity_cube(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Build a cube of severity counts over all dimensions; a null dimension marks a subtotal.

    Pre-aggregates to the finest grain, so the 32 grouping sets expand groups, not collisions.
    """
    clean_df = CollisionViews(spark, data_dir, clean_folder).clean(year)
    counts_df = clean_df.groupBy(*DIMENSIONS).agg(*severity_measures())
    return counts_df.cube(*DIMENSIONS).agg(
        *(F.sum(m).alias(m) for m in ("crashes", *SEVERITIES))
    )


def severity_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly severity counts with the same month of the previous year."""
    monthly_df = (
        CollisionViews(spark, data_dir)
        .graded(year=None)
        .groupBy(extract_year(F.col("date_text")).alias("year"), "month")
        .agg(*severity_measures())
    )
    severity_columns = [F.col(name).alias(level) for name, level in SEVERITIES.items()]
    prev_year_window = (
        Window.partitionBy("month", "severity").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        monthly_df.unpivot(["year", "month"], severity_columns, "severity", "count")
        .withColumn("previous_count", F.sum("count").over(prev_year_window))
        .withColumn("ratio", F.try_divide("count", "previous_count"))
    )


def unusual_crash_days(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Compare daily crash counts with a baseline to flag anomalies like storms or reporting gaps.

    Includes all records with a valid date, even incomplete ones. A null borough means citywide.
    """
    daily_counts_df = (
        CollisionViews(spark, data_dir)
        .scoped(year)
        .fillna(OTHER, "borough")
        .groupingSets(
            [["borough", "crash_date"], ["crash_date"]], "borough", "crash_date"
        )
        .agg(F.count("*").alias("crashes"))
    )
    return score_days(daily_counts_df, "borough", year)


def severity_by_street(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Return severity counts, cross street count, top factor group and rank for each street."""
    return places.street_summary(
        CollisionViews(spark, data_dir, clean_folder).graded(year)
    )


def street_hotspots(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Return the top 10 intersections by injury crashes for each known borough and day part."""
    known_borough_df = (
        CollisionViews(spark, data_dir, clean_folder)
        .graded(year)
        .filter(has_known_borough())
    )
    return places.top_intersections_by_injuries(
        known_borough_df, ["borough", "day_part"], 10
    )


def injury_hotspot_map(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Score injury rate hotspots on a grid of roughly 500 m cells, without using street names."""
    collisions_df = CollisionViews(spark, data_dir, clean_folder).graded(year)
    return places.aggregate_injuries_by_grid(collisions_df, cells_per_degree=200)
