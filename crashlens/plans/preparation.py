"""Jobs that clean the raw collision data and audit the dropped records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.categories import injury_label
from crashlens.operators import cleaning, rule_audit
from crashlens.operators.counting import fill_missing_keys
from crashlens.operators.joins import lookup_join
from crashlens.operators.places import impute_boroughs
from crashlens.operators.ranking import order_by_count_desc, add_row_numbers
from crashlens.plans.register import CollisionViews, default_clean_folder
from crashlens.rules import STUDY_YEAR
from crashlens.runtime import materialize
from crashlens.sources.tables import RECORD_COLUMNS


def scope_collisions(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Select the ID and seven analysis columns for the year, parsing only the date."""
    year_df = CollisionViews(spark, data_dir).scoped(year)
    return year_df.select("collision_id", *cleaning.ANALYSIS_COLUMNS)


def categorize_collisions(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Return the borough and derived categories for the year, including incomplete records."""
    categorized_df = CollisionViews(spark, data_dir).categorized(year)
    return categorized_df.select("collision_id", "borough", *cleaning.CATEGORY_COLUMNS)


def clean_collisions(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clean_folder: str | None = None,
) -> DataFrame:
    """Write the year's cleaned collisions with categories and severity, and return the table.

    A rerun overwrites that year's table. Reports and models read it instead of the raw data when
    they are given the same ``clean_folder``, which defaults to ``default_clean_folder`` here.
    """
    clean_folder = clean_folder or default_clean_folder(spark, data_dir)
    stored_df = CollisionViews(spark, data_dir, clean_folder).store_clean(year)
    return stored_df.select("collision_id", *cleaning.CLEAN_COLUMNS)


def cleaning_losses(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Count the records and injury crashes dropped by each validation rule.

    Each record is counted under the first rule it fails, or as 'kept', so the counts sum to the
    raw row count.
    """
    views = CollisionViews(spark, data_dir)
    validation_rules = cleaning.build_validation_rules(views.factor_groups, year)
    outcome = F.coalesce(cleaning.first_violation(validation_rules), F.lit("kept"))
    counts_df = (
        views.raw()
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum(injury_label(F.col("injured"), F.col("killed"))).alias("injury_rows"),
        )
    )
    outcomes = [*validation_rules, "kept"]
    position = F.array_position(F.lit(outcomes), F.col("outcome")).cast("int")
    return fill_missing_keys(
        counts_df, zip(outcomes), "outcome string", {"row_count": 0, "injury_rows": 0}
    ).select(position.alias("position"), "*")


def unmapped_factors(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """List the unmapped factors that cleaning drops, with fuzzy-matched lookup suggestions."""
    views = CollisionViews(spark, data_dir)
    return rule_audit.suggest_factors(views.scoped(year), views.factor_groups)


def vehicle_rule_coverage(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Count the records each vehicle rule matches, and those for which it is the first match."""
    views = CollisionViews(spark, data_dir)
    return rule_audit.compute_rule_coverage(views.scoped(year), views.vehicle_rules)


def unclassified_vehicles(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Rank all unmatched vehicle values by descending frequency to identify missing rules.

    Values with an unusual injury rate are the best candidates for a new vehicle class.
    """
    views = CollisionViews(spark, data_dir)
    unmatched_df = rule_audit.find_unmatched_vehicles(
        views.scoped(year), views.vehicle_rules
    )
    return add_row_numbers(
        materialize(unmatched_df), order_by_count_desc(["vehicle_text"], "crashes")
    )


def fill_borough_from_street(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Impute the year's missing boroughs from collisions at the same location on any date."""
    return impute_boroughs(
        CollisionViews(spark, data_dir).raw(), cleaning.in_scope(year)
    )


def repeated_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records that differ only by ID and therefore inflate report counts.

    Each duplicate is returned with its group's lowest ID and size. Records are compared by a
    SHA-256 digest of all columns except the ID, so only 40 bytes per record are shuffled.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*RECORD_COLUMNS)), 256)).alias("digest")
    hashed_df = materialize(
        CollisionViews(spark, data_dir).raw().select("collision_id", digest)
    )
    groups_df = hashed_df.groupBy("digest").agg(
        F.min("collision_id").alias("first_collision_id"), F.count("*").alias("entries")
    )
    duplicates_df = lookup_join(
        hashed_df, groups_df.filter(F.col("entries") > 1), ["digest"]
    )
    return duplicates_df.filter(
        F.col("collision_id") > F.col("first_collision_id")
    ).drop("digest")
