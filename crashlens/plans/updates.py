"""Batch jobs that incrementally update stored tables from the message feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.categories import classify_severity
from crashlens.operators.amendments import (
    KEY_COLUMN,
    VERSION_COLUMNS,
    IncrementalCounts,
    MergedRegister,
)
from crashlens.operators.cleaning import place_in_cell
from crashlens.plans.register import CollisionViews
from crashlens.rules import STUDY_YEAR
from crashlens.runtime import get_scratch_folder
from crashlens.sources.tables import RECORD_COLUMNS, read_table


def merge_amendments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the feed's new and amended records into a stored copy of the collisions table.

    The first run copies the table to ``folder``; subsequent runs write only the changes.
    """
    collisions_df = CollisionViews(spark, data_dir).raw()
    merged_table = MergedRegister(
        collisions_df, folder or get_scratch_folder(spark, "merged_register")
    )
    merged_table.merge(read_table(spark, data_dir, "collision_feed"))
    return merged_table.read().select(
        "collision_id", *RECORD_COLUMNS, "message_id", "outcome"
    )


def refresh_severity_counts(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    folder: str | None = None,
) -> DataFrame:
    """Incrementally update stored counts by month, borough and severity from the feed.

    The first run aggregates the collisions table into ``folder``. Each run adjusts the counts
    only for collisions that have a newer message.
    """
    views = CollisionViews(spark, data_dir)
    assign_group = partial(
        place_in_cell,
        keys=["month", "borough", "severity"],
        factor_groups=views.factor_groups,
        year=year,
    )
    folder = folder or get_scratch_folder(spark, "severity_counts")
    counts = IncrementalCounts(spark, folder, assign_group, views.raw())
    counts.update(read_table(spark, data_dir, "collision_feed"))
    return counts.read()


def severity_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions by the severity in their first and latest messages.

    Shows how much initial reports understate the final counts. Severity is null when the
    message is missing a casualty count.
    """
    injured = F.col("injured")
    killed = F.col("killed")
    version = F.struct(*VERSION_COLUMNS)
    severity = F.when(
        injured.isNotNull() & killed.isNotNull(), classify_severity(injured, killed)
    )
    return (
        read_table(spark, data_dir, "collision_feed")
        .groupBy(KEY_COLUMN)
        .agg(
            F.min_by(severity, version).alias("first_severity"),
            F.max_by(severity, version).alias("latest_severity"),
        )
        .groupBy("first_severity", "latest_severity")
        .count()
    )
