"""Validation and ingestion of incoming CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import cleaning, csv_records
from crashlens.plans.reports import all_severity_reports
from crashlens.rules import (
    FACTOR_GROUPS,
    STUDY_YEAR,
    VEHICLE_RULES,
    FactorGroups,
    VehicleRules,
)
from crashlens.runtime import get_scratch_folder
from crashlens.sources.csv_files import add_headers_to_numbered_lines, read_collisions
from crashlens.sources.stored import overwrite_table
from crashlens.sources.tables import read_table


def load_delivery(spark: SparkSession, path: str, year: int = STUDY_YEAR) -> DataFrame:
    """Load the year's CSV records into the seven typed analysis columns, matched by header name.

    Malformed lines do not fail the load; unparseable fields become null.
    """
    return read_collisions(spark, path, year).drop("date_text")


def report_delivery(
    spark: SparkSession,
    path: str,
    year: int = STUDY_YEAR,
    factor_groups: FactorGroups = FACTOR_GROUPS,
    vehicle_rules: VehicleRules = VEHICLE_RULES,
) -> DataFrame:
    """Build the six ranked severity reports directly from CSV files."""
    clean_df = cleaning.clean(read_collisions(spark, path, year), factor_groups, year)
    return all_severity_reports(cleaning.classify_vehicles(clean_df, vehicle_rules))


def quarantine_malformed_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Validate and store numbered CSV lines, and return the malformed ones with their reasons.

    A single write creates the ``status=accepted`` and ``status=quarantined`` partitions, so each
    validated line goes to exactly one, and both are committed atomically.
    """
    validated = csv_records.validate_lines(add_headers_to_numbered_lines(lines))
    status = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    stored = overwrite_table(
        validated.withColumn("status", status), folder, partition_by=["status"]
    )
    return stored.filter(F.col("status") == "quarantined").drop("status")


def validate_collision_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine malformed lines in the input files instead of parsing them as nulls."""
    lines = read_table(spark, data_dir, "export_lines")
    return quarantine_malformed_lines(
        lines, folder or get_scratch_folder(spark, "checked_lines")
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input file to reveal schema mismatches between files."""
    lines = read_table(spark, data_dir, "export_lines").filter(F.col("line_no") >= 1)
    return csv_records.infer_types(add_headers_to_numbered_lines(lines))
