"""Explicit schemas and readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.rules import FactorGroups, VehicleRule, VehicleRules
from crashlens.runtime import collect_bounded

_RECORD_TYPES = {
    "date_text": "string",
    "time_text": "string",
    "borough": "string",
    "zip_code": "string",
    "latitude": "double",
    "longitude": "double",
    "street": "string",
    "cross_street": "string",
    "injured": "int",
    "killed": "int",
    "factor": "string",
    "factor_2": "string",
    "vehicle": "string",
    "vehicle_2": "string",
}
_RECORD_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in _RECORD_TYPES.items()
)

# Columns shared by the collisions table and the feed, excluding the collision ID.
RECORD_COLUMNS = tuple(_RECORD_TYPES)

SCHEMAS = {
    "collisions": f"collision_id bigint, {_RECORD_DDL}",
    "collision_feed": (
        f"message_id bigint, published_at timestamp_ntz, collision_id bigint, {_RECORD_DDL}"
    ),
    "export_lines": "file_name string, line_no bigint, line_text string",
    "factor_groups": "factor string, factor_group string",
    "vehicle_rules": "rule_no bigint, fragment string, vehicle_class string",
}

# Both lookup tables are manually maintained, have a few dozen rows and compile into expressions.
MAX_LOOKUP_ROWS = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, either a Parquet file or a folder of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_factor_groups(spark: SparkSession, data_dir: str) -> FactorGroups:
    """Read the mapping from contributing factor to factor group."""
    df = read_table(spark, data_dir, "factor_groups")
    return dict(sorted(collect_bounded(df, MAX_LOOKUP_ROWS, "factor lookup entries")))


def read_vehicle_rules(spark: SparkSession, data_dir: str) -> VehicleRules:
    """Read the vehicle classification rules in evaluation order."""
    df = read_table(spark, data_dir, "vehicle_rules")
    rows = collect_bounded(df, MAX_LOOKUP_ROWS, "vehicle rules")
    return sorted(VehicleRule(*row) for row in rows)
