"""Parsing, type inference and validation of CSV lines with headers (see ``sources.csv_files``)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import parsing
from crashlens.functions.categories import first_match
from crashlens.functions.csv_fields import (
    INFERRED_TYPES,
    field_value,
    narrowest_type,
    split_fields,
)

# Maps each analysis column to its header name in the source CSV files.
COLLISION_HEADERS = {
    "date_text": "CRASH DATE",
    "time_text": "CRASH TIME",
    "borough": "BOROUGH",
    "injured": "NUMBER OF PERSONS INJURED",
    "killed": "NUMBER OF PERSONS KILLED",
    "factor": "CONTRIBUTING FACTOR VEHICLE 1",
    "vehicle": "VEHICLE TYPE CODE 1",
}


def is_record() -> Column:
    """Check whether a line is a data row: not empty, the header or a repeated header."""
    return (F.col("line_text") != "") & (F.col("line_text") != F.col("header"))


def parse_fields(
    lines: DataFrame, headers: Mapping[str, str], sep: str = ","
) -> DataFrame:
    """Add ``fields`` and a string column for each (column, header name) in ``headers``.

    A field that is empty, missing from its line or absent from its file is null.
    """

    def get_field(name: str) -> Column:
        return F.get("fields", F.array_position("names", name).cast("int") - 1)

    return (
        lines.withColumn("fields", split_fields(F.col("line_text"), sep))
        .withColumns({column: get_field(name) for column, name in headers.items()})
        .withColumns({column: field_value(F.col(column)) for column in headers})
    )


def parse_collision_records(lines: DataFrame) -> DataFrame:
    """Add the analysis columns to every line, with types matching the register's schema."""
    count_cols = {
        column: parsing.parse_int(F.col(column)) for column in ("injured", "killed")
    }
    typed_df = parse_fields(lines, COLLISION_HEADERS).withColumns(count_cols)
    # The generator blocks pushdown; otherwise Catalyst would repeat the split in each later filter.
    return typed_df.select(
        *lines.columns, F.inline(F.array(F.struct(*COLLISION_HEADERS)))
    )


def infer_types(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Infer the narrowest type that fits all values for each file and header ``position``."""
    fields = F.when(is_record(), split_fields(F.col("line_text"), sep))
    values_df = (
        lines.select("file_name", "names", fields.alias("fields"))
        .select(
            "file_name", "fields", F.posexplode("names").alias("index", "column_name")
        )
        .withColumn("field", F.get("fields", "index"))
        .withColumn("value", field_value(F.col("field")))
    )
    widest_type_index = F.max(narrowest_type(F.col("value")))
    return values_df.groupBy(
        "file_name", (F.col("index") + 1).alias("position"), "column_name"
    ).agg(
        F.coalesce(
            F.get(F.lit(list(INFERRED_TYPES)), widest_type_index), F.lit("string")
        ).alias("inferred_type"),
        F.count("fields").alias("record_count"),
        (F.count("fields") - F.count("value")).alias("null_count"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each numbered, non-empty line after the header, adding a failure ``reason``.

    The reason is null for a valid line. Missing values are allowed.
    """

    def is_invalid(column: str, validator) -> Column:
        return F.isnotnull(column) & ~validator(F.col(column))

    def is_integer(text: Column) -> Column:
        return parsing.parse_int(text).isNotNull()

    reason = first_match(
        [
            (F.isnull("header"), "no_header"),
            (F.col("line_text") == F.col("header"), "repeated_header"),
            (~F.array_size("fields").eqNullSafe(F.array_size("names")), "field_count"),
            (is_invalid("date_text", parsing.is_date), "date"),
            (is_invalid("time_text", parsing.is_time), "time"),
            (is_invalid("injured", is_integer), "injured"),
            (is_invalid("killed", is_integer), "killed"),
        ]
    )
    body_lines = lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))
    return parse_fields(body_lines, COLLISION_HEADERS).select(
        "file_name", "line_no", "line_text", reason.alias("reason")
    )
