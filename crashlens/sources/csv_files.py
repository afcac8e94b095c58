"""Readers for CSV files that each have their own header and column order.

Spark's CSV reader maps columns by position from a single header, which would misalign values
across these files. Instead, files are read as text and each line is paired with its file's header.
The resulting DataFrame has the columns ``file_name``, ``header``, ``names`` (the parsed header
fields) and ``line_text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.functions.csv_fields import INFERRED_TYPES, field_value, split_fields
from crashlens.operators.cleaning import ANALYSIS_COLUMNS, filter_to_year
from crashlens.operators.csv_records import (
    parse_fields,
    parse_collision_records,
    infer_types,
    is_record,
)
from crashlens.operators.joins import lookup_join
from crashlens.rules import STUDY_YEAR
from crashlens.runtime import collect_bounded, materialize
from crashlens.sources.paths import folder_depth

MAX_COLUMNS = 10_000

# Files up to this size are read whole by one task. Compressed files are assumed to expand 32x.
WHOLE_FILE_BYTES = 32 * 2**20
_COMPRESSED = r"\.(gz|bz2|zst|zstd|lz4|snappy|deflate)$"
_COMPRESSION_RATIO = 32

_HEADED_COLUMNS = ("file_name", "header", "names", "line_text")


def file_name(path: Column, depth: int) -> Column:
    """Return a URI's decoded path relative to the input folder, which is ``depth`` levels deep."""
    relative_path = F.regexp_replace(
        path, rf"^[^:/]+:(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))


def read_lines_with_headers(
    spark: SparkSession, path: str, sep: str = ","
) -> DataFrame:
    """Read lines with their headers from a file, a folder (recursively) or a glob pattern."""
    return read_files_with_headers(
        spark, [str(path)], folder_depth(spark, str(path)), sep
    )


def read_files_with_headers(
    spark: SparkSession, patterns: Sequence[str], depth: int, sep: str = ","
) -> DataFrame:
    """Read lines with their headers from the files matching ``patterns``.

    File names are relative to the input folder, which is ``depth`` levels deep. A small file is
    read once by a single task, which attaches the header without a join. Only large files, which
    are split across tasks, need a join to look up their headers.
    """
    path = F.col("_metadata.file_path")
    size = F.col("_metadata.file_size")
    size_factor = F.when(
        F.col("_metadata.file_name").rlike(_COMPRESSED), _COMPRESSION_RATIO
    )
    is_small = size * size_factor.otherwise(1) <= WHOLE_FILE_BYTES
    files_df = spark.read.text(list(patterns), wholetext=True, recursiveFileLookup=True)
    small_df = files_df.filter(is_small).select(
        file_name(path, depth).alias("file_name"), "value"
    )
    large_df = spark.read.text(list(patterns), recursiveFileLookup=True).filter(
        ~is_small
    )
    lines_df = _add_headers_to_whole_files(small_df, sep)
    return (
        lines_df
        if large_df.isEmpty()
        else lines_df.union(_add_headers_to_split_files(large_df, depth, sep))
    )


def add_headers_to_numbered_lines(lines_df: DataFrame, sep: str = ",") -> DataFrame:
    """Attach file headers to a DataFrame of ``file_name``, ``line_no`` and ``line_text``."""
    first_lines_df = lines_df.filter(F.col("line_no") == 1)
    headers_df = first_lines_df.select("file_name", F.col("line_text").alias("header"))
    return _attach_headers(lines_df, headers_df, "file_name", sep)


def _add_headers_to_whole_files(files_df: DataFrame, sep: str) -> DataFrame:
    text = F.ltrim(F.col("value"), F.lit("\N{BYTE ORDER MARK}"))
    for line_ending in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_ending), F.lit("\n"))
    return (
        files_df.select("file_name", F.split(text, "\n").alias("lines"))
        .withColumn("header", F.col("lines")[0])
        .withColumn("names", _parse_header_names(sep))
        .withColumn("line_text", F.explode_outer("lines"))
        .select(*_HEADED_COLUMNS)
    )


def _add_headers_to_split_files(text: DataFrame, depth: int, sep: str) -> DataFrame:
    lines_df = _add_file_metadata(text)
    headers_df = (
        _add_read_order(lines_df.filter(F.col("block") == 0))
        .groupBy("path")
        .agg(F.min_by("line_text", "order").alias("header"))
        .withColumn("file_name", file_name(F.col("path"), depth))
    )
    return _attach_headers(lines_df, headers_df, "path", sep).select(*_HEADED_COLUMNS)


def _add_file_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def _add_read_order(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("order", F.monotonically_increasing_id())


def _parse_header_names(sep: str) -> Column:
    fields = F.when(F.col("header") != "", split_fields(F.col("header"), sep))
    return F.transform(fields, lambda field: F.coalesce(field_value(field), F.lit("")))


def _attach_headers(
    lines_df: DataFrame, headers_df: DataFrame, join_key: str, sep: str
) -> DataFrame:
    """Join each line to its file's header, avoiding a shuffle of the lines where possible.

    Headers are long but mostly identical, so the per-file lookup holds a hash (``layout``) instead.
    """
    headers_df = materialize(headers_df.withColumn("layout", F.xxhash64("header")))
    layouts_df = (
        headers_df.select("layout", "header")
        .distinct()
        .withColumn("names", _parse_header_names(sep))
    )
    lines_df = lookup_join(lines_df, headers_df.drop("header"), [join_key])
    return lookup_join(lines_df, layouts_df, ["layout"]).drop("layout")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files into a DataFrame of ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Each file block is numbered by its own task, then offset by the line count of preceding blocks.
    """
    text = spark.read.text(str(path), recursiveFileLookup=True)
    lines_df = materialize(_add_read_order(_add_file_metadata(text)))
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("block"))
    offsets_df = (
        lines_df.groupBy("path", "block")
        .agg(F.count("*").alias("lines"), F.max("order").alias("last"))
        .select(
            "path",
            "block",
            file_name(F.col("path"), folder_depth(spark, str(path))).alias("file_name"),
            (cumulative_lines - F.col("last")).alias("shift"),
        )
    )
    return lookup_join(lines_df, offsets_df, ["path", "block"]).select(
        "file_name", (F.col("order") + F.col("shift")).alias("line_no"), "line_text"
    )


def read_collisions(
    spark: SparkSession, path: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Read the collision records with a valid date in ``year`` from the CSV files at ``path``.

    Lines that do not contain the year are filtered out before parsing.
    """
    lines_df = read_lines_with_headers(spark, path).filter(
        F.col("line_text").contains(f"/{year:04d}")
    )
    records_df = filter_to_year(parse_collision_records(lines_df), year)
    return records_df.select("file_name", "date_text", *ANALYSIS_COLUMNS)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
) -> DataFrame:
    """Read arbitrary CSV files with headers, resolving each file's columns by name.

    Values that cannot be cast to their column's type become null. Without a ``schema``, all
    columns are read, and each is inferred as the narrowest of int, bigint, double and string that
    fits its values across all files. Dates and times remain strings.
    """
    lines_df = read_lines_with_headers(spark, path, sep)
    if schema is None:
        column_types = _infer_column_types(lines_df, sep)
    else:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        column_types = {field.name: field.dataType for field in fields}
    alias_to_name = {f"_field_{i}": name for i, name in enumerate(column_types)}
    return parse_fields(lines_df.filter(is_record()), alias_to_name, sep).select(
        *(
            F.col(alias).try_cast(column_types[name]).alias(name)
            for alias, name in alias_to_name.items()
        )
    )


def _infer_column_types(lines_df: DataFrame, sep: str) -> dict[str, str]:
    has_values = F.col("null_count") < F.col("record_count")
    type_rank = F.array_position(F.lit(list(INFERRED_TYPES)), F.col("inferred_type"))
    widest_type = F.max_by("inferred_type", F.when(has_values, type_rank))
    columns_df = (
        infer_types(lines_df, sep)
        .groupBy("column_name")
        .agg(F.min("position").alias("position"), widest_type.alias("type"))
    )
    columns = collect_bounded(columns_df, MAX_COLUMNS, "CSV columns")
    columns.sort(key=lambda column: (column.position, column.column_name))
    return {column.column_name: column.type or "string" for column in columns}
