"""Incremental ingestion of CSV files from a landing folder."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import cleaning, csv_records
from crashlens.operators.counting import sum_by
from crashlens.rules import (
    FACTOR_GROUPS,
    STUDY_YEAR,
    VEHICLE_RULES,
    FactorGroups,
    VehicleRules,
)
from crashlens.runtime import cached, collect_bounded, get_scratch_folder
from crashlens.sources.csv_files import file_name, read_files_with_headers
from crashlens.sources.paths import escape_glob, folder_depth
from crashlens.sources.stored import VersionedTable
from crashlens.streaming.runner import list_batch_files, run_stream

# Maximum number of files per micro-batch when processing a backlog.
MAX_BATCH_FILES = 20_000

_LOG_SCHEMA = (
    "file_name string, record_count bigint, scoped_rows bigint, clean_rows bigint"
)


def watch_deliveries(
    spark: SparkSession,
    path: str,
    year: int = STUDY_YEAR,
    folder: str | None = None,
    every: str | None = None,
    factor_groups: FactorGroups = FACTOR_GROUPS,
    vehicle_rules: VehicleRules = VEHICLE_RULES,
    delivered_name: Callable[[Column], Column] = lambda name: name,
) -> DataFrame:
    """Ingest and clean each new CSV file at ``path`` exactly once, and return the full load log.

    Cleaned records are appended to the ``clean`` table in ``folder``, and per-file row counts to
    ``log``, including for empty files. Restarting with the same folder skips files already loaded.
    Files must arrive atomically, for example by being renamed into place.

    A producer may split a large file into chunks that each repeat the header. ``delivered_name``
    then maps a chunk's name to the original file name, under which it is stored and logged.
    """
    folder = folder or get_scratch_folder(spark, "deliveries")
    clean_table = VersionedTable(spark, f"{folder}/clean")
    log_table = VersionedTable(spark, f"{folder}/log", _LOG_SCHEMA)
    depth = folder_depth(spark, str(path))

    def load_batch(_: DataFrame, batch_id: int) -> None:
        files_df = list_batch_files(spark, folder, batch_id)
        uris = collect_bounded(files_df, MAX_BATCH_FILES, "files in one batch")
        lines_df = read_files_with_headers(
            spark, [escape_glob(unquote(uri)) for (uri,) in uris], depth
        )
        parsed_df = csv_records.parse_collision_records(lines_df).select(
            delivered_name(F.col("file_name")).alias("file_name"),
            csv_records.is_record().alias("is_record"),
            *csv_records.COLLISION_HEADERS,
        )
        names_df = files_df.select(
            delivered_name(file_name(F.col("path"), depth)).alias("file_name")
        )
        with cached(parsed_df):
            clean_df = cleaning.clean(parsed_df, factor_groups, year)
            clean_df = cleaning.classify_vehicles(clean_df, vehicle_rules)
            clean_table.append(
                clean_df.select("file_name", *cleaning.CLEAN_COLUMNS), batch_id
            )
            counts_df = parsed_df.groupBy("file_name").agg(
                F.count_if("is_record").alias("record_count"),
                F.count_if(cleaning.in_scope(year)).alias("scoped_rows"),
                F.count_if(cleaning.is_clean(factor_groups, year)).alias("clean_rows"),
            )
            log_table.append(
                names_df.distinct().join(counts_df, "file_name", "left").fillna(0),
                batch_id,
            )

    reader = spark.readStream.option("maxFilesPerTrigger", MAX_BATCH_FILES)
    stream_df = reader.text(str(path), recursiveFileLookup=True)
    run_stream(spark, stream_df.writeStream.foreachBatch(load_batch), folder, every)
    # A file whose chunks span several batches has one log row per batch, so sum them.
    return sum_by(
        log_table.read(), ["file_name"], ["record_count", "scoped_rows", "clean_rows"]
    )
