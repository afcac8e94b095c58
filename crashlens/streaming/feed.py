"""Streaming jobs that maintain tables from the collision message feed.

Each job stores its checkpoint and tables in ``folder``, processes all available messages and
returns its output table. Rerunning with the same folder resumes from the checkpoint. If ``every``
is set, the job keeps running at that trigger interval instead. Results do not depend on arrival
order, redeliveries, batch sizes or restarts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import parsing
from crashlens.models.logistic import LogisticModel
from crashlens.models.settings import DEFAULTS, Settings
from crashlens.operators import cleaning
from crashlens.operators.amendments import (
    KEY_COLUMN,
    VERSION_COLUMNS,
    IncrementalCounts,
)
from crashlens.operators.counting import sum_by
from crashlens.plans.register import CollisionViews
from crashlens.rules import STUDY_YEAR
from crashlens.runtime import cached, get_scratch_folder
from crashlens.sources.stored import KeyedTable, VersionedTable
from crashlens.sources.tables import read_factor_groups, read_vehicle_rules
from crashlens.streaming.deduplication import deduplicate_stream
from crashlens.streaming.runner import read_feed, run_stream

WINDOW_HOURS = 6
TIMELY_DAYS = 7

_REPORTED = (
    "date_text",
    "time_text",
    "borough",
    "injured",
    "killed",
    "factor",
    "vehicle",
)
_CLEAN_MESSAGE = (
    "message_id",
    "collision_id",
    "published_at",
    "crash_date",
    "borough",
    "factor_group",
    "vehicle_class",
    "day_part",
    "fractional_hour",
    "severity",
)


def stream_clean_messages(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append deduplicated messages to ``clean``, or to ``quarantine`` with a rejection reason."""
    folder = folder or get_scratch_folder(spark, "clean_messages")
    factor_groups = read_factor_groups(spark, data_dir)
    vehicle_rules = read_vehicle_rules(spark, data_dir)
    reason = cleaning.first_violation(
        cleaning.build_validation_rules(factor_groups, year=None)
    )
    clean_table, quarantine_table = (
        VersionedTable(spark, f"{folder}/{n}") for n in ("clean", "quarantine")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            clean_df = cleaning.classify_vehicles(
                cleaning.clean(batch_df, factor_groups, year=None), vehicle_rules
            )
            clean_table.append(clean_df.select(*_CLEAN_MESSAGE), batch_id)
            quarantine_table.append(
                batch_df.withColumn("reason", reason).dropna(subset="reason"), batch_id
            )

    messages_df = deduplicate_stream(read_feed(spark, data_dir))
    run_stream(spark, messages_df.writeStream.foreachBatch(write_batch), folder, every)
    return clean_table.read()


def stream_latest_collisions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each collision's latest version and version count into the ``latest`` table.

    Each micro-batch reads and writes only the collisions it has messages for.
    """
    folder = folder or get_scratch_folder(spark, "latest_collisions")
    table = KeyedTable(spark, f"{folder}/latest", KEY_COLUMN)
    changes_df = (
        deduplicate_stream(
            read_feed(spark, data_dir).select(KEY_COLUMN, *VERSION_COLUMNS, *_REPORTED)
        )
        .groupBy(KEY_COLUMN)
        .agg(
            F.max(F.struct(*VERSION_COLUMNS, *_REPORTED)).alias("latest"),
            F.min("published_at").alias("first_published_at"),
            F.count("*").alias("versions"),
        )
        .select("*", "latest.*")
        .select(
            KEY_COLUMN,
            "message_id",
            "published_at",
            "first_published_at",
            "versions",
            *_REPORTED,
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id)
        table.compact()

    run_stream(
        spark,
        changes_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        every,
    )
    return table.read()


def stream_severity_counts(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts by known borough, day part and severity, regrouping amended crashes."""
    folder = folder or get_scratch_folder(spark, "live_severity_counts")
    keys = ["borough", "day_part", "severity"]
    factor_groups = read_factor_groups(spark, data_dir)
    assign_group = partial(
        cleaning.place_in_cell, keys=keys, factor_groups=factor_groups, year=year
    )
    counts = IncrementalCounts(spark, folder, assign_group)
    feed_df = read_feed(spark, data_dir)
    writer = feed_df.writeStream.foreachBatch(
        lambda batch_df, _: counts.update(batch_df)
    )
    run_stream(spark, writer, folder, every)
    known_borough_df = counts.read().filter(cleaning.has_known_borough())
    return known_borough_df.select(*keys, F.col("new_count").alias("count"))


def stream_day_part_windows(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count crashes per six-hour tumbling window, and those published within a week of its end."""
    date_text = F.col("date_text")
    time_text = F.col("time_text")
    start_hour = F.floor(parsing.extract_hour(time_text) / WINDOW_HOURS) * WINDOW_HOURS
    midnight = F.col("crash_date").cast("timestamp_ntz")
    window_start = midnight + F.make_dt_interval(hours=start_hour.cast("int"))
    deadline = F.col("window_start") + F.make_dt_interval(
        F.lit(TIMELY_DAYS), F.lit(WINDOW_HOURS)
    )
    # Each message emits a timely=0 row, plus a timely=1 row if published before the deadline.
    # After deduplication, a crash counts at most once towards each metric in a window.
    timely_flags = F.sequence(F.lit(0), (F.col("published_at") < deadline).cast("int"))
    events_df = (
        read_feed(spark, data_dir)
        .filter(parsing.is_date(date_text) & parsing.is_time(time_text))
        .withColumn("crash_date", parsing.parse_date(date_text))
        .withColumn("window_start", window_start)
        .select("window_start", KEY_COLUMN, F.explode(timely_flags).alias("timely"))
    )
    window_counts_df = (
        deduplicate_stream(events_df, events_df.columns)
        .groupBy("window_start")
        .agg(
            F.sum(1 - F.col("timely")).alias("crashes"),
            F.sum("timely").alias("timely_crashes"),
        )
    )
    return _run_report_stream(
        window_counts_df, folder or get_scratch_folder(spark, "day_part_windows"), every
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count daily deliveries, distinct messages and messages failing each data quality check."""
    rules = cleaning.build_validation_rules(
        read_factor_groups(spark, data_dir), year=None
    )
    violations = {
        "invalid_dates": ~rules["invalid_date"],
        "invalid_times": ~rules["invalid_time"],
        "null_boroughs": F.isnull("borough"),
        "null_persons": ~rules["null_persons"],
        "null_factors": ~rules["null_factor"],
        "unmapped_factors": rules["null_factor"] & ~rules["unmapped_factor"],
        "null_vehicles": ~rules["null_vehicle"],
    }
    feed_df = read_feed(spark, data_dir).withColumn(
        "published_day", F.to_date("published_at")
    )
    deliveries_df = feed_df.select("published_day", F.lit(1).alias("deliveries"))
    flags = (
        condition.cast("int").alias(name) for name, condition in violations.items()
    )
    messages_df = feed_df.select(
        "message_id", "published_day", F.lit(1).alias("messages"), *flags
    )
    events_df = deliveries_df.unionByName(
        deduplicate_stream(messages_df), allowMissingColumns=True
    )
    daily_counts_df = sum_by(
        events_df, ["published_day"], ["deliveries", "messages", *violations]
    )
    return _run_report_stream(
        daily_counts_df, folder or get_scratch_folder(spark, "quality_monitor"), every
    )


def stream_injury_scores(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    folder: str | None = None,
    every: str | None = None,
    clean_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append each message's injury probability to ``scores``, even if casualty counts are null.

    Scoring uses the logistic regression model saved as ``model`` in ``folder``. The first run
    trains it on the collisions table for ``year``.
    """
    folder = folder or get_scratch_folder(spark, "injury_scores")
    views = CollisionViews(spark, data_dir, clean_folder)
    model_folder = f"{folder}/model"
    if not VersionedTable(spark, model_folder).exists():
        views.experiment(year, settings).regression().save(spark, model_folder)
    model = LogisticModel.load(spark, model_folder)

    feed_df = read_feed(spark, data_dir)
    clean_df = cleaning.clean(
        feed_df, views.factor_groups, year=None, require_persons=False
    )
    scored_df = model.score(cleaning.classify_vehicles(clean_df, views.vehicle_rules))
    deduplicated_df = deduplicate_stream(
        scored_df.select("message_id", KEY_COLUMN, "probability", "prediction")
    )
    table = VersionedTable(spark, f"{folder}/scores")
    run_stream(
        spark, deduplicated_df.writeStream.foreachBatch(table.append), folder, every
    )
    return table.read()


def _run_report_stream(
    totals_df: DataFrame, folder: str, every: str | None
) -> DataFrame:
    """Overwrite ``report`` after each batch with an aggregate of one row per calendar period."""
    report_table = VersionedTable(totals_df.sparkSession, f"{folder}/report")
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        report_table.replace
    )
    run_stream(totals_df.sparkSession, writer, folder, every)
    return report_table.read()
