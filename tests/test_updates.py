"""Test that batch and streaming results are independent of batch boundaries and restarts."""

import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crashlens.models.logistic import LogisticModel
from crashlens.plans import updates, updates_sql
from crashlens.plans.deliveries_sql import WITH_DELIVERY_STAGES
from crashlens.plans.register_sql import stages
from crashlens.sources.stored import KeyedTable, VersionedTable
from crashlens.streaming import feed, feed_sql
from crashlens.streaming.csv_folder import watch_deliveries
from crashlens.streaming.deduplication import deduplicate_stream
from tests import brute_force, datasets
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture
def stop_at_write(monkeypatch):
    """Return a job runner that injects a failure just before or after the nth table write."""
    original_write = VersionedTable._write

    def run_with_failure(job, write_number, after):
        write_counter = itertools.count(1)

        def failing_write(*args, **kwargs):
            should_fail = next(write_counter) == write_number
            if after or not should_fail:
                original_write(*args, **kwargs)
            if should_fail:
                raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(VersionedTable, "_write", failing_write)
            job()

    return run_with_failure


@pytest.fixture
def in_three_deliveries(spark, odd_dir, tmp_path, stop_at_write):
    """Return a job runner that delivers the edge-case feed in three batches with two failures."""
    collisions = pq.read_table(f"{odd_dir}/collisions.parquet").to_pylist()
    data_dir = datasets.write_tables(
        tmp_path, collisions=collisions, collision_feed=None
    )
    input_dir = Path(data_dir, "collision_feed.parquet")
    input_dir.mkdir()
    messages = pq.read_table(f"{odd_dir}/collision_feed.parquet")

    def run_incrementally(job):
        def run_once():
            return job(spark, data_dir, folder=str(tmp_path / "job"))

        pq.write_table(messages[:150], input_dir / "0.parquet")
        run_once()
        pq.write_table(messages[150:300], input_dir / "1.parquet")
        stop_at_write(run_once, 1, after=False)
        stop_at_write(run_once, 1, after=True)
        pq.write_table(messages[300:], input_dir / "2.parquet")
        run_once()
        return run_once()

    return run_incrementally


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (updates.merge_amendments, updates_sql.MERGE_AMENDMENTS),
        (updates.refresh_severity_counts, updates_sql.REFRESH_SEVERITY_COUNTS),
        (feed.stream_latest_collisions, feed_sql.STREAM_LATEST_COLLISIONS),
        (feed.stream_severity_counts, feed_sql.STREAM_SEVERITY_COUNTS),
        (feed.stream_day_part_windows, feed_sql.STREAM_DAY_PART_WINDOWS),
        (feed.stream_quality_monitor, feed_sql.STREAM_QUALITY_MONITOR),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_are_independent_of_batching_and_restarts(
    in_three_deliveries, odd_dir, job, sql
):
    assert_matches_sql(in_three_deliveries(job), odd_dir, sql)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (updates.merge_amendments, updates_sql.MERGE_AMENDMENTS),
        (updates.refresh_severity_counts, updates_sql.REFRESH_SEVERITY_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_incremental_update_does_not_rescan_collisions(
    spark, odd_dir, tmp_path, job, sql
):
    collisions = pq.read_table(f"{odd_dir}/collisions.parquet").to_pylist()
    data_dir = datasets.write_tables(tmp_path, collisions=collisions)
    job_dir = tmp_path / "job"
    job(spark, data_dir, folder=job_dir)
    datasets.write_edge_case_tables(tmp_path)
    # Deliberately corrupt the collisions table so that any further scan fails.
    (tmp_path / "collisions.parquet").write_text("not Parquet")
    assert_matches_sql(job(spark, data_dir, folder=job_dir), odd_dir, sql)


def test_each_message_is_cleaned_or_quarantined_once(
    spark, in_three_deliveries, odd_dir, tmp_path
):
    clean_df = in_three_deliveries(feed.stream_clean_messages)
    assert_matches_sql(clean_df, odd_dir, feed_sql.STREAM_CLEAN_MESSAGES)
    quarantined_df = VersionedTable(spark, tmp_path / "job" / "quarantine").read()
    processed_ids_df = clean_df.select("message_id").union(
        quarantined_df.select("message_id")
    )
    assert_matches_sql(
        processed_ids_df, odd_dir, "SELECT DISTINCT message_id FROM collision_feed"
    )


def test_each_valid_message_is_scored_once(
    spark, in_three_deliveries, odd_dir, tmp_path
):
    scores_df = in_three_deliveries(feed.stream_injury_scores)
    valid_df = run_sql(
        odd_dir,
        f"""WITH {stages("collision_feed")} SELECT DISTINCT * FROM categorized
        WHERE hour IS NOT NULL AND vehicle IS NOT NULL AND factor_group IS NOT NULL""",
    ).to_pandas()
    assert valid_df["injured"].isna().any()
    train_df, _ = brute_force.split_train_test(brute_force.load_weighted_stage(odd_dir))
    probs = (
        brute_force.ReferenceLogisticRegression(train_df)
        .probabilities(valid_df)[:, 1]
        .tolist()
    )
    preds = [int(prob > 0.48) for prob in probs]
    assert_same_rows(
        scores_df, zip(valid_df.message_id, valid_df.collision_id, probs, preds), 1e-5
    )
    assert VersionedTable(spark, tmp_path / "job" / "model").last_number() == 0
    assert LogisticModel.load(spark, tmp_path / "job" / "model").classes == [0, 1]


def test_state_is_checkpointed_without_changing_session_config(
    spark, small_dir, tmp_path
):
    original_conf = spark.conf.getAll
    feed.stream_latest_collisions(spark, small_dir, str(tmp_path))
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_running_stream_ingests_new_files_until_stopped(spark, tmp_path):
    data_dir = datasets.write_tables(tmp_path, collision_feed=None)
    input_dir = tmp_path / "collision_feed.parquet"
    input_dir.mkdir()
    table = KeyedTable(spark, tmp_path / "job" / "latest", "collision_id")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            feed.stream_latest_collisions,
            spark,
            data_dir,
            str(tmp_path / "job"),
            "1 second",
        )
        try:
            for batch_id, day in enumerate((5, 2)):
                message = datasets.make_message(batch_id, 1, day, injured=day)
                pq.write_table(
                    datasets.make_arrow_table("collision_feed", [message]),
                    input_dir / "_new",
                )
                (input_dir / "_new").rename(input_dir / f"{batch_id}.parquet")
                deadline = time.monotonic() + 120
                while table.last_number() < batch_id:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result().select("injured", "versions"), [(5, 2)])


def test_deduplication_preserves_distinct_large_ids(spark):
    messages_df = spark.range(30_000).selectExpr(f"{2**62} + id % 3 AS message_id")
    assert_same_rows(deduplicate_stream(messages_df), zip(range(2**62, 2**62 + 3)))


def test_each_csv_file_is_loaded_once(spark, odd_dir, tmp_path, stop_at_write):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    first_file, second_file, *remaining_files = datasets.make_edge_case_files().items()
    assert watch_deliveries(spark, input_dir, folder=job_dir).isEmpty()
    datasets.write_files(input_dir, dict([first_file]))
    assert watch_deliveries(spark, input_dir, folder=job_dir).count() == 1
    datasets.write_files(input_dir, dict([second_file]))
    stop_at_write(
        lambda: watch_deliveries(spark, input_dir, folder=job_dir), 1, after=True
    )
    datasets.write_files(input_dir, dict(remaining_files))
    log_df = watch_deliveries(spark, input_dir, folder=job_dir)

    log_sql = f"""{WITH_DELIVERY_STAGES}
        SELECT file_name,
            (SELECT count(*) FROM lines WHERE file_name = h.file_name AND line_text <> header)
                AS record_count,
            (SELECT count(*) FROM scoped WHERE file_name = h.file_name) AS scoped_rows,
            (SELECT count(*) FROM clean WHERE file_name = h.file_name) AS clean_rows
        FROM headers h"""
    assert_matches_sql(log_df, odd_dir, log_sql)
    clean_df = VersionedTable(spark, f"{job_dir}/clean").read()
    clean_sql = (
        f"{WITH_DELIVERY_STAGES} SELECT {', '.join(clean_df.columns)} FROM clean"
    )
    assert_matches_sql(clean_df, odd_dir, clean_sql)


def test_ingestion_log_has_one_row_per_source_file(spark, tmp_path):
    lines = datasets.to_csv_lines([datasets.record()])
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    strip_part_suffix = partial(F.substring_index, delim="#", count=1)
    for files in ({"a.csv#1": lines, "a.csv#2": lines, "b [1].csv": []}, {"c.csv": []}):
        path = datasets.write_files(input_dir, files)
        watch_deliveries(spark, path, folder=job_dir, delivered_name=strip_part_suffix)
    log_df, clean_df = (
        VersionedTable(spark, f"{job_dir}/{name}").read() for name in ("log", "clean")
    )
    assert_same_rows(
        log_df, [("a.csv", 2, 2, 2), ("b [1].csv", 0, 0, 0), ("c.csv", 0, 0, 0)]
    )
    assert_same_rows(clean_df.select("file_name"), [("a.csv",)] * 2)


def test_files_are_loaded_once_after_file_source_log_compaction(spark, tmp_path):
    lines = datasets.to_csv_lines([datasets.record()])
    job_dir = str(tmp_path / "job")
    spark.conf.set("spark.sql.streaming.fileSource.log.compactInterval", 2)
    try:
        for name in "abc":
            path = datasets.write_files(tmp_path / "inbox", {name: lines})
            log_df = watch_deliveries(spark, path, folder=job_dir)
    finally:
        spark.conf.unset("spark.sql.streaming.fileSource.log.compactInterval")
    assert_same_rows(log_df, [(name, 1, 1, 1) for name in "abc"])
