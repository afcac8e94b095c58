"""Tests for stored tables, checkpoint directories and bounded collects."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crashlens import runtime
from crashlens.operators.joins import KeySet
from crashlens.sources.stored import KeyedTable, VersionedTable
from tests.comparing import assert_same_rows


def test_appends_accumulate_until_replaced(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "odd name [1]")
    table.append(spark.range(2))
    table.append(spark.range(1, 3))
    snapshot_df = table.read()
    table.replace(spark.range(7, 8))
    assert_same_rows(snapshot_df, zip([0, 1, 1, 2]))
    assert_same_rows(VersionedTable(spark, table.folder).read(), [(7,)])
    assert len(table.superseded()) == 2


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for batch_id in (0, 0, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(1))
    failing_df = spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "task lost").isNull()
    )
    with pytest.raises(Exception, match="task lost"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [(0,)])
    table.replace(spark.range(5, 6))
    assert_same_rows(table.read(), [(5,)])


def test_uncommitted_files_are_ignored(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(1))
    spark.range(3).write.parquet(str(tmp_path / "0000000001-stopped"))
    assert_same_rows(table.read(), [(0,)])
    assert table.superseded() == []


def test_repeated_appends_keep_part_count_bounded(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, max_parts=3)
    for batch_id in range(20):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert len(table.version().parts) <= 7
    assert_same_rows(table.read(), zip(range(20)))


def test_reading_missing_table_requires_schema(spark, tmp_path):
    assert VersionedTable(spark, tmp_path / "none", "id bigint").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path / "none").read()


def test_upserts_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id", max_parts=3)
    expected = {}
    for changes in [
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {},
        {3: "d"},
        {3: "e", 4: "f"},
    ]:
        table.upsert(
            runtime.create_literal_df(spark, changes.items(), "id bigint, text string")
        )
        table.compact()
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert [part.number for part in table.version().parts] == [3, 4]
    assert_same_rows(
        table.lookup(KeySet(spark.range(2, 4), "id"), ["text"]), [(2, None), (3, "e")]
    )


def test_unaffected_partitions_are_not_read_or_rewritten(spark, tmp_path):
    def extract_key_ranges(files):
        return {re.search(r"key_range=(\d+)", file)[1] for file in files}

    table = KeyedTable(spark, tmp_path, "id", max_parts=2)
    keys_df = spark.range(0, 6 * table.RANGE_WIDTH, table.RANGE_WIDTH)
    table.replace(keys_df.withColumn("text", F.lit("old")))
    files_before = set(table.read().inputFiles())

    target_keys_df = keys_df.filter(F.col("id").isin(0, 5 * table.RANGE_WIDTH))
    assert extract_key_ranges(
        table.lookup(KeySet(target_keys_df, "id"), ["text"]).inputFiles()
    ) == {"0", "5"}
    table.upsert(target_keys_df.withColumn("text", F.lit("new")))
    table.compact()
    assert len(table.version().parts) == 6
    assert extract_key_ranges(files_before ^ set(table.read().inputFiles())) == {
        "0",
        "5",
    }
    assert [row.text for row in sorted(table.read().collect())] == [
        "new",
        *["old"] * 4,
        "new",
    ]


def test_checkpoints_are_written_to_shared_folder(spark):
    shared_dir = Path(runtime.get_shared_folder(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    assert runtime.materialize(spark.range(3)).count() == 3
    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.glob("rdd-*")) - checkpoints_before
    )


def test_cluster_requires_checkpoint_dir_config():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_defaults_to_stable_shared_folder():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: (
            f"{checkpoint_dirs[0]}/1234" if checkpoint_dirs else None
        ),
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/w/"}
    )
    assert [runtime.get_shared_folder(session) for _ in range(2)] == [
        "file:/w/crashlens"
    ] * 2


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 4 things"):
        runtime.collect_bounded(spark.range(5), 4, "things")
