"""Tests for large-input code paths: salted joins and running totals across range partitions."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from crashlens.operators import joins, ranking
from crashlens.runtime import create_literal_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key in a third of the rows and null keys in another third."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id) END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 30_000, 2).selectExpr("string(id) AS key", "-id AS value")


def test_small_lookup_table_is_broadcast(skewed, table):
    joined_df = joins.lookup_join(skewed, table, ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(skewed.join(table, "key", "left")))


def test_salted_join_produces_balanced_partitions(skewed, table):
    joined_df = joins.lookup_join(skewed, table, ["key"], limit_bytes=1000)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(skewed.join(table, "key", "left")))
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * min(
        partition_sizes
    )


def test_salted_join_handles_empty_input(skewed, table):
    assert joins.lookup_join(skewed.limit(0), table, ["key"], limit_bytes=0).isEmpty()


@pytest.mark.parametrize("limit_bytes", [0, joins.BROADCAST_LIMIT_BYTES])
def test_key_sets_are_broadcast_only_when_small(spark, limit_bytes):
    keys_df = create_literal_df(spark, zip([7, 3, 3, 500]), "id bigint")
    matched_df = joins.KeySet(keys_df, "id", limit_bytes).pick(spark.range(100))
    assert ("Broadcast" in get_physical_plan(matched_df)) == (limit_bytes > 0)
    assert_same_rows(matched_df, [(3,), (7,)])
    assert (
        joins.KeySet(keys_df.limit(0), "id", limit_bytes)
        .pick(spark.range(100))
        .isEmpty()
    )


def test_size_estimate_includes_string_bytes(spark):
    assert (
        joins.estimate_size_bytes(spark.range(2).select(F.repeat(F.lit("é"), 5000)))
        > 20_000
    )


def test_running_totals_span_range_partitions(spark):
    rng = random.Random(0)
    rows = [(rng.choice("aaab"), i, rng.randrange(-5, 10)) for i in range(600)]
    expected = []
    for group in "ab":
        group_rows = [row for row in reversed(rows) if row[0] == group]
        prefix_sums = list(
            itertools.accumulate((row[2] for row in group_rows), initial=0)
        )
        expected += [
            (*row, prefix_sum, prefix_sums[-1])
            for row, prefix_sum in zip(group_rows, prefix_sums)
        ]
    amounts_df = create_literal_df(spark, rows, "group string, id int, amount bigint")
    totals_df = ranking.add_running_totals(
        amounts_df, [F.desc("id")], ["amount"], ["group"]
    )
    assert_same_rows(totals_df, expected)


def test_tied_counts_share_a_rank(spark):
    counts = [1] * 200 + list(range(1, 60)) + [59]
    ranked_df = ranking.rank_by_count(
        create_literal_df(spark, zip(counts), "n bigint"), "n", "rank"
    )
    assert_same_rows(
        ranked_df, [(n, 1 + sum(other > n for other in counts)) for n in counts]
    )


def test_top_k_applies_group_limit_before_shuffle(skewed):
    plan = get_physical_plan(ranking.top_k_per_group(skewed, ["key"], ["id"], 3))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_latest_per_key_uses_partial_aggregation_before_shuffle(skewed):
    plan = get_physical_plan(ranking.get_latest_per_key(skewed, "key", ["id"]))
    assert "partial_max_by" in plan.partition("Exchange")[2]
