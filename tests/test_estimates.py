"""Test that estimates match the exact results within their documented error bounds."""

import math
import re

import pytest
from pyspark.sql import functions as F

from crashlens.operators import sketches
from crashlens.plans import estimates
from crashlens.plans.register_sql import WITH_STAGES, unpivot_sql
from crashlens.sources.stored import VersionedTable
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows, run_sql

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium", "odd", "empty"], indirect=True
)


def query_exact_rows(data_dir, query):
    return collect_rows(run_sql(data_dir, f"{WITH_STAGES} {query}"))


@parametrize_datasets
def test_distinct_profile(spark, data_dir):
    profile = collect_rows(estimates.approx_distinct_profile(spark, data_dir))
    assert len(profile) == 15
    for column, *counts, estimate in profile:
        query = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM collisions"
        ((*exact_counts, distinct_count),) = query_exact_rows(data_dir, query)
        assert counts == exact_counts
        assert estimate == pytest.approx(distinct_count, rel=0.05)


@parametrize_datasets
def test_frequent_values(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_frequent_values(spark, data_dir))
    }
    query = f"""
        SELECT column_name, level, count(*), (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT
        FROM {unpivot_sql("collisions", ["factor", "vehicle", "street"])}
        WHERE level IS NOT NULL GROUP BY column_name, level"""
    for column, value, count, total in query_exact_rows(data_dir, query):
        if (column, value) in actual:
            assert count >= total / 1000
            assert actual.pop((column, value)) == (
                total,
                pytest.approx(count, abs=total / 1000),
            )
        else:
            assert count <= total / 500
    assert not actual


def test_frequent_values_are_not_evicted_by_many_rare_values(spark):
    text_col = F.expr(
        "CASE WHEN id < 610 THEN 'early' WHEN id < 900 THEN 'few' ELSE string(id) END"
    )
    df = spark.range(300_000, numPartitions=2).select(text_col.alias("text"))
    ((_, value, _, estimate),) = collect_rows(
        sketches.find_frequent_values(df, ["text"], 0.0015)
    )
    assert value == "early" and abs(estimate - 610) <= 300


def test_sketches_from_many_partitions_are_merged_in_two_stages(spark):
    text_col = F.expr("CASE id % 450 WHEN 0 THEN 'often' ELSE string(id) END").alias(
        "text"
    )
    df = spark.range(450_000, numPartitions=600).select(text_col)
    frequent_df = sketches.find_frequent_values(df, ["text"], 0.0015)
    profile_df = sketches.estimate_column_profile(df, ["text"])
    for result_df in (frequent_df, profile_df):
        last_exchange, first_exchange = re.findall(
            r"Exchange (.*)", get_physical_plan(result_df)
        )
        assert "_group" in first_exchange and "_group" not in last_exchange
    assert collect_rows(frequent_df) == [
        ("text", "often", 450_000, pytest.approx(1000, abs=450))
    ]
    assert collect_rows(profile_df) == [
        ("text", 450_000, 0, pytest.approx(449_001, rel=0.05))
    ]


@parametrize_datasets
def test_distinct_sites(spark, data_dir, tmp_path):
    query = """
        SELECT borough, strftime(crash_date, '%Y-%m') AS period, count(*),
            count(DISTINCT (street, cross_street))
        FROM categorized WHERE street IS NOT NULL AND cross_street IS NOT NULL
        GROUP BY CUBE (borough, period) HAVING count(*) > 0"""
    expected = {
        (borough, period): (crash_count, pytest.approx(site_count, rel=0.05))
        for borough, period, crash_count, site_count in query_exact_rows(
            data_dir, query
        )
    }
    actual = collect_rows(estimates.approx_distinct_sites(spark, data_dir, tmp_path))
    assert {row[:2]: row[2:] for row in actual} == expected
    assert VersionedTable(spark, tmp_path).read().count() == sum(
        None not in key for key in expected
    )


@parametrize_datasets
def test_sampled_estimates(spark, data_dir):
    rows = collect_rows(estimates.sampled_severity_estimates(spark, data_dir))
    assert_same_rows(estimates.sampled_severity_estimates(spark, data_dir), rows)
    assert all(row[3:] == (10 * row[2], math.sqrt(90 * row[2])) for row in rows)
    sample_counts = {row[:2]: row[2] for row in rows} | {
        (None, None): sum(row[2] for row in rows)
    }
    query = """
        SELECT factor_group, severity, count(*) FROM clean
        GROUP BY GROUPING SETS ((factor_group, severity), ())"""
    for *group_key, count in query_exact_rows(data_dir, query):
        sample_count = sample_counts.pop(tuple(group_key), 0)
        assert (
            sample_count <= count
            and abs(10 * sample_count - count) <= 15 * math.sqrt(count) + 30
        )
    assert not sample_counts
