"""Sketches and histograms whose size does not grow with the row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.counting import stack_levels
from crashlens.operators.joins import with_merge_group
from crashlens.operators.profiling import null_count, profile

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_REGISTER_BITS = 14

# Tracking this many items per reportable item keeps the count error below a fifth of the threshold.
_TRACKED_ITEMS_MULTIPLIER = 20


def distinct_sketch(*columns: Column) -> Column:
    """Aggregate ``columns`` into a mergeable HyperLogLog sketch, skipping rows with any null.

    Values are hashed first, because the sketch supports few types and ignores empty strings.
    """
    all_non_null = F.lit(True)
    for column in columns:
        all_non_null &= column.isNotNull()
    return F.hll_sketch_agg(F.when(all_non_null, F.xxhash64(*columns)), _REGISTER_BITS)


def estimate_column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``distinct_estimate`` and exact ``row_count`` and ``null_count``."""
    summaries = (
        F.struct(
            F.count("*").alias("rows"),
            null_count(df[name]).alias("nulls"),
            distinct_sketch(df[name]).alias("sketch"),
        ).alias(name)
        for name in columns
    )
    return profile(
        with_merge_group(df).groupBy("_group").agg(*summaries),
        columns,
        row_count=lambda summary: F.zeroifnull(F.sum(summary["rows"])),
        null_count=lambda summary: F.zeroifnull(F.sum(summary["nulls"])),
        distinct_estimate=lambda summary: F.hll_sketch_estimate(
            F.hll_union_agg(summary["sketch"])
        ),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values estimated to occur in at least ``min_share`` of a column's non-null rows.

    Each task keeps one fixed-size sketch per column, which avoids shuffling the long tail of rare
    values. The sketches are merged in two stages.
    """
    k = math.ceil(1 / min_share)
    max_tracked = k * _TRACKED_ITEMS_MULTIPLIER
    sketch = F.expr(f"approx_top_k_accumulate(level, {max_tracked})")
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        with_merge_group(stack_levels(df, columns).filter(F.isnotnull("level")))
        .groupBy("column_name", "_group")
        .agg(F.count("*").alias("value_rows"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("value_rows").alias("value_rows"), top_items.alias("candidates"))
        .select("column_name", "value_rows", F.inline("candidates"))
        .filter(F.col("count") >= F.col("value_rows") * min_share)
        .select(
            "column_name",
            F.col("item").alias("raw_value"),
            "value_rows",
            F.col("count").alias("count_estimate"),
        )
    )


def compute_quantile_cuts(
    df: DataFrame, by: Sequence[str], column: str, bins: int
) -> DataFrame:
    """Return the ``bins - 1`` cut points that split each group into equal-frequency bins.

    Intended for a low-cardinality ``column``, such as minute of day. Its histogram is then
    smaller than a quantile sketch would be, and the cut points are exact.
    """
    group_window = Window.partitionBy(*by)
    histogram = df.groupBy(*by, column).count()
    histogram = histogram.withColumns(
        {
            "row_count": F.sum("count").over(group_window),
            "at_or_below": F.sum("count").over(group_window.orderBy(column)),
        }
    )
    first_cut = F.expr(f"int((at_or_below - count) * {bins} div row_count) + 1")
    last_cut = F.expr(f"least(int(at_or_below * {bins} div row_count), {bins - 1})")
    return histogram.filter(first_cut <= last_cut).select(
        *by,
        F.explode(F.sequence(first_cut, last_cut)).alias("cut_no"),
        "row_count",
        F.col(column).alias("cut_point"),
    )
