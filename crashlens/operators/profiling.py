"""Column profiling: row, null and distinct counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.statistics import most_frequent, sum_if
from crashlens.operators.counting import stack_levels

Measure = Callable[[Column], Column]


def row_count(_: Column) -> Column:
    """Count all rows, ignoring the column argument."""
    return F.count("*")


def null_count(column: Column) -> Column:
    """Count the nulls in the column."""
    return F.count_if(column.isNull())


def profile(df: DataFrame, columns: Sequence[str], **measures: Measure) -> DataFrame:
    """Return one row per column with ``column_name`` and each measure, in a single aggregation."""
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(measure(df[column]).alias(name) for name, measure in measures.items()),
        )
        for column in columns
    ]
    return df.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``null_count`` of each column."""
    return profile(df, columns, null_count=null_count)


def distinct_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count``, ``null_count`` and exact ``distinct_count`` of each column."""
    return profile(
        df,
        columns,
        row_count=row_count,
        null_count=null_count,
        distinct_count=F.count_distinct,
    )


def grouped_profile(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``distinct_profile`` per group, plus each column's mode and its count."""
    value, count = F.col("level"), F.col("count")
    value_counts = (
        stack_levels(df, columns, by).groupBy(*by, "column_name", "level").count()
    )
    return value_counts.groupBy(*by, "column_name").agg(
        sum_if(count).alias("row_count"),
        sum_if(count, value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
        most_frequent(value, count).alias("top_value"),
        F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
    )
