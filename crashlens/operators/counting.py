"""Frequency and contingency tables.

All counts use map-side partial aggregation before the shuffle, so a heavily skewed value costs no
more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.ranking import order_by_count_desc, top_k
from crashlens.rules import SEVERITIES
from crashlens.runtime import create_literal_df


def ranked_counts(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the ``limit`` most frequent combinations of ``keys``, counting null as a value."""
    return top_k(df.groupBy(*keys).count(), order_by_count_desc(keys), limit)


def stack_levels(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``level``, keeping ``id_cols``."""
    string_cols = [F.col(name).cast("string").alias(name) for name in columns]
    return df.unpivot(list(id_cols), string_cols, "column_name", "level")


def sum_by(
    df: DataFrame, keys: Sequence[Column | str], measures: Iterable[str]
) -> DataFrame:
    """Group by ``keys`` and sum ``measures``, keeping their column names."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def sum_by_level(
    counts: DataFrame,
    columns: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum ``measures`` for each ``level`` of each of ``columns`` in a single shuffle."""
    unpivoted_df = stack_levels(counts, columns, [*by, *measures])
    return sum_by(unpivoted_df, [*by, "column_name", "level"], measures)


def injury_measures() -> list[Column]:
    """Return aggregate expressions for ``crashes`` and ``injury_crashes``."""
    return [F.count("*").alias("crashes"), F.sum("label").alias("injury_crashes")]


def severity_measures() -> list[Column]:
    """Return aggregate expressions for ``crashes``, ``no_injury``, ``moderate`` and ``serious``."""
    severity = F.col("severity")
    level_counts = (
        F.count_if(severity == level).alias(name) for name, level in SEVERITIES.items()
    )
    return [F.count("*").alias("crashes"), *level_counts]


def grand_total(counts: DataFrame, measure: str) -> Column:
    """Return the sum of ``measure`` over all of ``counts`` as a scalar subquery."""
    return counts.agg(F.sum(measure)).scalar()


def fill_missing_keys(
    df: DataFrame, keys: Iterable[Sequence], schema: str, defaults: Mapping[str, float]
) -> DataFrame:
    """Left-join ``keys`` to a small result so every key appears, filling in ``defaults``."""
    keys_df = create_literal_df(df.sparkSession, keys, schema)
    join_keys = [name for name in keys_df.columns if name in df.columns]
    return keys_df.join(df, join_keys, "left").fillna(dict(defaults))
