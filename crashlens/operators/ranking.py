"""Ranking operators that avoid shuffling a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.joins import lookup_join
from crashlens.runtime import materialize

Order = Sequence[Column | str]


def order_by_count_desc(keys: Sequence[str], count: str = "count") -> Order:
    """Return a sort order of count descending, then keys ascending with nulls first."""
    return [F.desc(count), *keys]


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``.

    Each partition keeps its local top ``k``, so the window only processes the final ``k`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``position``.

    Spark also applies the limit map-side, so a skewed group shuffles only ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def get_latest_per_key(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the highest version. Aggregates before the shuffle too."""
    payload = F.struct(*(name for name in df.columns if name != key))
    latest = F.max_by(payload, F.struct(*version_columns)).alias("latest")
    return df.groupBy(key).agg(latest).select(key, "latest.*")


def add_running_totals(
    df: DataFrame, order: Order, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<measure>_before`` and ``<measure>_total`` for each of ``measures``.

    These sum the measure over the preceding rows and over all rows of the ``by`` group; ``order``
    must have no ties. The data is range-partitioned, and each partition's running total is
    computed locally and offset by the totals of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*by)
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    window = Window.partitionBy("_range", *by).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    range_sums = partitioned_df.groupBy("_range", *by).agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    offsets = range_sums.select(
        "_range",
        *by,
        *(
            F.zeroifnull(F.sum(m).over(offset_window)).alias(f"{m}_before")
            for m in measures
        ),
        *(F.sum(m).over(group_window).alias(f"{m}_total") for m in measures),
    )
    prefix_sums = {
        f"{m}_before": F.col(f"{m}_before") + F.sum(m).over(window) - F.col(m)
        for m in measures
    }
    return (
        partitioned_df.join(offsets, ["_range", *by])
        .withColumns(prefix_sums)
        .drop("_range")
    )


def add_row_numbers(df: DataFrame, order: Order) -> DataFrame:
    """Add a 1-based ``position``, computed in parallel; ``order`` must have no ties."""
    totals_df = add_running_totals(df.withColumn("_rows", F.lit(1)), order, ["_rows"])
    return totals_df.select(
        (F.col("_rows_before") + 1).cast("int").alias("position"), *df.columns
    )


def rank_by_count(df: DataFrame, count: str, rank_column: str) -> DataFrame:
    """Add ``rank_column``, defined as 1 plus the number of rows with a higher ``count``.

    Only the distinct counts are sorted, and their cardinality is low even for large tables.
    """
    histogram = df.groupBy(count).agg(F.count("*").alias("peers"))
    ranks = add_running_totals(histogram, [F.desc(count)], ["peers"])
    ranks = ranks.select(count, (F.col("peers_before") + 1).alias(rank_column))
    return lookup_join(df, ranks, [count]).select(*df.columns, rank_column)
