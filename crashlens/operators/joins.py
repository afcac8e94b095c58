"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from crashlens.functions.literals import map_literal
from crashlens.runtime import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Any key outside the 200 most frequent accounts for less than 0.5% of the rows.
_MAX_HOT_KEYS = 200

# Salt buckets are hash-partitioned, so each partition needs many of them for an even distribution.
_SLICES_PER_PARTITION = 256

# With 250,000 input splits, no task at either merge level reads more than about 500 sketches.
_MERGE_GROUPS = 512

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` as a hash table by scanning its rows."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            text = df[field.name].cast(StringType())
            row_bytes += F.coalesce(F.octet_length(text), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def with_merge_group(rows: DataFrame) -> DataFrame:
    """Add ``_group``, which buckets input splits for the first level of a sketch merge."""
    return rows.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)


def create_lookup_table(
    spark: SparkSession, table: pa.Table, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Convert a local Arrow table to a DataFrame, with a broadcast hint if it is small enough."""
    size_bytes = table.nbytes + len(table) * (
        _ROW_OVERHEAD_BYTES + _FIELD_BYTES * table.num_columns
    )
    return spark.createDataFrame(table).hint(
        "broadcast" if size_bytes <= limit_bytes else "merge"
    )


class KeySet:
    """The distinct values of an integer key, used to filter large tables with a semi join."""

    def __init__(
        self, rows: DataFrame, key: str, limit_bytes: int = BROADCAST_LIMIT_BYTES
    ):
        self.rows = rows
        self.key = key
        self.limit_bytes = limit_bytes

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows with a matching key. A key range filter enables Parquet data skipping."""
        keys_df, in_range = self._measured
        return df.filter(in_range).join(keys_df, self.key, "left_semi")

    @cached_property
    def distinct(self) -> DataFrame:
        """The distinct keys, materialized on first access."""
        return materialize(self.rows.select(self.key).distinct())

    @cached_property
    def _measured(self) -> tuple[DataFrame, Column]:
        key, keys_df = F.col(self.key), self.distinct
        key_count, min_key, max_key = keys_df.agg(
            F.count("*"), F.min(key), F.max(key)
        ).first()
        can_broadcast = (
            key_count * (_ROW_OVERHEAD_BYTES + _FIELD_BYTES) <= self.limit_bytes
        )
        return keys_df.hint("broadcast" if can_broadcast else "merge"), key.between(
            min_key, max_key
        )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left-join ``rows`` to ``lookup_df``, which has one row, or only a few, per join key.

    A lookup table whose estimated size is within the limit is broadcast to avoid shuffling
    ``rows``. A larger one uses a shuffle join, with hot keys salted across partitions.
    """
    return lookup_join_materialized(rows, materialize(lookup_df), keys, limit_bytes)


def lookup_join_materialized(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Run ``lookup_join`` on an already materialized lookup table, which is cheap to read twice."""
    if estimate_size_bytes(lookup_df) <= limit_bytes:
        return rows.join(F.broadcast(lookup_df), list(keys), "left")
    return _salted_join(rows, lookup_df, list(keys))


def _salted_join(rows: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join with hot keys salted, replicating their lookup rows for each salt bucket."""
    key_hash = F.xxhash64(*keys)
    total_rows, frequent_keys = _find_frequent_keys(rows.select(key_hash.alias("key")))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = total_rows / (num_partitions * _SLICES_PER_PARTITION)
    hot_key_buckets = {
        key: math.ceil(count / bucket_size)
        for key, count in frequent_keys
        if count > bucket_size
    }
    num_buckets = F.coalesce(
        F.try_element_at(map_literal(hot_key_buckets, "bigint", "int"), key_hash),
        F.lit(1),
    )

    # Derive the salt from row content so a retried task sends each row to the same partition.
    hashable_cols = (
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    )
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*hashable_cols), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], "left").drop(
        "_salt"
    )


def _find_frequent_keys(keys: DataFrame) -> tuple[int, list[Row]]:
    """Return the row count and the most frequent ``key`` values with their approximate counts."""
    sketch = F.expr("approx_top_k_accumulate(key)").alias("sketch")
    top_keys = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {_MAX_HOT_KEYS})"
    )
    sketches_df = (
        with_merge_group(keys).groupBy("_group").agg(F.count("*").alias("rows"), sketch)
    )
    result = sketches_df.groupBy(F.lit("all")).agg(F.sum("rows"), top_keys).first()
    return result[1:] if result else (0, [])
