"""Holdout splits, random samples and class weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.categories import first_match
from crashlens.runtime import collect_bounded

SEED = 42
TEST_PERCENT = 20
TRAIN, TEST = "train", "test"
MAX_CLASSES = 100


def add_holdout_split(
    df: DataFrame, key: str | None, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add a ``bucket`` from 0 to 99 and a ``split`` that puts the highest buckets in the test set.

    With a ``key``, the bucket is a hash of it, so the assignment is stable across clusters and when
    other rows are added or removed. Without one, the bucket is random and reproducible only with
    the same partitioning; write such a split to storage before reusing it.
    """
    if key is None:
        bucket = F.floor(F.rand(seed) * 100)
    else:
        digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
        bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    split = F.when(F.col("bucket") >= 100 - test_percent, TEST).otherwise(TRAIN)
    return df.withColumn("bucket", bucket.cast("int")).withColumn("split", split)


def sample_by_key(df: DataFrame, key: str, one_in: int, seed: int = SEED) -> DataFrame:
    """Sample rows deterministically with probability 1 / ``one_in`` by hashing the key and seed."""
    return df.filter(F.pmod(F.xxhash64(F.lit(seed), key), one_in) == 0)


def class_counts(df: DataFrame, label_column: str, count: str | None = None) -> dict:
    """Return the row count per class, summing the pre-aggregated ``count`` column if given."""
    size = F.count("*") if count is None else F.sum(count)
    return dict(
        collect_bounded(df.groupBy(label_column).agg(size), MAX_CLASSES, "classes")
    )


def add_class_weights(df: DataFrame, label_column: str, counts: Mapping) -> DataFrame:
    """Add ``class_count`` and an inverse-frequency ``weight`` (total count / class count).

    There are few classes, so an inline lookup replaces a left join and avoids a shuffle.
    A row whose class is not in ``counts`` gets nulls.
    """
    cases = (
        (F.col(label_column).eqNullSafe(value), size) for value, size in counts.items()
    )
    return df.withColumn("class_count", first_match(cases).cast("bigint")).withColumn(
        "weight", sum(counts.values()) / F.col("class_count")
    )
