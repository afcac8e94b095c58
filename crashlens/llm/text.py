"""Column expressions shared by the corpus operators: tokenization, row keys and fold assignment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import lookup_join

_CONTROL_SPACES = "\t\n\v\f\r"


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null text."""
    normalized = F.coalesce(text, F.lit(""))
    # Literal replacements and a single-character split are several times faster than a regex.
    for character in _CONTROL_SPACES:
        normalized = F.replace(normalized, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def row_key() -> Column:
    """Return a composite key of ``doc_id`` and a text hash, since IDs may be null or duplicated.

    Structs compare null fields as equal, so joins on this key are null-safe.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each row of ``docs`` into a ``document`` struct and left join ``results`` to it.

    ``results`` must be unique on ``row_key``. The struct prevents name collisions between its
    columns and those of ``docs``.
    """
    packed = docs.select(F.struct("*").alias("document"), row_key().alias("row_key"))
    return lookup_join(packed, results, ["row_key"])
