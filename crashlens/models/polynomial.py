"""Polynomial expansion of a model's input features."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import TypeVar

from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.literals import array_literal
from crashlens.models.encoding import FeatureEncoding, InputFeature
from crashlens.models.settings import DEFAULTS

DEGREE = DEFAULTS.degree

T = TypeVar("T")
Term = tuple[InputFeature, ...]


def term_count(encoding: FeatureEncoding, degree: int = DEGREE) -> int:
    """Return the number of products of 1 to ``degree`` inputs, allowing repetition."""
    return math.comb(len(encoding.inputs) + degree, degree) - 1


def iter_products(factors: Sequence[T], degree: int) -> Iterator[tuple[T, ...]]:
    """Yield all products in slot order: [x, y] gives x, xx, xxx, y, xy, xxy, yy, ..."""
    if degree > 0:
        for position, last in enumerate(factors):
            yield (last,)
            yield from (
                (*rest, last)
                for rest in iter_products(factors[: position + 1], degree - 1)
            )


def get_term_slot(positions: Sequence[T], degree: int) -> T:
    """Return the slot (vector index) of the product of the inputs at ascending ``positions``.

    Positions may be integers or NumPy arrays. There are C(p + d, d) - 1 products of up to d inputs
    that all precede position p.
    """
    slot = -1
    for position, remaining_degree in zip(reversed(positions), range(degree, 0, -1)):
        binomial = 1
        for k in range(1, remaining_degree + 1):
            binomial = binomial * (position + k) // k
        slot = slot + binomial
    return slot


def build_term_lookup(
    spark: SparkSession, encoding: FeatureEncoding, degree: int = DEGREE
) -> DataFrame:
    """Build the ``slot`` to ``term`` name lookup on executors, as it may have millions of rows."""
    # Factors are listed in descending input position; -1 means there are no further factors.
    factors = [f"factor_{index}" for index in range(degree)]
    terms_df = spark.range(len(encoding.inputs)).toDF(factors[0])
    for index in range(1, degree):
        if index == 2:
            terms_df = terms_df.repartition(
                spark.sparkContext.defaultParallelism, *factors[:2]
            )
        next_positions = F.sequence(F.lit(-1), factors[index - 1])
        terms_df = terms_df.withColumn(factors[index], F.explode(next_positions))

    def build_binomial_sql(factor: str, remaining_degree: int) -> str:
        rising_factorial = " * ".join(
            f"({factor} + {k})" for k in range(1, remaining_degree + 1)
        )
        return f"{rising_factorial} div {math.factorial(remaining_degree)}"

    slot = (
        F.expr(" + ".join(map(build_binomial_sql, factors, range(degree, 0, -1)))) - 1
    )
    names = array_literal([factor.name for factor in encoding.inputs], "array<string>")
    term = F.concat_ws(
        " * ", *(F.get(names, F.col(f).cast("int")) for f in reversed(factors))
    )
    return terms_df.select(slot.cast("int").alias("slot"), term.alias("term"))


def term_name(term: Term) -> str:
    """Format a term as text, such as ``hour * hour * month=3``."""
    return " * ".join(factor.name for factor in term)


def input_vector(encoding: FeatureEncoding, name: str) -> Column:
    """Return the input features as an MLlib vector column with size metadata."""
    size_metadata = {"ml_attr": {"num_attrs": len(encoding.inputs)}}
    return array_to_vector(encoding.features()).alias(name, metadata=size_metadata)


def expand(df: DataFrame, encoding: FeatureEncoding, degree: int = DEGREE) -> DataFrame:
    """Add a ``terms`` column containing the polynomial expansion as an MLlib vector.

    The assembler makes the inputs sparse, so only a row's few non-zero products are computed.
    """
    inputs_df = df.select("*", input_vector(encoding, "_inputs"))
    sparse_df = VectorAssembler(inputCols=["_inputs"], outputCol="_sparse").transform(
        inputs_df
    )
    expansion = PolynomialExpansion(
        degree=degree, inputCol="_sparse", outputCol="terms"
    )
    return expansion.transform(sparse_df).drop("_inputs", "_sparse")


def nonzero_terms(
    df: DataFrame, encoding: FeatureEncoding, degree: int = DEGREE
) -> DataFrame:
    """Add the ascending ``slots`` of each row's non-zero terms and their ``term_values``."""
    indices = F.col("terms.indices")
    values = F.col("terms.values")
    dense_slots = F.array_compact(
        F.transform(values, lambda value, i: F.when(value != 0, i))
    )
    dense_values = F.filter(values, lambda value: value != 0)
    return (
        expand(df, encoding, degree)
        .withColumn("terms", F.unwrap_udt("terms"))
        .withColumns(
            {
                "slots": F.coalesce(indices, dense_slots),
                "term_values": F.when(indices.isNull(), dense_values).otherwise(values),
            }
        )
        .drop("terms")
    )


def term_statistics(
    cells: DataFrame, encoding: FeatureEncoding, degree: int = DEGREE
) -> DataFrame:
    """Return the ``term``, ``nonzero_rows``, and weighted ``mean`` and ``sd`` for each ``slot``.

    Each cell represents ``count`` rows with the same ``weight``. Only non-zero values are
    aggregated; zeros are accounted for through the overall totals.
    """
    count = F.col("count")
    weight = F.col("weight")
    value = F.col("term_values")
    row_count, weight_sum, squared_weight_sum = cells.agg(
        F.sum(count), F.sum(count * weight), F.sum(count * weight * weight)
    ).first()
    sums_df = (
        nonzero_terms(cells, encoding, degree)
        .select(count, weight, F.inline(F.arrays_zip("slots", "term_values")))
        .groupBy(F.col("slots").alias("slot"))
        .agg(
            F.sum(count).alias("nonzero_rows"),
            F.sum(count * weight * value).alias("first_moment"),
            F.sum(count * weight * value * value).alias("second_moment"),
            (F.min(value) == F.max(value)).alias("has_one_value"),
        )
    )
    mean = F.col("first_moment") / weight_sum
    squared_deviations = F.greatest(
        F.col("second_moment") - mean * F.col("first_moment"), F.lit(0.0)
    )
    is_constant = F.col("has_one_value") & (F.col("nonzero_rows") == row_count)
    divisor = weight_sum - squared_weight_sum / weight_sum if row_count else None
    sd = F.when(~is_constant, F.sqrt(squared_deviations / divisor))

    return (
        build_term_lookup(cells.sparkSession, encoding, degree)
        .join(sums_df, "slot", "left")
        .select("slot", "term", "nonzero_rows", mean.alias("mean"), sd.alias("sd"))
        .fillna(0, ["nonzero_rows", "mean", "sd"])
    )
