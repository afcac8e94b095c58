"""Statistical formulas as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(value: Column, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if none match."""
    filtered_value = value if condition is None else F.when(condition, value)
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate to the non-null ``value`` with the highest ``count``; ties go to the smallest."""
    candidate = F.when(value.isNotNull(), F.struct(-count, value.alias("value")))
    return F.min(candidate)["value"]


def chi_square_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Compute the upper-tail chi-square p-value, or 1 for zero degrees of freedom.

    Spark SQL has no gamma function, so this calls Commons Math, which is bundled with Spark.
    """
    p_value = F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        degrees_of_freedom / 2.0,
        statistic / 2.0,
    )
    return F.when(degrees_of_freedom > 0, p_value.cast("double")).otherwise(1.0)


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow at a few billion rows."""
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")


def _squared_imbalance(
    n_rows: Column, n_positives: Column, total_rows: Column, total_positives: Column
) -> Column:
    determinant = exact_product(n_positives, total_rows) - exact_product(
        n_rows, total_positives
    )
    return F.try_divide(
        F.pow(determinant.cast("double"), 2),
        exact_product(n_rows, total_rows - n_rows).cast("double"),
    )


def chi_square_2x2(
    n_rows: Column, n_positives: Column, total_rows: Column, total_positives: Column
) -> Column:
    """Compute Pearson's chi-square for subset membership vs. label; 0 if a marginal total is 0."""
    imbalance = _squared_imbalance(n_rows, n_positives, total_rows, total_positives)
    label_margins = exact_product(total_positives, total_rows - total_positives).cast(
        "double"
    )
    return F.coalesce(F.try_divide(imbalance * total_rows, label_margins), F.lit(0.0))


def gini_gain(
    n_rows: Column, n_positives: Column, total_rows: Column, total_positives: Column
) -> Column:
    """Compute the decrease in Gini impurity for a binary split; null if either side is empty."""
    return (
        _squared_imbalance(n_rows, n_positives, total_rows, total_positives)
        * 2
        / F.pow(total_rows, 2)
    )
