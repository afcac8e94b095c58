"""Pearson's chi-square test of independence, for any number of levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.statistics import chi_square_p_value

# Default result for a test with no input rows.
EMPTY_TEST_RESULT = {
    "row_count": 0,
    "levels": 0,
    "statistic": 0,
    "degrees_of_freedom": 0,
    "p_value": 1,
}


def chi_square_tests(
    cells: DataFrame, by: Sequence[str], level: str, outcome: str, count: str = "count"
) -> DataFrame:
    """Test ``level`` and ``outcome`` for independence in each ``by`` group of a contingency table.

    ``cells`` has one row per observed combination. There may be millions of levels, but only a
    few outcomes. The result has ``row_count``, ``levels``, ``statistic``,
    ``degrees_of_freedom``, ``p_value`` to six decimals, and the effect size ``cramers_v``.

    The statistic is n * (sum(observed^2 / (level total * outcome total)) - 1). Empty cells
    contribute nothing, so they are never generated. The sum uses decimal arithmetic because it is
    close to 1, and subtracting 1 in floating point would lose precision.
    """
    observed = F.col(count).cast("decimal(15, 0)")
    level_window = Window.partitionBy(*by, level)
    level_total = F.sum(count).over(level_window).cast("decimal(15, 0)")
    share_of_level = (observed.cast("decimal(22, 7)") / level_total).cast(
        "decimal(22, 21)"
    )
    per_cell = cells.filter(F.col(count) > 0).select(
        *by,
        outcome,
        count,
        (share_of_level * observed).alias("mass"),
        (F.col(outcome) == F.min(outcome).over(level_window)).alias("opens_level"),
    )
    per_outcome = per_cell.groupBy(*by, outcome).agg(
        F.sum(count).alias("outcome_total"),
        (F.sum("mass") / F.sum(count).cast("decimal(15, 0)")).alias("mass"),
        F.count_if("opens_level").alias("levels"),
    )
    per_test = per_outcome.groupBy(*by).agg(
        F.sum("outcome_total").alias("row_count"),
        F.sum("levels").alias("levels"),
        F.count("*").alias("outcomes"),
        F.greatest((F.sum("mass") - 1).cast("double"), F.lit(0.0)).alias("phi_squared"),
    )

    level_dof = F.col("levels") - 1
    outcome_dof = F.col("outcomes") - 1
    dof = level_dof * outcome_dof
    statistic = F.when(dof > 0, F.col("phi_squared") * F.col("row_count")).otherwise(
        0.0
    )
    cramers_v = F.sqrt(F.try_divide("phi_squared", F.least(level_dof, outcome_dof)))
    return per_test.select(
        *by,
        "row_count",
        "levels",
        statistic.alias("statistic"),
        dof.alias("degrees_of_freedom"),
        F.round(chi_square_p_value(statistic, dof), 6).alias("p_value"),
        cramers_v.alias("cramers_v"),
    )
