"""Univariate feature screening: measure each input's association with the label."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.literals import map_literal
from crashlens.functions.statistics import gini_gain
from crashlens.models.encoding import CATEGORICAL_FEATURES, FEATURES, index_levels
from crashlens.operators.counting import grand_total, sum_by_level
from crashlens.operators.independence import chi_square_tests
from crashlens.operators.ranking import top_k_per_group
from crashlens.runtime import materialize


def input_histograms(clean_df: DataFrame) -> DataFrame:
    """Count rows (``count``) and positive labels (``hits``) by ``slot``, ``feature`` and ``value``.

    Rows are counted by the levels of each column, without building a feature vector: an indicator
    is 1 for rows with its level and 0 for all others.
    """
    numeric_cols = [name for name in FEATURES if name not in CATEGORICAL_FEATURES]
    marginals_df = clean_df.groupingSets(
        [CATEGORICAL_FEATURES, numeric_cols], *FEATURES
    ).agg(F.count("*").alias("count"), F.sum("label").alias("hits"))
    levels_df = materialize(
        sum_by_level(marginals_df, FEATURES, ["count", "hits"]).filter(
            F.isnotnull("level")
        )
    )
    is_numeric = F.col("column_name").isin(numeric_cols)
    feature = F.concat_ws("=", "column_name", F.when(~is_numeric, F.col("level")))
    value = F.when(is_numeric, F.col("level").cast("double")).otherwise(1.0)
    observed_df = _with_slots(levels_df).withColumns(
        {"feature": feature, "value": value}
    )
    first_feature_df = levels_df.filter(F.col("column_name") == FEATURES[0])
    indicator_zeros_df = observed_df.filter(~is_numeric).withColumns(
        {
            "value": F.lit(0.0),
            "count": grand_total(first_feature_df, "count") - F.col("count"),
            "hits": grand_total(first_feature_df, "hits") - F.col("hits"),
        }
    )
    return observed_df.union(indicator_zeros_df).drop("column_name", "level")


def _with_slots(levels_df: DataFrame) -> DataFrame:
    """Keep the levels that map to an input and add its ``slot``, without collecting the levels."""
    cardinalities = dict(levels_df.groupBy("column_name").count().collect())
    widths = {
        name: (
            max(cardinalities.get(name, 0) - 1, 0)
            if name in CATEGORICAL_FEATURES
            else 1
        )
        for name in FEATURES
    }
    starts = dict(zip(FEATURES, accumulate(widths.values(), initial=0)))
    column = F.col("column_name")
    start, width = (
        map_literal(by_name, "string", "int")[column] for by_name in (starts, widths)
    )
    is_categorical = column.isin(*CATEGORICAL_FEATURES)
    numeric_df = levels_df.filter(~is_categorical).withColumn("level_index", F.lit(0))
    indexed_df = index_levels(levels_df.filter(is_categorical)).union(numeric_df)
    slot = (start + F.col("level_index")).alias("slot")
    return indexed_df.filter(F.col("level_index") < width).select(
        *levels_df.columns, slot
    )


def chi_square_by_input(clean_df: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test of each input against the label.

    Numeric inputs are treated as categorical.
    """
    count, positives = F.col("count"), F.col("hits")
    contingency_df = input_histograms(clean_df).select(
        "slot",
        "feature",
        "value",
        F.posexplode(F.array(count - positives, positives)).alias("label", "count"),
    )
    return chi_square_tests(
        contingency_df, ["slot", "feature"], "value", "label"
    ).select(
        "slot",
        "feature",
        "statistic",
        F.col("degrees_of_freedom").cast("int"),
        "p_value",
    )


def best_split_by_input(clean_df: DataFrame) -> DataFrame:
    """Find the threshold with the highest Gini gain for each input, taking the lowest on ties.

    Each window partition holds one input's distinct values, at most one per minute of the day.
    """
    slot_window = Window.partitionBy("slot")
    cumulative_window = slot_window.orderBy("value")
    split_counts = {
        "left_rows": F.sum("count").over(cumulative_window),
        "left_injury_rows": F.sum("hits").over(cumulative_window),
        "all_rows": F.sum("count").over(slot_window),
        "all_injury_rows": F.sum("hits").over(slot_window),
    }
    candidates_df = (
        input_histograms(clean_df)
        .withColumns(split_counts)
        .filter(F.col("left_rows") < F.col("all_rows"))
        .withColumns(
            {"threshold": F.col("value"), "gain": gini_gain(*map(F.col, split_counts))}
        )
    )
    return top_k_per_group(
        candidates_df, ["slot"], [F.desc("gain"), "threshold"], 1
    ).select("slot", "feature", "threshold", "gain", "left_rows", "left_injury_rows")
