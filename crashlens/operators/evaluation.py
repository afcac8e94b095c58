"""Evaluation metrics for binary classifiers with a 0/1 ``label``.

Inputs have a ``count`` column that acts as a frequency weight, so identical rows can be
pre-aggregated and scored once. Use a count of 1 for unaggregated rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.statistics import chi_square_p_value, sum_if
from crashlens.operators.counting import sum_by, fill_missing_keys
from crashlens.operators.ranking import add_running_totals
from crashlens.runtime import materialize

CONFUSION_COLUMNS = ("test_rows", "positives", "tp", "fp", "fn", "tn")


def apply_threshold(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Add ``prediction``: 1 where ``probability`` is strictly above the threshold."""
    return scored_df.withColumn(
        "prediction", (F.col("probability") > threshold).cast("int")
    )


def union_model_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-model results that share a schema, adding a ``model`` column."""
    model_dfs = (
        df.select(F.lit(name).alias("model"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, model_dfs)


def compute_confusion_matrix(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``CONFUSION_COLUMNS`` from ``label`` and ``prediction`` in one aggregation."""
    count = F.col("count")
    is_positive = F.col("label") == 1
    predicted_positive = F.col("prediction") == 1
    return scored_df.groupBy(*by).agg(
        sum_if(count).alias("test_rows"),
        sum_if(count, is_positive).alias("positives"),
        sum_if(count, is_positive & predicted_positive).alias("tp"),
        sum_if(count, ~is_positive & predicted_positive).alias("fp"),
        sum_if(count, is_positive & ~predicted_positive).alias("fn"),
        sum_if(count, ~is_positive & ~predicted_positive).alias("tn"),
    )


def with_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add ``accuracy``, ``precision``, ``recall`` and ``f1``; undefined metrics are null."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return confusion_df.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, "test_rows"),
            "precision": precision,
            "recall": recall,
            "f1": F.try_divide(2 * precision * recall, precision + recall),
        }
    )


def balanced_accuracy() -> Column:
    """Return the mean per-class recall of a confusion matrix, or null if a class is absent."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2


def compare_models(scored_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model with its confusion matrix and metrics."""
    return with_metrics(
        union_model_results(
            {name: compute_confusion_matrix(df) for name, df in scored_dfs.items()}
        )
    )


def mcnemar_test(scored_df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Run McNemar's test for a difference in accuracy between two prediction columns.

    Only discordant pairs, where exactly one prediction is correct, contribute to the statistic.
    """
    count = F.col("count")
    first_correct, second_correct = (
        F.col(name) == F.col("label") for name in (first_col, second_col)
    )
    only_first = sum_if(count, first_correct & ~second_correct)
    only_second = sum_if(count, ~first_correct & second_correct)
    chi_square = F.try_divide(
        F.pow(only_first - only_second, 2), only_first + only_second
    )
    statistic = F.zeroifnull(chi_square)
    return scored_df.agg(
        sum_if(count, first_correct & second_correct).alias("both_right"),
        only_first.alias(f"only_{first_col}_right"),
        only_second.alias(f"only_{second_col}_right"),
        sum_if(count, ~first_correct & ~second_correct).alias("both_wrong"),
        statistic.alias("statistic"),
    ).withColumn(
        "p_value", F.round(chi_square_p_value(F.col("statistic"), F.lit(1)), 6)
    )


def weighted_log_loss() -> Column:
    """Return an aggregate expression for the mean log loss, weighted by each row's ``weight``.

    Uses ``log_odds`` because a probability that rounds to 1 would make the loss infinite.
    """
    neg_margin = F.when(F.col("label") == 1, -F.col("log_odds")).otherwise(
        F.col("log_odds")
    )
    loss = F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    sample_weight = F.col("weight") * F.col("count")
    return F.try_divide(F.sum(sample_weight * loss), F.sum(sample_weight))


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix and metrics at each ``threshold_percent`` from 0 to 100.

    Rows are pre-aggregated by the number of thresholds they exceed, so only those counts are
    exploded across the thresholds.
    """
    probability = F.col("probability")
    nearest_percent = F.rint(probability * 100).cast("int")
    thresholds_exceeded = nearest_percent + (probability > nearest_percent / 100).cast(
        "int"
    )
    sweep_df = (
        sum_by(scored_df, ["label", thresholds_exceeded.alias("exceeded")], ["count"])
        .withColumn("threshold_percent", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .withColumn(
            "prediction", (F.col("exceeded") > F.col("threshold_percent")).cast("int")
        )
    )
    confusion_df = fill_missing_keys(
        compute_confusion_matrix(sweep_df, ["threshold_percent"]),
        zip(range(101)),
        "threshold_percent int",
        dict.fromkeys(CONFUSION_COLUMNS, 0),
    )
    return with_metrics(confusion_df)


def _cumulative_counts_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows and positives at each probability, above it and in total."""
    count = F.col("count")
    score_counts = scored_df.groupBy(*by, "probability").agg(
        sum_if(count).alias("count"), sum_if(count, F.col("label") == 1).alias("hits")
    )
    return add_running_totals(
        score_counts, [F.desc("probability")], ["count", "hits"], by
    )


def compute_ranking_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ``roc_auc`` and ``average_precision`` per group, without binning scores."""
    count, positives = F.col("count"), F.col("hits")
    positives_above = F.col("hits_before")
    negatives = count - positives
    u_statistic = F.sum(negatives * (positives_above + positives / 2))
    precision = (positives_above + positives) / (F.col("count_before") + count)
    return (
        _cumulative_counts_by_score(scored_df, by)
        .groupBy(*by)
        .agg(
            sum_if(count).alias("test_rows"),
            sum_if(positives).alias("positives"),
            F.try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
            F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )


def calibration_deciles(
    scored_df: DataFrame, detail_df: DataFrame, key: str
) -> DataFrame:
    """Compare predicted and observed rates per decile, in descending order of probability.

    ``detail_df`` holds the unaggregated rows behind ``scored_df``. They are needed only for the
    probabilities (at most nine) that span a decile boundary, where ties are broken by ``key``.
    """
    score_counts = materialize(_cumulative_counts_by_score(scored_df, []))
    first_decile = F.expr("int(10 * count_before div count_total) + 1")
    last_decile = F.expr("int(10 * (count_before + count - 1) div count_total) + 1")
    interior_scores = score_counts.filter(first_decile == last_decile)
    boundary_scores = score_counts.filter(first_decile != last_decile)

    boundary_rows = detail_df.select(
        key, "probability", "label", F.lit(1).alias("peers")
    ).join(
        F.broadcast(
            boundary_scores.select("probability", "count_before", "count_total")
        ),
        "probability",
    )
    boundary_rows = add_running_totals(
        materialize(boundary_rows), [key], ["peers"], ["probability"]
    )
    boundary_rows = boundary_rows.withColumns(
        {
            "count_before": F.col("count_before") + F.col("peers_before"),
            "count": F.col("peers"),
            "hits": F.col("label"),
        }
    )

    columns = [first_decile.alias("decile"), "probability", "count", "hits"]
    mean = F.sum(F.col("probability") * F.col("count")) / F.sum("count")
    # Clamp the mean to its decile's range so rounding error cannot reorder the deciles.
    mean = F.least(F.greatest(mean, F.min("probability")), F.max("probability"))
    deciles = (
        interior_scores.select(*columns)
        .unionByName(boundary_rows.select(*columns))
        .groupBy("decile")
        .agg(
            F.sum("count").alias("row_count"),
            mean.alias("mean_probability"),
            F.sum("hits").alias("injury_rows"),
        )
    )
    cumulative_injuries = F.sum("injury_rows").over(Window.orderBy("decile"))
    total_injuries = F.sum("injury_rows").over(Window.partitionBy())
    return deciles.withColumns(
        {
            "injury_rate": F.col("injury_rows") / F.col("row_count"),
            "captured_share": F.try_divide(cumulative_injuries, total_injuries),
        }
    )
