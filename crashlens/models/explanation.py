"""Exact Shapley values for the logistic regression's log-odds.

The value of a feature coalition is the mean log-odds over the training rows, with those features
set to the explained row's values. For a single term, this is the product of the row's factors in
the coalition and the training mean of the other factors. Each Shapley value is therefore a
polynomial in the row's features and is scored like the model, with no cross join to training data.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Set
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.models import polynomial
from crashlens.models.logistic import LogisticModel
from crashlens.models.scorecard import add_linear_scores

BASE_LOG_ODDS_COLUMN = "base_log_odds"


def add_shapley_values(
    df: DataFrame,
    model: LogisticModel,
    train_df: DataFrame,
    effect_by_column: Mapping[str, str],
) -> DataFrame:
    """Add ``base_log_odds`` and one Shapley value column per effect, summing to the row's log-odds.

    ``effect_by_column`` maps feature columns to effect names; columns with the same effect are
    treated as one feature group. ``train_df`` holds the aggregated cells that the binary ``model``
    was fitted on. If either class is missing from them, all added columns are null.
    """
    effects = list(dict.fromkeys(effect_by_column.values()))
    if not model.coefficients:
        return df.withColumns(
            dict.fromkeys([BASE_LOG_ODDS_COLUMN, *effects], F.lit(None).cast("double"))
        )

    means = _term_means(train_df, model)
    degree = model.settings.degree
    effect_by_input = [
        effect_by_column[feature.column] for feature in model.encoding.inputs
    ]
    base_value = model.intercept
    coefs_by_term = defaultdict(Counter)
    for term, coefficient in zip(model.terms, model.coefficients[0]):
        base_value += coefficient * means[polynomial.get_term_slot(term, degree)]
        for coalition, weights in _coalitions(
            {effect_by_input[index] for index in term}
        ):
            included = tuple(
                index for index in term if effect_by_input[index] in coalition
            )
            excluded = [
                index for index in term if effect_by_input[index] not in coalition
            ]
            value = coefficient * means[polynomial.get_term_slot(excluded, degree)]
            coefs_by_term[included].update(
                {effect: weight * value for effect, weight in weights.items()}
            )

    coefs_by_effect = {
        effect: [float(c[effect]) for c in coefs_by_term.values()] for effect in effects
    }
    base_df = df.withColumn(BASE_LOG_ODDS_COLUMN, F.lit(base_value))
    return add_linear_scores(
        base_df, model.encoding, list(coefs_by_term), coefs_by_effect
    )


def _coalitions(
    players: Set[str],
) -> Iterator[tuple[tuple[str, ...], dict[str, float]]]:
    """Yield each coalition with the signed weight of its value in each player's Shapley value."""
    n = len(players)

    def shapley_weight(n_predecessors: int) -> float:
        return 1 / (n * math.comb(n - 1, n_predecessors))

    for size in range(n + 1):
        for coalition in combinations(sorted(players), size):
            member_weights = {player: shapley_weight(size - 1) for player in coalition}
            nonmember_weights = {
                player: -shapley_weight(size)
                for player in players - member_weights.keys()
            }
            yield coalition, member_weights | nonmember_weights


def _term_means(train_df: DataFrame, model: LogisticModel) -> dict[int, float]:
    """Collect unweighted term means by slot (-1 is the constant term); bounded by model size."""
    terms_df = polynomial.nonzero_terms(train_df, model.encoding, model.settings.degree)
    slots = F.array_prepend("slots", -1)
    values = F.array_prepend("term_values", 1.0)
    sums = dict(
        terms_df.select(
            "count", F.inline(F.arrays_zip(slots.alias("slot"), values.alias("value")))
        )
        .groupBy("slot")
        .agg(F.sum(F.col("count") * F.col("value")))
        .collect()
    )
    return defaultdict(float, {slot: total / sums[-1] for slot, total in sums.items()})
