"""Score linear models over polynomial terms without building feature vectors.

Given a row's categorical levels, thousands of terms reduce to a small polynomial in the numeric
inputs. A scorecard stores that polynomial for every level combination, so scoring takes one
broadcast join and a few multiplications.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.models.encoding import FeatureEncoding
from crashlens.operators.joins import create_lookup_table

MAX_SCORECARD_ROWS = 200_000

# A score name and the numeric columns that a coefficient is multiplied by.
Monomial = tuple[str, tuple[str, ...]]

# Maps each monomial to its coefficients, keyed by the input positions of categorical levels.
Scorecard = dict[Monomial, dict[tuple[int, ...], float]]


def add_linear_scores(
    df: DataFrame,
    encoding: FeatureEncoding,
    terms: Sequence[Sequence[int]],
    coefs_by_score: Mapping[str, Sequence[float]],
    max_scorecard_rows: int = MAX_SCORECARD_ROWS,
) -> DataFrame:
    """Add a column per score with the sum of coefficient times term. Supports streaming input.

    If there are too many level combinations for a single scorecard, each set of columns gets its
    own, containing only the combinations that the model has terms for.
    """
    scorecards = _build_scorecards_by_columns(encoding, terms, coefs_by_score)
    shape = [encoding.indicator_count(column) + 1 for column in encoding.levels]
    if scorecards and math.prod(shape) <= max_scorecard_rows:
        tables = [_build_merged_table(encoding, scorecards, shape)]
    else:
        tables = [
            _build_scorecard_table(columns, scorecard)
            for columns, scorecard in scorecards.items()
        ]

    scored_df = df.withColumns(
        {f"_at_{c}": encoding.input_position(c) for c in encoding.levels}
    )
    summands = {name: ["0D"] for name in coefs_by_score}
    for table_index, (positions, coefficients) in enumerate(tables):
        aliases = [f"_card_{table_index}_{i}" for i in range(len(coefficients))]
        scored_df = _join_scorecard(
            scored_df, positions, dict(zip(aliases, coefficients.values()))
        )
        for alias, (name, numeric_cols) in zip(aliases, coefficients):
            summands[name].append(
                " * ".join([f"nvl({alias}, 0D)", *(f"`{c}`" for c in numeric_cols)])
            )
    score_cols = (
        F.expr(" + ".join(parts)).alias(name) for name, parts in summands.items()
    )
    return scored_df.select(*df.columns, *score_cols)


def _join_scorecard(df: DataFrame, positions: dict, coefficients: dict) -> DataFrame:
    if not positions:
        return df.withColumns(
            {alias: F.lit(float(c[0])) for alias, c in coefficients.items()}
        )
    join_keys = {f"_at_{column}": values for column, values in positions.items()}
    scorecard_df = create_lookup_table(
        df.sparkSession, pa.table(join_keys | coefficients)
    )
    return df.join(scorecard_df, list(join_keys), "left")


def _build_scorecards_by_columns(
    encoding: FeatureEncoding,
    terms: Sequence[Sequence[int]],
    coefs_by_score: Mapping[str, Sequence[float]],
) -> dict[tuple[str, ...], Scorecard]:
    scorecards = defaultdict(lambda: defaultdict(lambda: defaultdict(float)))
    for index, term in enumerate(terms):
        factors = [(position, *encoding.inputs[position]) for position in term]
        indicators = {
            column: position for position, column, level in factors if level is not None
        }
        numeric_cols = tuple(column for _, column, level in factors if level is None)
        for name, coefs in coefs_by_score.items():
            scorecards[tuple(indicators)][name, numeric_cols][
                tuple(indicators.values())
            ] += coefs[index]
    return scorecards


def _build_scorecard_table(
    columns: Sequence[str], scorecard: Scorecard
) -> tuple[dict, dict]:
    """Convert a scorecard to columnar form: positions by column and coefficients by monomial."""
    keys = sorted(set().union(*scorecard.values()))
    coefficients = {
        m: [by_key.get(key, 0.0) for key in keys] for m, by_key in scorecard.items()
    }
    return dict(zip(columns, np.array(keys, np.int32).T)), coefficients


def _build_merged_table(
    encoding: FeatureEncoding,
    scorecards: Mapping[tuple[str, ...], Scorecard],
    shape: Sequence[int],
) -> tuple[dict, dict]:
    """Sum all scorecards into one table covering every level combination.

    The last entry on each axis represents values that have no indicator.
    """
    starts = {column: encoding.first_input(column) for column in encoding.levels}
    sums = defaultdict(lambda: np.zeros(shape))
    for columns, scorecard in scorecards.items():
        for monomial, by_key in scorecard.items():
            for key, coefficient in by_key.items():
                positions = dict(zip(columns, key))
                indexer = (
                    positions[c] - start if c in positions else slice(None)
                    for c, start in starts.items()
                )
                sums[monomial][tuple(indexer)] += coefficient
    axes = (
        [*range(start, start + size - 1), -1]
        for start, size in zip(starts.values(), shape)
    )
    grids = (
        grid.ravel().astype(np.int32) for grid in np.meshgrid(*axes, indexing="ij")
    )
    return dict(zip(starts, grids)), {
        monomial: values.ravel() for monomial, values in sums.items()
    }
