"""Fit a log-linear model with no three-way interaction to a three-way contingency table.

The table is stratum x group x outcome, with any number of strata and few groups and outcomes. The
model distributes each (stratum, group) total across outcomes using a softmax of a stratum effect
plus a group effect. Strata share only the group effects, so tasks fit their strata independently,
and each of the few Newton steps on the group effects aggregates one small gradient per task. Unlike
iterative proportional fitting, this stays fast when zero counts push the solution to the boundary.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.runtime import collect_bounded, materialize

MAX_CELLS_PER_STRATUM = 100

_MAX_STEPS = 200

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_without_interaction(
    counts_df: DataFrame, stratum: str, group: str, outcome: str
) -> DataFrame:
    """Return ``observed`` and ``expected`` counts for all combinations of the three string columns.

    The expected counts form the maximum-entropy table with the same three two-way marginals as
    ``counts_df``, which must have one row with a ``count`` per observed combination.
    """
    map_entry = F.struct(F.struct(group, outcome), "count")
    strata_df = materialize(
        counts_df.groupBy(stratum).agg(
            F.map_from_entries(F.collect_list(map_entry)).alias("cells")
        )
    )
    pairs_df = strata_df.select(F.explode("cells")).groupBy("key").sum("value")
    totals = dict(
        collect_bounded(pairs_df, MAX_CELLS_PER_STRATUM, "pairs of group and outcome")
    )
    groups, outcomes = (sorted({pair[i] for pair in totals}) for i in (0, 1))
    pooled_counts = np.array(
        [[totals.get((g, o), 0) for o in outcomes] for g in groups]
    )
    labels = [(g, o) for g in groups for o in outcomes]
    keys = (F.struct(F.lit(g).alias(group), F.lit(o).alias(outcome)) for g, o in labels)
    dense_counts = F.array(
        *(F.zeroifnull(F.try_element_at("cells", key)) for key in keys)
    )
    tables_df = strata_df.select(
        stratum, dense_counts.cast("array<bigint>").alias("observed")
    )
    effects = _fit_group_effects(tables_df, pooled_counts) if labels else None

    def compute_expected_counts(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            observed = _as_tables(batch, effects.shape)
            cells = pd.DataFrame(labels * len(batch), columns=[group, outcome])
            cells.insert(0, stratum, batch[stratum].to_numpy().repeat(len(labels)))
            expected = fit_strata(observed, effects)
            yield cells.assign(observed=observed.ravel(), expected=expected.ravel())

    ddl = ", ".join(f"`{name}` string" for name in (stratum, group, outcome))
    return tables_df.mapInPandas(
        compute_expected_counts, f"{ddl}, observed bigint, expected double"
    )


def _as_tables(batch: pd.DataFrame, shape: Sequence[int]) -> np.ndarray:
    return np.stack(batch["observed"].to_numpy()).reshape(-1, *shape)


def _fit_group_effects(tables_df: DataFrame, pooled_counts: np.ndarray) -> np.ndarray:
    def sum_over_strata(effects: np.ndarray) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                sums = newton_sums(_as_tables(batch, effects.shape), effects)
                yield pd.DataFrame({"position": range(len(sums)), "value": sums})

        partial_df = tables_df.mapInPandas(
            compute_partial_sums, "position bigint, value double"
        )
        totals = partial_df.groupBy("position").sum("value").collect()
        return np.array([total for _, total in sorted(totals)])

    return solve_group_effects(sum_over_strata, pooled_counts)


def solve_group_effects(
    sum_over_strata: Callable[[np.ndarray], np.ndarray], pooled_counts: np.ndarray
) -> np.ndarray:
    """Solve for the group effects with Newton's method, initialized from ``pooled_counts``.

    ``sum_over_strata`` must return ``newton_sums`` aggregated over all strata.
    """
    effects = np.log(pooled_counts + 1e-6) - np.log(pooled_counts.sum(axis=0) + 1e-6)
    for _ in range(_MAX_STEPS):
        row_count, gradient, hessian = np.split(
            sum_over_strata(effects), [1, 1 + effects.size]
        )
        if np.abs(gradient).max() <= 1e-4 + 1e-12 * row_count[0]:
            return effects
        hessian = _with_ridge(hessian.reshape(effects.size, effects.size), row_count)
        effects = effects + _newton_step(hessian, gradient).reshape(effects.shape)
    raise ArithmeticError("The group effects of the log-linear fit did not converge.")


def newton_sums(observed: np.ndarray, group_effects: np.ndarray) -> np.ndarray:
    """Return the row count and group-effect gradient and Hessian for these strata, flattened."""
    expected = fit_strata(observed, group_effects)
    curvature = _curvature(expected)
    stratum_hessian = _with_ridge(
        curvature.sum(axis=1), observed.sum(axis=(1, 2), keepdims=True)
    )
    sensitivity = np.linalg.solve(stratum_hessian[:, None], curvature)
    hessian = np.einsum("gh,sgij->gihj", np.eye(len(group_effects)), curvature)
    schur_term = np.einsum("sgik,shkj->gihj", curvature, sensitivity)
    gradient = (observed - expected).sum(axis=0)
    return np.concatenate(
        [[observed.sum()], gradient.ravel(), (hessian - schur_term).ravel()]
    )


def fit_strata(observed: np.ndarray, group_effects: np.ndarray) -> np.ndarray:
    """Return expected counts that match each stratum's marginals, given the group effects."""
    row_counts = observed.sum(axis=(1, 2), keepdims=True)
    group_totals = observed.sum(axis=2, keepdims=True)
    outcome_totals = observed.sum(axis=1)
    with np.errstate(divide="ignore"):
        stratum_effects = np.log(outcome_totals)
    for _ in range(_MAX_STEPS):
        logits = stratum_effects[:, None, :] + group_effects
        exp_logits = np.exp(logits - logits.max(axis=2, keepdims=True))
        expected = group_totals * exp_logits / exp_logits.sum(axis=2, keepdims=True)
        gradient = outcome_totals - expected.sum(axis=1)
        if (np.abs(gradient) <= 1e-14 * row_counts[:, 0]).all():
            return expected
        hessian = _with_ridge(_curvature(expected).sum(axis=1), row_counts)
        stratum_effects = stratum_effects + _newton_step(hessian, gradient)
    raise ArithmeticError("The stratum effects of the log-linear fit did not converge.")


def _curvature(expected: np.ndarray) -> np.ndarray:
    """Return the multinomial covariance of the outcomes for each stratum and group."""
    probs = expected / np.maximum(expected.sum(axis=2, keepdims=True), 0.5)
    return expected[..., :, None] * (np.eye(expected.shape[2]) - probs[..., None, :])


def _with_ridge(hessian: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Add a ridge just above rounding error, as effects are only identifiable up to a constant."""
    return hessian + 1e-13 * rows * np.eye(hessian.shape[-1])


def _newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Return a Newton step, damped to avoid overshooting on a softmax likelihood."""
    step = np.linalg.solve(hessian, gradient[..., None])[..., 0]
    step_range = np.maximum(np.ptp(step, axis=-1, keepdims=True), 1e-300)
    return step * np.log1p(step_range) / step_range
