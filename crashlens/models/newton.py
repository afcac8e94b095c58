"""Minimise the penalised log loss with Newton's method, using one aggregation per step.

Within a combination of categorical levels, the log-odds are a small polynomial in the numeric
inputs. Each pass joins the cells to that polynomial's coefficients and aggregates the loss and its
derivatives by combination. These aggregates determine the derivatives for all terms, so cells are
never expanded into terms, and the data collected scales with the levels rather than the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.models.term_layout import Shape, TermLayout
from crashlens.operators.joins import create_lookup_table
from crashlens.runtime import materialize

# Convergence tolerance on a step's expected improvement. Smaller gains are lost to rounding error.
_MIN_IMPROVEMENT = 1e-13

# Maximum conjugate gradient iterations per step. A truncated solve is still a descent direction.
_MAX_REFINEMENTS = 500


class LossAggregates(NamedTuple):
    """The mean log loss and its derivatives with respect to the polynomial coefficients.

    ``gradient`` has axes (combination, class, monomial). ``curvature`` is the Hessian and repeats
    the last two axes.
    """

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


class LogLoss:
    """Weighted log loss over ``cells``, which are materialized as one row per distinct input.

    ``masses`` maps each label to its total weight; the first label is the reference class for the
    log-odds. Numeric columns are centred on their ``origins``.
    """

    def __init__(
        self,
        cells: DataFrame,
        layout: TermLayout,
        masses: Mapping[int, float],
        origins: Mapping[str, float],
        num_partitions: int,
    ):
        self.layout = layout
        self.masses = list(masses.values())
        self.origins = origins
        aliases = {column: f"x{index}" for index, column in enumerate(origins)}
        centred_cols = [
            (F.col(c) - float(origins[c])).alias(name) for c, name in aliases.items()
        ]
        cell_weight = (F.col("count") * F.col("weight")).alias("mass")
        class_weight_sums = (
            F.sum(F.when(F.col("label") == label, F.col("mass")).otherwise(0.0)).alias(
                f"mass{k}"
            )
            for k, label in enumerate(masses)
        )
        self._examples = materialize(
            layout.number_combinations(cells)
            .select("combination", *centred_cols, "label", cell_weight)
            .repartition(num_partitions, "combination", *aliases.values())
            .groupBy("combination", *aliases.values())
            .agg(*class_weight_sums)
        )

        def build_product_sql(columns: Shape) -> str:
            return " * ".join(sorted(aliases[column] for column in columns)) or "1D"

        self._monomials = list(map(build_product_sql, layout.monomials))
        pairs = [
            [build_product_sql(a + b) for b in layout.monomials]
            for a in layout.monomials
        ]
        self._moments, self._moment_of_pair = np.unique(pairs, return_inverse=True)

    def at(self, coefficients: np.ndarray) -> LossAggregates:
        """Evaluate the loss and its derivatives in one pass over the cells.

        ``coefficients`` has axes (combination, class, monomial).
        """
        num_combinations, num_classes, width = coefficients.shape
        summands = [
            "loss",
            *(f"residual * {monomial}" for monomial in self._monomials),
            *(f"curvature * {moment}" for moment in self._moments),
        ]
        aggregates = (
            self._derivatives(coefficients)
            .groupBy("combination", "first", "second")
            .agg(
                F.expr(f"array({', '.join(f'sum({s})' for s in summands)})").alias(
                    "sums"
                )
            )
            .toArrow()
        )
        combo_ids, class_a, class_b = (
            column.to_numpy() for column in aggregates.columns[:3]
        )
        sums = (
            aggregates["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(aggregates), -1)
        )
        losses, residuals, moments = np.split(
            sums / sum(self.masses), [1, 1 + width], axis=1
        )

        gradient = np.zeros(coefficients.shape)
        is_diagonal = class_a == class_b
        gradient[combo_ids[is_diagonal], class_a[is_diagonal]] = residuals[is_diagonal]
        hessian = np.zeros((num_combinations, num_classes, width, num_classes, width))
        blocks = moments[:, self._moment_of_pair]
        hessian[combo_ids, class_a, :, class_b] = hessian[
            combo_ids, class_b, :, class_a
        ] = blocks
        return LossAggregates(math.fsum(losses[class_b == 0, 0]), gradient, hessian)

    def _derivatives(self, coefficients: np.ndarray) -> DataFrame:
        """Compute each row's loss and its log-odds derivatives for each pair of classes."""
        num_combinations, num_classes, width = coefficients.shape
        offsets = np.arange(num_combinations + 1, dtype=np.int32) * (
            num_classes * width
        )
        scorecard = {
            "combination": np.arange(num_combinations, dtype=np.int32),
            "card": pa.ListArray.from_arrays(offsets, coefficients.ravel()),
        }
        class_ids = range(num_classes + 1)

        def build_log_odds_sql(k: int) -> str:
            parts = (
                f"card[{i}] * {m}"
                for i, m in enumerate(self._monomials, (k - 1) * width)
            )
            return " + ".join(parts) if k else "0D"

        def render_per_class(template: str, separator: str = " + ") -> str:
            return separator.join(template.format(k=k) for k in class_ids)

        pair_structs = (
            f"struct({a - 1} AS first, {b - 1} AS second,"
            f" mass * odds{a} / odds - mass{a} AS residual,"
            f" mass * odds{a} / odds * ({int(a == b)} - odds{b} / odds) AS curvature)"
            for a, b in combinations_with_replacement(class_ids[1:], 2)
        )
        df = self._examples
        return (
            df.join(
                create_lookup_table(df.sparkSession, pa.table(scorecard)), "combination"
            )
            .selectExpr(
                *df.columns,
                *(f"{build_log_odds_sql(k)} AS log_odds{k}" for k in class_ids),
            )
            .selectExpr(
                "*", f"greatest({render_per_class('log_odds{k}', ', ')}) AS top"
            )
            .selectExpr("*", *(f"exp(log_odds{k} - top) AS odds{k}" for k in class_ids))
            .selectExpr(
                "*",
                f"{render_per_class('odds{k}')} AS odds",
                f"{render_per_class('mass{k}')} AS mass",
            )
            .selectExpr(
                "*",
                f"mass * ln(odds) + {render_per_class('mass{k} * (top - log_odds{k})')} AS loss",
                f"inline(array({', '.join(pair_structs)}))",
            )
        )


class NewtonSolver:
    """Minimises a ``LogLoss`` plus an L2 penalty on the coefficients of its standardised terms.

    The parameter matrix has one row per non-reference class: the coefficients, then the intercept.
    """

    def __init__(self, loss: LogLoss):
        layout, self._loss = loss.layout, loss
        self._shape = layout.combinations, len(loss.masses) - 1, len(layout.monomials)
        self._shift = _shifted_monomials(layout.monomials, loss.origins)

        # Treat the intercept as an extra term that occurs in every combination with monomial 1.
        all_combos = np.arange(layout.combinations)
        intercept = (
            all_combos,
            np.full_like(all_combos, len(layout.terms)),
            0 * all_combos,
        )
        combo_ids, self._terms, monomial_ids = map(
            np.concatenate, zip(layout.occurrences, intercept)
        )
        self._places = combo_ids * len(layout.monomials) + monomial_ids

        self._start = np.zeros((len(loss.masses) - 1, len(layout.terms) + 1))
        intercept_only = np.zeros(self._shape)
        intercept_only[:, :, 0] = self._start[:, -1] = np.log(
            np.divide(loss.masses[1:], loss.masses[0])
        )
        self._start_sums = loss.at(intercept_only)
        # An intercept-only model gives every row the same probabilities, so its Hessian is
        # proportional to the moments of the inputs.
        moments = self._start_sums.curvature[:, 0, :, 0]
        self._means, sd = _term_moments(moments, self._shift, self._terms, self._places)
        self._scales = np.divide(1, sd, out=np.zeros_like(sd), where=sd > 0)

    def minimum(
        self, ridge: np.ndarray, max_iterations: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intercepts and unscaled coefficients that minimise the penalised loss.

        The penalty on a term's standardised coefficients ``s`` is ``s @ ridge @ s / 2``.
        """

        def penalty_gradient(params: np.ndarray) -> np.ndarray:
            return np.pad(ridge @ params[:, :-1], [(0, 0), (0, 1)])

        def objective(params: np.ndarray, aggregates: LossAggregates) -> float:
            return aggregates.loss + np.sum(params * penalty_gradient(params)) / 2

        def apply_hessian(direction: np.ndarray) -> np.ndarray:
            product = np.einsum(
                "gaibj,gbj->gai", aggregates.curvature, self._polynomials(direction)
            )
            return self._by_term(product) + penalty_gradient(direction)

        params, aggregates = self._start, self._start_sums
        for _ in range(max_iterations):
            gradient = self._by_term(aggregates.gradient) + penalty_gradient(params)
            step = _solve_conjugate_gradient(apply_hessian, -gradient)
            prev_objective = objective(params, aggregates)
            while (expected_gain := -np.sum(gradient * step)) > _MIN_IMPROVEMENT:
                aggregates = self._loss.at(self._polynomials(params + step))
                if (
                    objective(params + step, aggregates)
                    <= prev_objective - expected_gain / 10_000
                ):
                    break
                step = step / 2
            params = params + step
            if expected_gain <= _MIN_IMPROVEMENT:
                break
        unscaled = self._unscaled(params)
        return unscaled[:, -1], unscaled[:, :-1]

    def _unscaled(self, params: np.ndarray) -> np.ndarray:
        unscaled = params * self._scales
        unscaled[:, -1] = params[:, -1] - np.sum(unscaled * self._means, axis=1)
        return unscaled

    def _polynomials(self, params: np.ndarray) -> np.ndarray:
        """Convert model parameters to polynomial coefficients for each level combination."""
        num_combinations, _, width = self._shape
        by_class = [
            np.bincount(
                self._places, coefs[self._terms], num_combinations * width
            ).reshape(-1, width)
            for coefs in self._unscaled(params)
        ]
        return np.einsum("agi,ij->gaj", by_class, self._shift)

    def _by_term(self, derivatives: np.ndarray) -> np.ndarray:
        """Map derivatives from polynomial coefficients to model parameters by the chain rule."""
        by_class = np.einsum("gaj,ij->agi", derivatives, self._shift)
        totals = np.array(
            [np.bincount(self._terms, d.ravel()[self._places]) for d in by_class]
        )
        scaled = (totals - totals[:, -1:] * self._means) * self._scales
        scaled[:, -1] = totals[:, -1]
        return scaled


def _shifted_monomials(
    monomials: Sequence[Shape], origins: Mapping[str, float]
) -> np.ndarray:
    """Build the matrix whose row i expands monomial i in monomials centred on ``origins``."""

    def coefficient(raw: Shape, centred: Shape) -> float:
        powers = (
            (raw.count(c), centred.count(c), origin) for c, origin in origins.items()
        )
        return math.prod(
            math.comb(n, k) * origin ** max(n - k, 0) for n, k, origin in powers
        )

    return np.array(
        [[coefficient(m, centred) for centred in monomials] for m in monomials], float
    )


def _term_moments(
    moments: np.ndarray,
    shift: np.ndarray,
    term_ids: np.ndarray,
    flat_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each term's mean and standard deviation, including its implicit zeros."""

    def sum_by_term(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            term_ids, np.broadcast_to(values, moments.shape[:2]).ravel()[flat_indices]
        )

    constant, coefs = shift[:, 0], shift[:, 1:]
    weight = sum_by_term(moments[:, 0, :1])
    m1 = sum_by_term(np.einsum("gj,ij->gi", moments[:, 0, 1:], coefs)) / weight
    m2 = (
        sum_by_term(np.einsum("gjk,ij,ik->gi", moments[:, 1:, 1:], coefs, coefs))
        / weight
    )
    mean = sum_by_term(moments[:, 0, :1] * constant) / weight + m1
    share = weight / weight[-1]
    return share * mean, np.sqrt(
        share * (np.maximum(m2 - m1**2, 0) + (1 - share) * mean**2)
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients. The tolerance tightens as rhs shrinks."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    sq_error = np.sum(rhs**2)
    tolerance = max(sq_error * min(sq_error, 1e-4), _MIN_IMPROVEMENT**2)
    for _ in range(_MAX_REFINEMENTS):
        if sq_error <= tolerance:
            break
        product = matvec(direction)
        curvature = np.sum(direction * product)
        if curvature <= 0:
            break
        solution = solution + sq_error / curvature * direction
        residual = residual - sq_error / curvature * product
        prev_sq_error = sq_error
        sq_error = np.sum(residual**2)
        direction = residual + sq_error / prev_sq_error * direction
    return solution
