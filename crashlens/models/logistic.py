"""Weighted logistic regression on polynomial terms, with an L2 penalty."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.models import polynomial
from crashlens.models.encoding import FeatureEncoding
from crashlens.models.newton import LogLoss, NewtonSolver
from crashlens.models.persistence import load_document, save_document
from crashlens.models.scorecard import add_linear_scores
from crashlens.models.settings import DEFAULTS, Settings
from crashlens.models.term_layout import TermLayout
from crashlens.operators.evaluation import apply_threshold
from crashlens.operators.joins import create_lookup_table
from crashlens.operators.sampling import MAX_CLASSES
from crashlens.runtime import collect_bounded, run_concurrently, compute_num_tasks

# Minimum and maximum cells per task. At 100 bytes per cell, merging the maximum takes 50 MB.
_CELLS_PER_TASK = (100_000, 500_000)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model of each class's log-odds relative to the first (reference) class.

    ``coefficients`` apply to the unscaled ``terms``, each identified by the indices of its inputs.
    Omitted terms were constant in the training data and have coefficient 0.
    """

    encoding: FeatureEncoding
    settings: Settings
    classes: Sequence[int]
    intercepts: Sequence[float]
    terms: Sequence[Sequence[int]]
    coefficients: Sequence[Sequence[float]]

    @property
    def intercept(self) -> float:
        """The intercept of a binary model; infinite if the training data had only one class."""
        if self.intercepts:
            return self.intercepts[0]
        return math.inf if self.classes[0] else -math.inf

    def describe_terms(self, cells: DataFrame) -> DataFrame:
        """Return each term's statistics over ``cells`` and its ``coefficient`` in a binary model."""
        degree = self.settings.degree
        slots = pa.array(
            [polynomial.get_term_slot(term, degree) for term in self.terms], pa.int32()
        )
        coefs = pa.array(
            self.coefficients[0] if self.coefficients else [], pa.float64()
        )
        coefs_df = create_lookup_table(
            cells.sparkSession, pa.table({"slot": slots, "coefficient": coefs})
        )
        stats_df = polynomial.term_statistics(cells, self.encoding, degree)
        return stats_df.join(coefs_df, "slot", "left").fillna(0, "coefficient")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``probability`` for class 1 versus class 0, and ``prediction``."""
        if len(self.classes) > 1:
            scored = self._with_log_odds(df, ["log_odds"])
        else:
            scored = df.withColumn("log_odds", F.lit(self.intercept))
        scored = scored.withColumn("probability", 1 / (1 + F.exp(-F.col("log_odds"))))
        return apply_threshold(scored, self.settings.threshold)

    def probabilities(self, df: DataFrame, output_cols: Mapping[int, str]) -> DataFrame:
        """Add a probability column per class in ``output_cols``; unseen classes get 0."""
        log_odds_cols = [f"_log_odds_{label}" for label in self.classes[1:]]
        log_odds = dict(zip(self.classes, [F.lit(0.0), *map(F.col, log_odds_cols)]))

        def compute_probability(label: int) -> Column:
            if label not in log_odds:
                return F.lit(0.0)
            return 1 / sum(
                F.exp(other - log_odds[label]) for other in log_odds.values()
            )

        probability_exprs = {
            name: compute_probability(label) for label, name in output_cols.items()
        }
        return (
            self._with_log_odds(df, log_odds_cols)
            .withColumns(probability_exprs)
            .drop(*log_odds_cols)
        )

    def _with_log_odds(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        coefs = dict(zip(output_cols, self.coefficients, strict=True))
        return add_linear_scores(df, self.encoding, self.terms, coefs).withColumns(
            {
                name: F.col(name) + intercept
                for name, intercept in zip(output_cols, self.intercepts)
            }
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model with its encoding and settings, overwriting any existing model."""
        save_document(spark, folder, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LogisticModel:
        """Load the most recently saved model from ``folder``."""
        document = load_document(spark, folder)
        encoding = document.pop("encoding")
        settings = document.pop("settings")
        return cls(FeatureEncoding(**encoding), Settings(**settings), **document)


def fit_logistic(
    cells: DataFrame,
    encoding: FeatureEncoding,
    settings: Settings = DEFAULTS,
    multinomial: bool = False,
) -> LogisticModel:
    """Fit on cells that each aggregate ``count`` rows sharing a ``weight`` and integer ``label``.

    Minimises sum(weight * log loss) / sum(weight) + penalty / 2 * sum((sd * coefficient)^2) over
    the unaggregated rows, where sd is a term's weighted standard deviation. A ``multinomial`` model
    supports any number of classes, each with its own coefficients. If there is only one class, it
    gets probability 1. If the input is empty, class 0 gets probability 1.
    """
    return fit_logistic_path(
        cells, encoding, settings, [settings.penalty], multinomial
    )[0]


def fit_logistic_path(
    cells: DataFrame,
    encoding: FeatureEncoding,
    settings: Settings,
    penalties: Sequence[float],
    multinomial: bool = False,
) -> list[LogisticModel]:
    """Fit one model per penalty as in ``fit_logistic``, reusing merged cells and their moments."""
    summary = _TrainingSummary.of(cells, encoding)
    classes = summary.classes
    configs = [replace(settings, penalty=p) for p in penalties]
    # Exclude constant terms: rounding error could cause division by a near-zero standard deviation.
    layout = TermLayout(cells, encoding, settings.degree, summary.varies)
    if len(classes) < 2 or not layout.terms:
        log_odds = [
            math.log(weight / summary.masses[0]) for weight in summary.masses[1:]
        ]
        empty_coefs = [[] for _ in log_odds]
        return [
            LogisticModel(encoding, c, classes or [0], log_odds, [], empty_coefs)
            for c in configs
        ]

    if not all(value >= 0 for value in (*penalties, settings.max_iterations)):
        raise ValueError(
            "The penalty and the limit of iterations must not be negative."
        )
    if len(classes) > 2 and not multinomial:
        raise ValueError(
            f"Found {len(classes)} classes, which need a multinomial model."
        )

    n_tasks = compute_num_tasks(cells.sparkSession, summary.cells, *_CELLS_PER_TASK)
    weight_sums = dict(zip(classes, summary.masses))
    solver = NewtonSolver(LogLoss(cells, layout, weight_sums, summary.origins, n_tasks))
    # At the optimum, multinomial coefficients sum to 0 across classes. This matrix expresses their
    # sum of squares in terms of their differences from the reference class.
    penalty_matrix = np.eye(len(classes) - 1) - (1 / len(classes) if multinomial else 0)

    def fit(config: Settings) -> LogisticModel:
        ridge = config.penalty * summary.penalty_correction * penalty_matrix
        intercepts, coefs = solver.minimum(ridge, config.max_iterations)
        fitted_params = intercepts.tolist(), layout.terms, coefs.tolist()
        return LogisticModel(encoding, config, classes, *fitted_params)

    return run_concurrently(
        cells.sparkSession, (partial(fit, config) for config in configs)
    )


@dataclass(frozen=True)
class _TrainingSummary:
    """Summary statistics of the training cells, needed to set up the solver.

    The solver divides squared deviations by sum(w), while the model uses sum(w) - sum(w^2) / sum(w)
    over unaggregated rows. ``penalty_correction`` is their ratio, which is the same for every
    variance. ``origins`` holds the point closest to 0 in each numeric column's range. Subtracting
    it avoids losing precision in the variance of large values with a narrow range.
    """

    cells: int
    classes: list[int]
    masses: list[float]
    constant_columns: set[str]
    origins: dict[str, float]
    penalty_correction: float

    def varies(self, columns: Sequence[str]) -> bool:
        return not self.constant_columns.issuperset(columns)

    @classmethod
    def of(cls, cells: DataFrame, encoding: FeatureEncoding) -> _TrainingSummary:
        cell_weight = F.col("count") * F.col("weight")
        class_stats = cells.groupBy("label").agg(
            F.count("*").alias("cells"),
            F.sum(cell_weight).alias("mass"),
            F.sum(cell_weight * F.col("weight")).alias("row_squares"),
            F.array(*(F.array(F.min(c), F.max(c)) for c in encoding.numeric)).alias(
                "ranges"
            ),
        )
        rows = sorted(collect_bounded(class_stats, MAX_CLASSES, "classes"))
        total_weight_squared = sum(row.mass for row in rows) ** 2
        denominator = total_weight_squared - sum(row.row_squares for row in rows)
        bounds = {
            column: {bound for row in rows for bound in row.ranges[i]}
            for i, column in enumerate(encoding.numeric)
        }
        return cls(
            cells=sum(row.cells for row in rows),
            classes=[row.label for row in rows],
            masses=[row.mass for row in rows],
            constant_columns={
                column for column, extrema in bounds.items() if len(extrema) == 1
            },
            origins={
                c: min(max(min(extrema), 0), max(extrema))
                for c, extrema in bounds.items()
                if extrema
            },
            penalty_correction=(
                total_weight_squared / denominator if len(rows) > 1 else 1.0
            ),
        )
