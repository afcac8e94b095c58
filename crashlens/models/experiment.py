"""A train/test split of the cleaned collisions, shared across models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.models.encoding import FEATURES, FeatureEncoding
from crashlens.models.logistic import LogisticModel, fit_logistic
from crashlens.models.settings import DEFAULTS, Settings
from crashlens.models.tree import Tree, fit_tree
from crashlens.operators.sampling import TEST, TRAIN, add_class_weights, class_counts
from crashlens.runtime import materialize, run_concurrently


class Experiment:
    """A dataset aggregated into cells: row counts grouped by features, ``label`` and ``split``.

    The features have at most about ten million distinct combinations, so a single scan reduces any
    number of collisions to a table of bounded size. All later fitting, tuning and evaluation read
    that table. Fitting on the aggregated cells produces the same model as fitting on the original
    rows. ``keep`` lists additional grouping columns.
    """

    def __init__(
        self, rows: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
    ):
        self.rows = rows
        self.settings = settings
        cells = materialize(rows.groupBy(*FEATURES, "label", "split", *keep).count())
        self.class_counts = class_counts(cells, "label", "count")
        self.cells = add_class_weights(cells, "label", self.class_counts)
        self.train = self.cells.filter(F.col("split") == TRAIN)
        self.test = self.cells.filter(F.col("split") == TEST)

    @property
    def test_rows(self) -> DataFrame:
        """The unaggregated collisions in the test split."""
        return self.rows.filter(F.col("split") == TEST)

    @cached_property
    def encoding(self) -> FeatureEncoding:
        """The feature encoding, fitted on the training split only."""
        return FeatureEncoding.fit(self.train)

    def tree(self) -> Tree:
        """Fit the unweighted decision tree."""
        return fit_tree(self.train, self.encoding, self.settings)

    def regression(self, multinomial: bool = False) -> LogisticModel:
        """Fit the class-weighted logistic regression."""
        return fit_logistic(self.train, self.encoding, self.settings, multinomial)

    def both_models(self) -> dict[str, Tree | LogisticModel]:
        """Fit the decision tree and logistic regression concurrently."""
        fit_args = self.train, self.encoding, self.settings
        fit_jobs = [partial(fit, *fit_args) for fit in (fit_tree, fit_logistic)]
        tree, regression = run_concurrently(self.rows.sparkSession, fit_jobs)
        return {"decision_tree": tree, "logistic_regression": regression}

    def scored_test_cells(self) -> dict[str, DataFrame]:
        """Fit both models and score the aggregated test split with each."""
        return {
            name: model.score(self.test) for name, model in self.both_models().items()
        }
