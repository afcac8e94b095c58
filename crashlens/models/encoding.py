"""One-hot encode categorical columns and assemble them with numeric columns into feature vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.literals import array_literal
from crashlens.models.persistence import load_document, save_document
from crashlens.operators.counting import sum_by_level
from crashlens.operators.ranking import order_by_count_desc, add_running_totals
from crashlens.runtime import collect_bounded

# Model input columns, in feature vector order.
FEATURES = (
    "borough",
    "fractional_hour",
    "hour",
    "month",
    "factor_group",
    "vehicle_class",
)
CATEGORICAL_FEATURES = ("borough", "month", "factor_group", "vehicle_class")

# A column above this cardinality is considered free text and must be categorised before encoding.
MAX_LEVELS = 100_000


class InputFeature(NamedTuple):
    """A feature vector element: a numeric column or the indicator for one categorical level."""

    column: str
    level: str | None = None

    @property
    def name(self) -> str:
        """The feature name, e.g. ``hour`` for a numeric column or ``month=3`` for an indicator."""
        return self.column if self.level is None else f"{self.column}={self.level}"


@dataclass(frozen=True)
class FeatureEncoding:
    """The layout of a feature vector.

    A categorical column with k levels produces k - 1 indicators, in descending frequency order.
    The last level and any level unseen during fitting are encoded as all zeros.
    """

    columns: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        columns: Sequence[str] = FEATURES,
        categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
    ) -> FeatureEncoding:
        """Find all categorical levels in one aggregation, weighting each row by its ``count``."""
        level_counts = sum_by_level(counts, categorical_cols, ["count"]).filter(
            F.isnotnull("level")
        )
        level_rows = collect_bounded(level_counts, MAX_LEVELS, "category levels")
        levels = {column: [] for column in categorical_cols}
        for row in sorted(level_rows, key=lambda row: (-row["count"], row["level"])):
            levels[row["column_name"]].append(row["level"])
        return cls(list(columns), levels)

    @cached_property
    def inputs(self) -> list[InputFeature]:
        """The input features, in vector order."""
        return [
            InputFeature(column, level)
            for column in self.columns
            for level in (self.levels[column][:-1] if column in self.levels else [None])
        ]

    @property
    def numeric(self) -> list[str]:
        """The numeric columns, which are passed through without encoding."""
        return [column for column in self.columns if column not in self.levels]

    def indicator_count(self, column: str) -> int:
        """Return the number of indicators for a categorical column."""
        return max(len(self.levels[column]) - 1, 0)

    def indicator_position(self, column: str) -> Column:
        """Return the 1-based position of the column's active indicator, or 0 if none is active."""
        return level_position(column, self.levels[column][:-1])

    def first_input(self, column: str) -> int:
        """Return the column's start offset in the feature vector."""
        preceding_cols = self.columns[: self.columns.index(column)]
        return sum(
            self.indicator_count(c) if c in self.levels else 1 for c in preceding_cols
        )

    def input_position(self, column: str) -> Column:
        """Return the vector index of the numeric value or active indicator, or -1 if none."""
        if column not in self.levels:
            return F.lit(self.first_input(column))
        start = self.first_input(column)
        indices = [-1, *range(start, start + self.indicator_count(column))]
        return array_literal(indices, "array<int>")[self.indicator_position(column)]

    def unseen_levels(self) -> Column:
        """Count the categorical values in each row that were not seen during fitting."""
        unseen_flags = (
            level_position(column, levels) == 0
            for column, levels in self.levels.items()
        )
        return sum((flag.cast("int") for flag in unseen_flags), F.lit(0))

    def features(self) -> Column:
        """A row's inputs as ``array<double>``."""
        return F.concat(*map(self._slots_of, self.columns))

    def _slots_of(self, column: str) -> Column:
        if column not in self.levels:
            return F.array(F.col(column).cast("double"))
        # Slice each one-hot vector from a constant array of zeros with a single 1 in the middle.
        width = self.indicator_count(column)
        template = array_literal([0.0] * width + [1.0] + [0.0] * width, "array<double>")
        return F.slice(template, width + 2 - self.indicator_position(column), width)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the encoding to ``folder``, overwriting any existing one."""
        save_document(spark, folder, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoding:
        """Load the most recently saved encoding from ``folder``."""
        return cls(**load_document(spark, folder))


def level_position(column: str, levels: Sequence[str]) -> Column:
    """Return the 1-based position of the value, cast to string, in ``levels``, or 0 if absent."""
    position = F.array_position(
        array_literal(list(levels), "array<string>"), F.col(column).cast("string")
    )
    return F.coalesce(position.cast("int"), F.lit(0))


def index_levels(level_counts: DataFrame) -> DataFrame:
    """Add ``level_index`` in ``FeatureEncoding`` order, without collecting levels to the driver."""
    ranked = add_running_totals(
        level_counts.withColumn("levels", F.lit(1)),
        order_by_count_desc(["level"]),
        ["levels"],
        by=["column_name"],
    )
    index = F.col("levels_before").cast("int")
    return ranked.select(*level_counts.columns, index.alias("level_index"))
