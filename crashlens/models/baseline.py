"""Baseline model: historical injury rates by contributing factor and vehicle class."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.models.settings import DEFAULTS
from crashlens.operators.evaluation import apply_threshold
from crashlens.operators.joins import lookup_join

RATE_KEYS = ("factor_group", "vehicle_class")


@dataclass(frozen=True)
class RateModel:
    """Positive label rates for each combination of ``keys`` and for the whole training set."""

    keys: Sequence[str]
    rates: DataFrame
    overall_rate: float

    def score(self, df: DataFrame, threshold: float = DEFAULTS.threshold) -> DataFrame:
        """Add ``support``, ``probability`` and ``prediction``; unseen keys get the overall rate."""
        fill_values = {"support": 0, "probability": self.overall_rate}
        return apply_threshold(
            lookup_join(df, self.rates, self.keys).fillna(fill_values), threshold
        )


def fit_rates(cells: DataFrame, keys: Sequence[str] = RATE_KEYS) -> RateModel:
    """Fit the baseline on cells that each aggregate ``count`` rows with the same 0/1 ``label``."""
    rate = F.sum(F.col("count") * F.col("label")) / F.sum("count")
    rates = cells.groupBy(*keys).agg(
        F.sum("count").alias("support"), rate.alias("probability")
    )
    return RateModel(keys, rates, cells.agg(rate).first()[0] or 0.0)
