"""Views of the collision data at each stage of the cleaning pipeline."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from crashlens.models.experiment import Experiment
from crashlens.models.settings import DEFAULTS, Settings
from crashlens.operators import cleaning
from crashlens.operators.places import INTERSECTION_COLUMNS
from crashlens.operators.sampling import add_holdout_split
from crashlens.rules import STUDY_YEAR, FactorGroups, VehicleRules
from crashlens.runtime import get_scratch_folder
from crashlens.sources import tables
from crashlens.sources.stored import VersionedTable, overwrite_table


def default_clean_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the default folder for the cleaned tables of ``data_dir``, stable across runs."""
    return get_scratch_folder(spark, "clean", same_for=str(data_dir).rstrip("/"))


class CollisionViews:
    """Lazy views of the ``collisions`` table in ``data_dir``.

    Each view is a filter and projection of the scan, so a job reads and derives only the columns
    it uses. Lookup tables are loaded on first use. A ``year`` of ``None`` selects all years.

    If ``clean_folder`` is set, cleaned collisions are read from the table written by
    ``store_clean`` instead of being recomputed. Reading a missing year raises an error.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, clean_folder: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.clean_folder = clean_folder

    @cached_property
    def factor_groups(self) -> FactorGroups:
        """The lookup from contributing factor to factor group."""
        return tables.read_factor_groups(self.spark, self.data_dir)

    @cached_property
    def vehicle_rules(self) -> VehicleRules:
        """The vehicle classification rules, in priority order."""
        return tables.read_vehicle_rules(self.spark, self.data_dir)

    def raw(self) -> DataFrame:
        """Read the raw ``collisions`` table."""
        return tables.read_table(self.spark, self.data_dir, "collisions")

    def scoped(self, year: int | None = STUDY_YEAR) -> DataFrame:
        """Return the records with a valid date in ``year``."""
        return cleaning.filter_to_year(self.raw(), year)

    def categorized(self, year: int | None = STUDY_YEAR) -> DataFrame:
        """Return the year's records with all category columns, including incomplete records."""
        categorized_df = cleaning.categorize(self.scoped(year), self.factor_groups)
        return cleaning.classify_vehicles(categorized_df, self.vehicle_rules)

    def graded(self, year: int | None = STUDY_YEAR) -> DataFrame:
        """Return cleaned collisions for jobs that need no vehicle class, skipping vehicle rules."""
        return self._stored(year).read() if self.clean_folder else self._complete(year)

    def clean(self, year: int | None = STUDY_YEAR) -> DataFrame:
        """Return the complete records with all category columns, severity and label."""
        return (
            self._stored(year).read() if self.clean_folder else self._classified(year)
        )

    def clean_years(self, years: Sequence[int]) -> DataFrame:
        """Return cleaned collisions for multiple years, scanning the raw table at most once."""
        if self.clean_folder:
            return reduce(DataFrame.unionByName, map(self.clean, years))
        return self._classified(None).filter(
            reduce(operator.or_, map(cleaning.ends_in_year, years))
        )

    def split(
        self, year: int | None = STUDY_YEAR, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Return cleaned collisions with their train/test assignment."""
        return add_holdout_split(
            self.clean(year), "collision_id", settings.test_percent, settings.seed
        )

    def experiment(
        self, year: int = STUDY_YEAR, settings: Settings = DEFAULTS
    ) -> Experiment:
        """Create an ``Experiment`` from the year's train/test split and ``settings``."""
        return Experiment(self.split(year, settings), settings)

    def store_clean(self, year: int) -> DataFrame:
        """Rebuild the year's table in ``clean_folder`` with all columns used by downstream jobs."""
        location_columns = [*INTERSECTION_COLUMNS, "latitude", "longitude"]
        columns = [
            "collision_id",
            *cleaning.CLEAN_COLUMNS,
            "label",
            "vehicle_2",
            *location_columns,
        ]
        return overwrite_table(
            self._classified(year).select(columns), self._stored(year).folder
        )

    def _stored(self, year: int | None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.clean_folder}/{year}")

    def _complete(self, year: int | None) -> DataFrame:
        return cleaning.clean(self.raw(), self.factor_groups, year)

    def _classified(self, year: int | None) -> DataFrame:
        return cleaning.classify_vehicles(self._complete(year), self.vehicle_rules)
