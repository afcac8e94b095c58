"""End-to-end pipeline from CSV files to profiles, reports, statistical tests and two models."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.models.experiment import Experiment
from crashlens.models.screening import chi_square_by_input
from crashlens.models.settings import DEFAULTS, Settings
from crashlens.operators import cleaning, profiling
from crashlens.operators.counting import ranked_counts
from crashlens.operators.evaluation import compare_models
from crashlens.operators.sampling import add_holdout_split
from crashlens.plans.profiles import TOP_DAY_PARTS, TOP_RAW_VALUES
from crashlens.plans.reports import all_severity_reports
from crashlens.rules import (
    FACTOR_GROUPS,
    STUDY_YEAR,
    VEHICLE_RULES,
    FactorGroups,
    VehicleRules,
)
from crashlens.runtime import run_concurrently, get_scratch_folder
from crashlens.sources.csv_files import read_collisions
from crashlens.sources.stored import overwrite_table


def run_study(
    spark: SparkSession,
    path: str,
    year: int = STUDY_YEAR,
    folder: str | None = None,
    factor_groups: FactorGroups = FACTOR_GROUPS,
    vehicle_rules: VehicleRules = VEHICLE_RULES,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Analyze one year of the CSV files at ``path`` and return the results keyed by name.

    Each result is written under its name in ``folder``. The files are parsed once into the
    ``records`` table and cleaned once into ``clean``; all results derive from those two tables.
    """
    folder = folder or get_scratch_folder(spark, "study")
    records_df = overwrite_table(
        read_collisions(spark, path, year), f"{folder}/records"
    )
    classified_df = cleaning.classify_vehicles(records_df, vehicle_rules)
    categorized_df = cleaning.categorize(classified_df, factor_groups)
    # CSV records have no id to hash, so assign the split randomly and persist it with the rows.
    clean_df = cleaning.clean(classified_df, factor_groups, year)
    clean_df = overwrite_table(
        add_holdout_split(clean_df, None, settings.test_percent, settings.seed),
        f"{folder}/clean",
    )

    all_columns = (*cleaning.ANALYSIS_COLUMNS, *cleaning.CATEGORY_COLUMNS)
    result_builders: dict[str, Callable[[], DataFrame]] = {
        "profile": lambda: profiling.distinct_profile(
            records_df, cleaning.ANALYSIS_COLUMNS
        ),
        "factor_frequency": lambda: ranked_counts(
            records_df, ["factor"], TOP_RAW_VALUES
        ),
        "vehicle_frequency": lambda: ranked_counts(
            records_df, ["vehicle"], TOP_RAW_VALUES
        ),
        "factor_group_counts": lambda: categorized_df.groupBy("factor_group").count(),
        "vehicle_class_counts": lambda: categorized_df.groupBy("vehicle_class").count(),
        "day_part_counts": lambda: ranked_counts(
            categorized_df, ["day_part"], TOP_DAY_PARTS
        ),
        "null_profile_categorized": lambda: profiling.null_profile(
            categorized_df, all_columns
        ),
        "severity_counts": lambda: clean_df.groupBy("severity").count(),
        "severity_reports": lambda: all_severity_reports(clean_df),
        "chi_square_features": lambda: chi_square_by_input(clean_df).sort("slot"),
        "model_report": lambda: _model_report(
            records_df, Experiment(clean_df, settings)
        ),
    }

    def write_result(name: str) -> DataFrame:
        return overwrite_table(result_builders[name](), f"{folder}/{name}")

    slowest_first = list(reversed(result_builders))
    result_dfs = run_concurrently(
        spark, (partial(write_result, name) for name in slowest_first)
    )
    return dict(zip(result_builders, reversed(result_dfs)))


def _model_report(records_df: DataFrame, experiment: Experiment) -> DataFrame:
    report_df = compare_models(experiment.scored_test_cells()).drop("positives")
    row_counts = {
        "scoped_rows": records_df.count(),
        "clean_rows": sum(experiment.class_counts.values()),
        "injury_rows": experiment.class_counts.get(1, 0),
    }
    count_columns = (
        F.lit(count).cast("bigint").alias(name) for name, count in row_counts.items()
    )
    return report_df.select("model", *count_columns, *report_df.columns[1:])
