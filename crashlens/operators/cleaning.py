"""Validate, clean and categorize raw collision records.

``filter_to_year`` keeps the records of one year. ``categorize`` derives the category columns
without dropping rows, so profiles can report missing values. ``clean`` keeps only complete records
and assigns their severity. The vehicle class is never used for filtering, so ``classify_vehicles``
is a separate step. None of these steps shuffles, and all of them support streaming DataFrames.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import categories, parsing
from crashlens.rules import OTHER, STUDY_YEAR, FactorGroups, VehicleRules

ANALYSIS_COLUMNS = (
    "crash_date",
    "time_text",
    "borough",
    "injured",
    "killed",
    "factor",
    "vehicle",
)
CATEGORY_COLUMNS = ("factor_group", "vehicle_class", "month", "hour", "day_part")
CLEAN_COLUMNS = (*ANALYSIS_COLUMNS, *CATEGORY_COLUMNS, "fractional_hour", "severity")


def ends_in_year(year: int | None) -> Column:
    """Match the year on the raw text, allowing Parquet pushdown so other years are not parsed."""
    return F.lit(True) if year is None else F.col("date_text").endswith(f"/{year:04d}")


def in_scope(year: int | None = STUDY_YEAR) -> Column:
    """Check whether a record has a valid date in ``year``; ``None`` matches any year."""
    return ends_in_year(year) & parsing.is_date(F.col("date_text"))


def build_validation_rules(
    factor_groups: FactorGroups, year: int | None = STUDY_YEAR
) -> dict[str, Column]:
    """Return the ordered conditions a clean record must satisfy, keyed by violation name."""
    factor = F.col("factor")
    return {
        "invalid_date": parsing.is_date(F.col("date_text")),
        "other_year": ends_in_year(year),
        "invalid_time": parsing.is_time(F.col("time_text")),
        "null_persons": F.isnotnull("injured") & F.isnotnull("killed"),
        "null_factor": factor.isNotNull(),
        "unmapped_factor": factor.isin(list(factor_groups)),
        "null_vehicle": F.isnotnull("vehicle"),
    }


def is_clean(
    factor_groups: FactorGroups,
    year: int | None = STUDY_YEAR,
    require_persons: bool = True,
) -> Column:
    """Check whether a record passes all validation rules; the casualty count rule is optional."""
    rules = build_validation_rules(factor_groups, year)
    if not require_persons:
        del rules["null_persons"]
    cheapest_rule = rules.pop("other_year")
    return reduce(operator.and_, rules.values(), cheapest_rule)


def first_violation(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule a record violates, or null for a clean record."""
    return categories.first_match((~is_valid, name) for name, is_valid in rules.items())


def _with_date(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "crash_date", F.try_to_date("date_text", parsing.DATE_FORMAT)
    )


def _with_categories(
    records: DataFrame, factor_groups: FactorGroups, hour: Column
) -> DataFrame:
    return records.withColumns(
        {
            "borough": F.coalesce("borough", F.lit(OTHER)),
            "factor_group": categories.recode(F.col("factor"), factor_groups),
            "month": parsing.extract_month(F.col("date_text")),
            "hour": hour,
        }
    ).withColumn("day_part", categories.day_part(F.col("hour")))


def fail_on_malformed(records: DataFrame) -> DataFrame:
    """Fail on a non-null but invalid date or time, where dropping the row would hide an error."""
    for name, is_valid in (
        ("date_text", parsing.is_date),
        ("time_text", parsing.is_time),
    ):
        text = F.col(name)
        error_msg = F.format_string(f"Malformed {name}: '%s'", text)
        records = records.filter(
            F.assert_true(text.isNull() | is_valid(text), error_msg).isNull()
        )
    return records


def filter_to_year(records: DataFrame, year: int | None = STUDY_YEAR) -> DataFrame:
    """Keep records with a valid date in ``year`` and add the parsed date as ``crash_date``."""
    return _with_date(records.filter(in_scope(year)))


def categorize(records: DataFrame, factor_groups: FactorGroups) -> DataFrame:
    """Fill null boroughs and add ``factor_group``, ``month``, ``hour`` and ``day_part``."""
    time_text = F.col("time_text")
    hour = F.when(parsing.is_time(time_text), parsing.extract_hour(time_text))
    return _with_categories(records, factor_groups, hour)


def classify_vehicles(
    records: DataFrame, rules: VehicleRules, column: str = "vehicle"
) -> DataFrame:
    """Add ``<column>_class`` using the lowest-numbered rule that matches the vehicle text."""
    patterns = [(rule.fragment, rule.vehicle_class) for rule in sorted(rules)]
    # Use a temporary column so the text is lowercased once per row instead of once per rule.
    return (
        records.withColumn("_lowered", F.lower(column))
        .withColumn(
            f"{column}_class", categories.classify_patterns(F.col("_lowered"), patterns)
        )
        .drop("_lowered")
    )


def clean(
    records: DataFrame,
    factor_groups: FactorGroups,
    year: int | None = STUDY_YEAR,
    require_persons: bool = True,
) -> DataFrame:
    """Keep valid records and add categories, ``fractional_hour``, ``severity`` and ``label``."""
    time_text = F.col("time_text")
    injured = F.col("injured")
    killed = F.col("killed")
    valid_df = _with_date(
        records.filter(is_clean(factor_groups, year, require_persons))
    )
    return _with_categories(
        valid_df, factor_groups, parsing.extract_hour(time_text)
    ).withColumns(
        {
            "fractional_hour": parsing.fractional_hour(
                F.col("hour"), parsing.extract_minute(time_text)
            ),
            "severity": categories.classify_severity(injured, killed),
            "label": categories.injury_label(injured, killed),
        }
    )


def has_known_borough() -> Column:
    """Check that the borough is neither null nor the ``OTHER`` placeholder."""
    return F.col("borough") != OTHER


def place_in_cell(
    records: DataFrame,
    keys: Sequence[str],
    factor_groups: FactorGroups,
    year: int | None,
) -> DataFrame:
    """Add ``cell``: a struct of the grouping ``keys`` for clean records, otherwise null."""
    severity = categories.classify_severity(F.col("injured"), F.col("killed"))
    categorized_df = _with_categories(
        records, factor_groups, parsing.extract_hour(F.col("time_text"))
    )
    return categorized_df.withColumn("severity", severity).withColumn(
        "cell", F.when(is_clean(factor_groups, year), F.struct(*keys))
    )
