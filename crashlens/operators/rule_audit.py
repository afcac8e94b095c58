"""Coverage audits that help keep the lookup tables up to date.

Rows are aggregated by text value first, so the expensive matching runs once per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.categories import contains_fragment, first_match, injury_label
from crashlens.functions.literals import array_literal
from crashlens.functions.statistics import most_frequent, sum_if
from crashlens.operators.counting import injury_measures, fill_missing_keys
from crashlens.rules import FactorGroups, VehicleRules


def suggest_factors(
    df: DataFrame, factor_groups: FactorGroups, max_distance: int = 2
) -> DataFrame:
    """Return each unmapped ``factor`` with its ``count`` and closest lookup entry, if any.

    Matching uses case-insensitive Levenshtein distance, up to ``max_distance``. Ties are broken
    lexicographically.
    """
    entries = array_literal(
        [
            {"factor": f, "lowered": f.lower(), "group": g}
            for f, g in factor_groups.items()
        ],
        "array<struct<factor: string, lowered: string, group: string>>",
    )

    def score_entry(entry: Column) -> Column:
        distance = F.levenshtein("lowered", entry["lowered"], max_distance)
        return F.struct(
            distance.alias("distance"),
            entry["factor"].alias("suggested_factor"),
            entry["group"].alias("suggested_group"),
        )

    candidates = F.filter(
        F.transform(entries, score_entry), lambda entry: entry["distance"] >= 0
    )
    return (
        df.filter(F.isnotnull("factor") & ~F.col("factor").isin(list(factor_groups)))
        .groupBy("factor")
        .count()
        .withColumn("lowered", F.lower("factor"))
        .withColumn("best", F.array_min(candidates))
        .select(
            "factor",
            "count",
            "best.suggested_factor",
            "best.suggested_group",
            "best.distance",
        )
    )


def compute_rule_coverage(df: DataFrame, rules: VehicleRules) -> DataFrame:
    """Count the rows each vehicle rule matches, and the rows and distinct values it classifies."""
    rule_matches = (
        F.when(contains_fragment(F.col("lowered"), rule.fragment), rule.rule_no)
        for rule in rules
    )
    matched_df = (
        df.groupBy("vehicle")
        .count()
        .withColumn("lowered", F.lower("vehicle"))
        .withColumn(
            "matching", F.array_compact(F.array(*rule_matches).cast("array<bigint>"))
        )
        .withColumn("rule_no", F.explode("matching"))
    )
    count = F.col("count")
    is_first_match = F.col("rule_no") == F.array_min("matching")
    coverage = matched_df.groupBy("rule_no").agg(
        sum_if(count).alias("matched_rows"),
        sum_if(count, is_first_match).alias("won_rows"),
        F.count_if(is_first_match).alias("won_texts"),
        most_frequent(F.when(is_first_match, F.col("vehicle")), count).alias(
            "top_text"
        ),
    )
    return fill_missing_keys(
        coverage,
        rules,
        "rule_no bigint, fragment string, vehicle_class string",
        {"matched_rows": 0, "won_rows": 0, "won_texts": 0},
    )


def find_unmatched_vehicles(df: DataFrame, rules: VehicleRules) -> DataFrame:
    """Return crash counts and injury rate per lower-cased ``vehicle_text`` that no rule matches."""
    text = F.col("vehicle_text")
    matches = first_match(
        ((contains_fragment(text, rule.fragment), True) for rule in rules), False
    )
    return (
        df.withColumn("label", injury_label(F.col("injured"), F.col("killed")))
        .groupBy(F.lower("vehicle").alias("vehicle_text"))
        .agg(*injury_measures())
        .filter(text.isNotNull() & ~matches)
        .withColumn("injury_rate", F.col("injury_crashes") / F.col("crashes"))
    )
