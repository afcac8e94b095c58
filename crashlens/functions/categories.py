"""Column expressions for mapping raw values to categories."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.literals import map_literal
from crashlens.rules import DAY_PARTS, MODERATE, NIGHT, NO_INJURY, OTHER, SERIOUS


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, falling back to ``default``."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def recode(text: Column, mapping: Mapping[str, str]) -> Column:
    """Map ``text`` by exact match, including case and whitespace; unmapped values become null."""
    return F.try_element_at(map_literal(mapping, "string", "string"), text)


def contains_fragment(lowercase_text: Column, substring: str) -> Column:
    """Check whether already lowercased text contains the literal ``substring``, ignoring case."""
    return lowercase_text.contains(substring.lower())


def classify_patterns(
    lowercase_text: Column, rules: Iterable[tuple[str, str]], default: str = OTHER
) -> Column:
    """Return the label of the first matching (substring, label) rule; nulls get ``default``."""
    cases = (
        (contains_fragment(lowercase_text, substring), label)
        for substring, label in rules
    )
    return first_match(cases, default)


def bucket_ranges(
    value: Column, ranges: Iterable[tuple[int, int, str]], default: str
) -> Column:
    """Return the label of the first half-open (low, high, label) range containing ``value``."""
    cases = (((value >= low) & (value < high), label) for low, high, label in ranges)
    return first_match(cases, default)


def day_part(hour: Column) -> Column:
    """Bucket ``hour`` into a six-hour period of the day; unknown hours default to night."""
    return bucket_ranges(hour, DAY_PARTS, NIGHT)


def classify_severity(
    injured: Column, killed: Column, serious_threshold: int = 4
) -> Column:
    """Classify a collision by its casualty counts.

    Any fatality or more than ``serious_threshold`` injuries is serious; other injuries are moderate.
    """
    is_serious = (killed > 0) | (injured > serious_threshold)
    return first_match([(is_serious, SERIOUS), (injured > 0, MODERATE)], NO_INJURY)


def injury_label(injured: Column, killed: Column) -> Column:
    """Return the models' target label: 1 if any injury or fatality is recorded, otherwise 0."""
    return F.when((injured > 0) | (killed > 0), 1).otherwise(0)
