"""DuckDB SQL equivalents of the ``associations`` jobs that can be expressed in SQL."""

from itertools import combinations

from crashlens.plans.register_sql import WITH_STAGES, unpivot_sql
from crashlens.rules import DIMENSIONS, STUDY_YEAR

INJURY_RISK_BY_LEVEL = f"""{WITH_STAGES},
fourfold AS (
    SELECT column_name, level, sum(label) AS a, sum(1 - label) AS b,
        (SELECT sum(label) FROM clean) - sum(label) AS c,
        (SELECT sum(1 - label) FROM clean) - sum(1 - label) AS d
    FROM {unpivot_sql("clean", DIMENSIONS)} GROUP BY column_name, level
)
SELECT column_name, level, (a + b)::BIGINT AS crashes, a::BIGINT AS injury_crashes,
    a / (a + b) AS injury_rate,
    injury_rate / nullif(c / nullif(c + d, 0), 0) AS relative_risk,
    a * d / nullif(b * c, 0) AS odds_ratio
FROM fourfold"""

FEATURE_ASSOCIATIONS = WITH_STAGES + " UNION ALL ".join(f"""
SELECT '{a}' AS column_a, '{b}' AS column_b,
    coalesce(sum((observed - expected) ** 2 / expected), 0) AS statistic,
    greatest(count(DISTINCT {a}) - 1, 0) * (count(DISTINCT {b}) - 1) AS degrees_of_freedom,
    sqrt(sum((observed - expected) ** 2 / expected) / sum(observed)
         / nullif(least(count(DISTINCT {a}), count(DISTINCT {b})) - 1, 0)) AS cramers_v
FROM (
    SELECT {a}, {b}, coalesce(n, 0) AS observed, n_a * n_b / total AS expected
    FROM (SELECT {a}, count(*) AS n_a, sum(count(*)) OVER () AS total FROM clean GROUP BY {a})
    JOIN (SELECT {b}, count(*) AS n_b, sum(count(*)) OVER () AS total FROM clean GROUP BY {b})
        USING (total)
    LEFT JOIN (SELECT {a}, {b}, count(*) AS n FROM clean GROUP BY ALL) USING ({a}, {b})
)""" for a, b in combinations(DIMENSIONS, 2))

_COMBINATIONS = " UNION ALL ".join(
    f"""
    SELECT format('{" & ".join(name + "={}" for name in subset)}', {", ".join(subset)})
            AS combination,
        count(*) AS crashes, sum(label)::BIGINT AS injury_crashes
    FROM clean GROUP BY {", ".join(subset)}"""
    for size in (2, 3)
    for subset in combinations(DIMENSIONS, size)
)

INTERACTION_SCREEN = f"""{WITH_STAGES},
fourfold AS (
    SELECT *, injury_crashes::DOUBLE AS a, crashes - a AS b,
        (SELECT sum(label) FROM clean) - a AS c, (SELECT sum(1 - label) FROM clean) - b AS d
    FROM ({_COMBINATIONS})
),
tested AS (
    SELECT combination, crashes, injury_crashes,
        coalesce((a + b + c + d) * (a * d - b * c) ** 2
                 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0), 0) AS statistic
    FROM fourfold
)
SELECT row_number() OVER (ORDER BY round(statistic, 6) DESC, combination)::INT AS position, *
FROM tested QUALIFY position <= 100"""

_DRIFT_COLUMNS = ("borough", "day_part", "factor_group", "vehicle_class", "severity")

CATEGORY_DRIFT = f"""{WITH_STAGES},
counts AS (
    SELECT column_name, level, count(*) FILTER (year = {STUDY_YEAR}) AS base_count,
        count(*) FILTER (year = {STUDY_YEAR + 1}) AS later_count
    FROM {unpivot_sql("complete", _DRIFT_COLUMNS)}
    WHERE year IN ({STUDY_YEAR}, {STUDY_YEAR + 1}) GROUP BY ALL
),
shares AS (
    SELECT *, base_count / nullif(sum(base_count) OVER whole, 0) AS base_share,
        later_count / nullif(sum(later_count) OVER whole, 0) AS later_share
    FROM counts WINDOW whole AS (PARTITION BY column_name)
)
SELECT *, (later_share - base_share) * ln(nullif(later_share, 0) / nullif(base_share, 0)) AS drift
FROM shares"""

ADJUSTED_INJURY_ODDS = WITH_STAGES + " UNION ALL ".join(f"""
SELECT '{column}' AS column_name, level, sum(a + b)::BIGINT AS crashes,
    sum(a * d / (a + b + c + d)) / nullif(sum(b * c / (a + b + c + d)), 0) AS adjusted_odds_ratio
FROM (
    SELECT {column}::VARCHAR AS level, sum(label) AS a, sum(1 - label) AS b,
        sum(sum(label)) OVER alike - sum(label) AS c,
        sum(sum(1 - label)) OVER alike - sum(1 - label) AS d
    FROM clean GROUP BY {", ".join(DIMENSIONS)}
    WINDOW alike AS (PARTITION BY {", ".join(name for name in DIMENSIONS if name != column)})
) GROUP BY level""" for column in DIMENSIONS)
