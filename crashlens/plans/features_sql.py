"""DuckDB reference queries for the ``features`` jobs that can be expressed in SQL."""

from crashlens.models.encoding import CATEGORICAL_FEATURES
from crashlens.plans.register_sql import WITH_STAGES, unpivot_sql
from crashlens.rules import STUDY_YEAR

CLASS_WEIGHTED_ROWS = f"""{WITH_STAGES}
SELECT collision_id, label, count(*) OVER (PARTITION BY label) AS class_count,
    count(*) OVER () / class_count AS weight
FROM clean"""

HOLDOUT_SPLIT = f"{WITH_STAGES} SELECT collision_id, bucket, split.split FROM split"

_LEVEL_LISTS = ", ".join(
    f"coalesce((SELECT list(level ORDER BY level_index) FROM levels WHERE column_name = '{name}'),"
    f" []) AS {name}_levels"
    for name in CATEGORICAL_FEATURES
)
_UNSEEN_LEVEL_COUNT = " + ".join(
    f"(NOT list_contains({name}_levels, {name}::VARCHAR))::INT"
    for name in CATEGORICAL_FEATURES
)

_WITH_ENCODING = f"""{WITH_STAGES},
levels AS (
    SELECT column_name, level, count(*) AS count,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level) - 1)::INT
            AS level_index
    FROM {unpivot_sql("clean", CATEGORICAL_FEATURES)} GROUP BY column_name, level
),
encoded AS (
    SELECT collision_id, year, label, {_UNSEEN_LEVEL_COUNT} AS unseen_levels,
        flatten([
            [(level = borough)::DOUBLE FOR level IN borough_levels[:-2]],
            [fractional_hour, hour],
            [(level = month::VARCHAR)::DOUBLE FOR level IN month_levels[:-2]],
            [(level = factor_group)::DOUBLE FOR level IN factor_group_levels[:-2]],
            [(level = vehicle_class)::DOUBLE FOR level IN vehicle_class_levels[:-2]]
        ]) AS features,
        flatten([
            ['borough=' || level FOR level IN borough_levels[:-2]],
            ['fractional_hour', 'hour'],
            ['month=' || level FOR level IN month_levels[:-2]],
            ['factor_group=' || level FOR level IN factor_group_levels[:-2]],
            ['vehicle_class=' || level FOR level IN vehicle_class_levels[:-2]]
        ]) AS names
    FROM (SELECT *, {_LEVEL_LISTS} FROM complete)
)"""

CATEGORY_INDEXES = f"{_WITH_ENCODING} SELECT * FROM levels"

FEATURE_VECTORS = f"""{_WITH_ENCODING}
SELECT collision_id, label, features FROM encoded WHERE year = {STUDY_YEAR}"""

ENCODE_LATER_YEAR = f"""{_WITH_ENCODING}
SELECT collision_id, features, unseen_levels FROM encoded WHERE year = {STUDY_YEAR + 1}"""

BEST_SINGLE_SPLITS = f"""{_WITH_ENCODING},
inputs AS (
    SELECT generate_subscripts(features, 1)::INT - 1 AS slot, unnest(names) AS feature,
        unnest(features) AS threshold, label
    FROM encoded WHERE year = {STUDY_YEAR}
),
sides AS (
    SELECT DISTINCT slot, feature, threshold,
        count(*) OVER whole AS n, sum(label) OVER whole AS p,
        count(*) OVER below AS n_left, sum(label) OVER below AS p_left
    FROM inputs
    WINDOW whole AS (PARTITION BY slot), below AS (PARTITION BY slot ORDER BY threshold)
)
SELECT slot, feature, threshold,
    2 * (p * (1 - p / n) - p_left * (1 - p_left / n_left)
         - (p - p_left) * (1 - (p - p_left) / (n - n_left))) / n AS gain,
    n_left AS left_rows, p_left::BIGINT AS left_injury_rows
FROM sides WHERE n_left < n
QUALIFY row_number() OVER (PARTITION BY slot ORDER BY round(gain, 14) DESC, threshold) = 1"""

CLASS_WEIGHTS = (
    f"SELECT DISTINCT label, class_count, weight FROM ({CLASS_WEIGHTED_ROWS})"
)
