"""DuckDB reference queries for the ``profiles`` jobs."""

from crashlens.operators.cleaning import ANALYSIS_COLUMNS, CATEGORY_COLUMNS
from crashlens.plans.register_sql import WITH_STAGES, ranked, unpivot_sql
from crashlens.rules import STUDY_YEAR

_STUDY_YEAR_ROWS = f"categorized WHERE year = {STUDY_YEAR}"
_MONTHLY_COLUMNS = (
    "date_text time_text borough zip_code street cross_street "
    "injured killed factor factor_2 vehicle vehicle_2"
).split()

PROFILE_COLLISIONS = WITH_STAGES + " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
    count(DISTINCT {name}) AS distinct_count
FROM scoped""" for name in ANALYSIS_COLUMNS)

NULL_PROFILE_CATEGORIZED = WITH_STAGES + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count FROM {_STUDY_YEAR_ROWS}"
    for name in (*ANALYSIS_COLUMNS, *CATEGORY_COLUMNS)
)

PROFILE_BY_MONTH = f"""{WITH_STAGES},
value_counts AS (
    SELECT coalesce(strftime(crash_date, '%Y-%m'), 'invalid') AS period, column_name, level,
        count(*) AS n
    FROM {unpivot_sql("parsed", _MONTHLY_COLUMNS)} GROUP BY ALL
)
SELECT period, column_name, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (level IS NULL), 0)::BIGINT AS null_count,
    count(level) AS distinct_count,
    first(level ORDER BY n DESC, level) FILTER (level IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (level IS NOT NULL), 0) AS top_count
FROM value_counts GROUP BY ALL"""

FACTOR_FREQUENCY = WITH_STAGES + ranked("scoped", "factor", 100)

VEHICLE_FREQUENCY = WITH_STAGES + ranked("scoped", "vehicle", 100)

FACTOR_GROUP_COUNTS = f"""{WITH_STAGES}
SELECT factor_group, count(*) AS count FROM {_STUDY_YEAR_ROWS} GROUP BY ALL"""

VEHICLE_CLASS_COUNTS = f"""{WITH_STAGES}
SELECT vehicle_class, count(*) AS count FROM {_STUDY_YEAR_ROWS} GROUP BY ALL"""

DAY_PART_COUNTS = WITH_STAGES + ranked(_STUDY_YEAR_ROWS, "day_part", 20)
