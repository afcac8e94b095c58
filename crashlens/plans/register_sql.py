"""The cleaning stages in DuckDB SQL.

Each ``*_sql`` module restates the jobs beside it as plainly as SQL can, with no regard for scale.
The tests compare every job with its statement.
"""

from __future__ import annotations

from collections.abc import Iterable

from crashlens.rules import STUDY_YEAR


def stages(records: str = "collisions") -> str:
    """Common table expressions from ``parsed`` to ``split``, over a table of raw records."""
    return f"""
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_text, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
              AND NOT ends_with(date_text, '0000')
             THEN try_strptime(date_text, '%m/%d/%Y')::DATE END AS crash_date,
        CASE WHEN regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
             THEN try_strptime(time_text, '%H:%M')::TIME END AS crash_time,
        CASE WHEN injured > 0 OR killed > 0 THEN 1 ELSE 0 END AS label
    FROM {records}
),
scoped AS (SELECT * FROM parsed WHERE year(crash_date) = {STUDY_YEAR}),
categorized AS (
    SELECT parsed.* REPLACE (coalesce(borough, 'other') AS borough),
        factor_group,
        coalesce((SELECT arg_min(vehicle_class, rule_no) FROM vehicle_rules
                  WHERE contains(lower(vehicle), lower(fragment))), 'other') AS vehicle_class,
        year(crash_date)::INT AS year,
        month(crash_date)::INT AS month,
        hour(crash_time)::INT AS hour,
        ['midnight', 'morning', 'afternoon', 'evening'][coalesce(hour(crash_time), 0) // 6 + 1]
            AS day_part,
        hour(crash_time) + minute(crash_time) / 60 AS fractional_hour,
        CASE WHEN killed > 0 OR injured > 4 THEN 'serious crash'
             WHEN injured > 0 THEN 'moderate crash'
             ELSE 'no injury crash' END AS severity
    FROM parsed LEFT JOIN factor_groups USING (factor)
    WHERE crash_date IS NOT NULL
),
complete AS (
    SELECT * FROM categorized
    WHERE hour IS NOT NULL AND injured IS NOT NULL AND killed IS NOT NULL
      AND vehicle IS NOT NULL AND factor_group IS NOT NULL
),
clean AS (SELECT * FROM complete WHERE year = {STUDY_YEAR}),
split AS (
    SELECT *,
        (('0x' || left(md5('42:' || collision_id), 8))::BIGINT % 100)::INT AS bucket,
        if(bucket >= 80, 'test', 'train') AS split
    FROM clean
)"""


def unpivot_sql(table: str, columns: Iterable[str]) -> str:
    """A subquery with each row of ``table`` once per column, as ``column_name`` and ``level``."""
    selects = (
        f"SELECT *, '{name}' AS column_name, {name}::VARCHAR AS level FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


WITH_STAGES = f"WITH {stages()}"

SEVERITY_MEASURES = """
    count(*) AS crashes,
    count(*) FILTER (severity = 'no injury crash') AS no_injury,
    count(*) FILTER (severity = 'moderate crash') AS moderate,
    count(*) FILTER (severity = 'serious crash') AS serious"""


def ranked(rows: str, keys: str, limit: int) -> str:
    """A query for the ``limit`` most frequent combinations of ``keys`` in ``rows``."""
    ties = ", ".join(f"{key} NULLS FIRST" for key in keys.split(", "))
    return f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, {ties})::INT AS position,
    {keys}, count(*) AS count
FROM {rows} GROUP BY {keys} QUALIFY position <= {limit}"""
