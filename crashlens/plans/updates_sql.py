"""DuckDB SQL equivalents of the jobs in ``updates``, implemented as full recomputations."""

from crashlens.plans.register_sql import stages

LATEST_MESSAGES = """
SELECT * FROM collision_feed QUALIFY row_number() OVER (
    PARTITION BY collision_id ORDER BY published_at DESC, message_id DESC) = 1"""

MERGE_AMENDMENTS = f"""
SELECT *, NULL::BIGINT AS message_id, 'kept' AS outcome
FROM collisions ANTI JOIN collision_feed USING (collision_id)
UNION ALL BY NAME
SELECT * EXCLUDE (published_at),
    if(collision_id IN (SELECT collision_id FROM collisions), 'updated', 'inserted') AS outcome
FROM ({LATEST_MESSAGES})"""

REFRESH_SEVERITY_COUNTS = f"""
WITH versions AS (
    SELECT *, collision_id IN (SELECT collision_id FROM collision_feed) AS amended FROM collisions
    UNION ALL BY NAME ({LATEST_MESSAGES})
), {stages("versions")}
SELECT month, borough, severity, count(*) - count(message_id) AS old_count,
    count(*) FILTER (amended) AS removed, count(message_id) AS added,
    old_count - removed + added AS new_count
FROM clean GROUP BY month, borough, severity"""

SEVERITY_REVISIONS = """
WITH graded AS (
    SELECT *, CASE WHEN injured IS NULL OR killed IS NULL THEN NULL
        WHEN killed > 0 OR injured > 4 THEN 'serious crash'
        WHEN injured > 0 THEN 'moderate crash' ELSE 'no injury crash' END AS severity
    FROM collision_feed
)
SELECT first_severity, latest_severity, count(*) AS count
FROM (
    SELECT first(severity ORDER BY published_at, message_id) AS first_severity,
        last(severity ORDER BY published_at, message_id) AS latest_severity
    FROM graded GROUP BY collision_id
) GROUP BY ALL"""
