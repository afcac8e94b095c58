"""DuckDB SQL for the expected output of the ``feed`` jobs once all messages are processed."""

from crashlens.plans.register_sql import stages
from crashlens.plans.updates_sql import LATEST_MESSAGES

_WITH_MESSAGES = f"""
WITH messages AS (SELECT *, count(*) AS copies FROM collision_feed GROUP BY ALL),
{stages("messages")}"""

STREAM_CLEAN_MESSAGES = f"""{_WITH_MESSAGES}
SELECT message_id, collision_id, published_at, crash_date, borough, factor_group, vehicle_class,
    day_part, fractional_hour, severity
FROM complete"""

STREAM_LATEST_COLLISIONS = f"""
SELECT collision_id, message_id, published_at, first_published_at, versions,
    date_text, time_text, borough, injured, killed, factor, vehicle
FROM ({LATEST_MESSAGES}) JOIN (
    SELECT collision_id, min(published_at) AS first_published_at,
        count(DISTINCT message_id) AS versions
    FROM collision_feed GROUP BY ALL
) USING (collision_id)"""

STREAM_SEVERITY_COUNTS = f"""WITH latest AS ({LATEST_MESSAGES}), {stages("latest")}
SELECT borough, day_part, severity, count(*) AS count
FROM clean WHERE borough <> 'other' GROUP BY ALL"""

STREAM_DAY_PART_WINDOWS = f"""{_WITH_MESSAGES},
placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, crash_date + crash_time) AS window_start FROM parsed
)
SELECT window_start, count(DISTINCT collision_id) AS crashes,
    count(DISTINCT collision_id)
        FILTER (published_at < window_start + INTERVAL '7 days 6 hours') AS timely_crashes
FROM placed WHERE window_start IS NOT NULL GROUP BY window_start"""

STREAM_QUALITY_MONITOR = f"""{_WITH_MESSAGES}
SELECT published_at::DATE AS published_day, sum(copies)::BIGINT AS deliveries,
    count(*) AS messages,
    count(*) - count(crash_date) AS invalid_dates,
    count(*) - count(crash_time) AS invalid_times,
    count(*) - count(borough) AS null_boroughs,
    count(*) FILTER (injured IS NULL OR killed IS NULL) AS null_persons,
    count(*) - count(factor) AS null_factors,
    count(factor) - count(factor_group) AS unmapped_factors,
    count(*) - count(vehicle) AS null_vehicles
FROM parsed LEFT JOIN factor_groups USING (factor) GROUP BY published_day"""
