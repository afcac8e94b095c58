"""DuckDB reference queries for the ``preparation`` jobs."""

from crashlens.plans.register_sql import WITH_STAGES
from crashlens.rules import STUDY_YEAR
from crashlens.sources.tables import RECORD_COLUMNS

CATEGORIZE_COLLISIONS = f"""{WITH_STAGES}
SELECT collision_id, borough, factor_group, vehicle_class, month, hour, day_part
FROM categorized WHERE year = {STUDY_YEAR}"""

CLEAN_COLLISIONS = f"""{WITH_STAGES}
SELECT collision_id, crash_date, time_text, borough, injured, killed, factor, vehicle,
    factor_group, vehicle_class, month, hour, day_part, fractional_hour, severity
FROM clean"""

CLEANING_LOSSES = f"""{WITH_STAGES},
judged AS (
    SELECT label, CASE
        WHEN crash_date IS NULL THEN 1
        WHEN year(crash_date) <> {STUDY_YEAR} THEN 2
        WHEN crash_time IS NULL THEN 3
        WHEN injured IS NULL OR killed IS NULL THEN 4
        WHEN factor IS NULL THEN 5
        WHEN factor NOT IN (SELECT factor FROM factor_groups) THEN 6
        WHEN vehicle IS NULL THEN 7
        ELSE 8 END AS position
    FROM parsed
),
outcomes(position, outcome) AS (
    VALUES (1, 'invalid_date'), (2, 'other_year'), (3, 'invalid_time'), (4, 'null_persons'),
        (5, 'null_factor'), (6, 'unmapped_factor'), (7, 'null_vehicle'), (8, 'kept')
)
SELECT position, outcome, count(label) AS row_count, count(*) FILTER (label = 1) AS injury_rows
FROM outcomes LEFT JOIN judged USING (position) GROUP BY ALL"""

# DuckDB measures edit distance in bytes, so replace each non-ASCII character with one byte first.
UNMAPPED_FACTORS = f"""{WITH_STAGES},
unmapped AS (
    SELECT factor, count(*) AS count,
        regexp_replace(lower(factor), '[^[:ascii:]]', '?', 'g') AS lowered
    FROM scoped ANTI JOIN factor_groups USING (factor) WHERE factor IS NOT NULL GROUP BY factor
)
SELECT unmapped.factor, count, entry.factor AS suggested_factor,
    entry.factor_group AS suggested_group,
    levenshtein(lowered, lower(entry.factor))::INT AS distance
FROM unmapped LEFT JOIN factor_groups entry ON levenshtein(lowered, lower(entry.factor)) <= 2
QUALIFY row_number() OVER (PARTITION BY unmapped.factor ORDER BY distance, entry.factor) = 1"""

VEHICLE_RULE_COVERAGE = f"""{WITH_STAGES},
matches AS (
    SELECT rule_no, vehicle, count(*) AS n,
        rule_no = min(rule_no) OVER (PARTITION BY vehicle) AS won
    FROM scoped JOIN vehicle_rules ON contains(lower(vehicle), lower(fragment))
    GROUP BY rule_no, vehicle
)
SELECT rule_no, fragment, vehicle_class,
    coalesce(sum(n), 0)::BIGINT AS matched_rows,
    coalesce(sum(n) FILTER (won), 0)::BIGINT AS won_rows,
    count(*) FILTER (won) AS won_texts,
    first(vehicle ORDER BY n DESC, vehicle) FILTER (won) AS top_text
FROM vehicle_rules LEFT JOIN matches USING (rule_no) GROUP BY ALL"""

FILL_BOROUGH_FROM_STREET = f"""{WITH_STAGES},
evidence AS (SELECT * FROM collisions WHERE borough <> 'other'),
crossings AS (
    SELECT street, cross_street, borough AS by_crossing
    FROM evidence GROUP BY street, cross_street, borough
    QUALIFY row_number() OVER (
        PARTITION BY street, cross_street ORDER BY count(*) DESC, borough) = 1
),
streets AS (
    SELECT street, borough AS by_street FROM evidence GROUP BY street, borough
    QUALIFY row_number() OVER (PARTITION BY street ORDER BY count(*) DESC, borough) = 1
)
SELECT collision_id, coalesce(scoped.borough, by_crossing, by_street, 'other') AS borough,
    CASE WHEN scoped.borough IS NOT NULL THEN 'given'
         WHEN by_crossing IS NOT NULL THEN 'crossing'
         WHEN by_street IS NOT NULL THEN 'street'
         ELSE 'default' END AS origin
FROM scoped LEFT JOIN crossings USING (street, cross_street) LEFT JOIN streets USING (street)"""

SCOPE_COLLISIONS = f"""{WITH_STAGES}
SELECT collision_id, crash_date, time_text, borough, injured, killed, factor, vehicle FROM scoped"""

UNCLASSIFIED_VEHICLES = f"""{WITH_STAGES}
SELECT row_number() OVER (ORDER BY count(*) DESC, lower(vehicle))::INT AS position,
    lower(vehicle) AS vehicle_text, count(*) AS crashes, sum(label)::BIGINT AS injury_crashes,
    avg(label) AS injury_rate
FROM scoped ANTI JOIN vehicle_rules ON contains(lower(vehicle), lower(fragment))
WHERE vehicle IS NOT NULL GROUP BY lower(vehicle)"""

REPEATED_COLLISIONS = f"""
SELECT collision_id, min(collision_id) OVER alike AS first_collision_id,
    count(*) OVER alike AS entries
FROM collisions WINDOW alike AS (PARTITION BY {", ".join(RECORD_COLUMNS)})
QUALIFY collision_id > first_collision_id"""
