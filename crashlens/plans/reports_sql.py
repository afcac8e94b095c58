"""DuckDB SQL equivalents of the jobs in ``reports``."""

from crashlens.plans.register_sql import SEVERITY_MEASURES, WITH_STAGES, ranked

_KNOWN_BOROUGH_ROWS = "clean WHERE borough <> 'other'"
_REPORTS = {
    "borough": ranked(_KNOWN_BOROUGH_ROWS, "borough, severity", 20),
    "day_part": ranked("clean", "day_part, severity", 20),
    "month": ranked("clean", "month, severity", 100),
    "borough_day_part": ranked(_KNOWN_BOROUGH_ROWS, "borough, day_part, severity", 20),
    "factor_group": ranked("clean", "factor_group, severity", 100),
    "vehicle_class": ranked("clean", "vehicle_class, severity", 100),
}
_REPORTS_UNION = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS report, * FROM ({query})" for name, query in _REPORTS.items()
)

# Append to the cleaning CTEs for any table of raw records.
ALL_REPORTS_FROM_CLEAN = f"""
SELECT report, position, borough, day_part, month, factor_group, vehicle_class, severity, count
FROM ({_REPORTS_UNION})"""

SEVERITY_COUNTS = (
    f"{WITH_STAGES} SELECT severity, count(*) AS count FROM clean GROUP BY ALL"
)
SEVERITY_BY_BOROUGH = WITH_STAGES + _REPORTS["borough"]
SEVERITY_BY_DAY_PART = WITH_STAGES + _REPORTS["day_part"]
SEVERITY_BY_MONTH = WITH_STAGES + _REPORTS["month"]
SEVERITY_BY_BOROUGH_DAY_PART = WITH_STAGES + _REPORTS["borough_day_part"]
SEVERITY_BY_FACTOR = WITH_STAGES + _REPORTS["factor_group"]
SEVERITY_BY_VEHICLE = WITH_STAGES + _REPORTS["vehicle_class"]

SEVERITY_CUBE = f"""{WITH_STAGES}
SELECT borough, day_part, month, factor_group, vehicle_class, {SEVERITY_MEASURES}
FROM clean GROUP BY CUBE (borough, day_part, month, factor_group, vehicle_class)
HAVING count(*) > 0"""

SEVERITY_YEAR_OVER_YEAR = f"""{WITH_STAGES},
grid AS (
    SELECT year, month, unnest(['no injury crash', 'moderate crash', 'serious crash']) AS severity
    FROM (SELECT DISTINCT year, month FROM complete)
),
counts AS (
    SELECT year, month, severity, count(collision_id) AS count
    FROM grid LEFT JOIN complete USING (year, month, severity) GROUP BY ALL
)
SELECT later.*, earlier.count AS previous_count, later.count / nullif(earlier.count, 0) AS ratio
FROM counts later LEFT JOIN counts earlier
    ON earlier.year = later.year - 1 AND earlier.month = later.month
    AND earlier.severity = later.severity"""

SEVERITY_BY_STREET = f"""{WITH_STAGES},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY street, factor_group) AS group_rows
    FROM clean WHERE street IS NOT NULL
)
SELECT street, {SEVERITY_MEASURES},
    count(DISTINCT cross_street) AS cross_streets,
    first(factor_group ORDER BY group_rows DESC, factor_group) AS top_factor_group,
    rank() OVER (ORDER BY count(*) DESC) AS crash_rank
FROM counted GROUP BY street"""

STREET_HOTSPOTS = f"""{WITH_STAGES},
crossings AS (
    SELECT borough, day_part, street, cross_street, count(*) AS crashes,
        sum(label)::BIGINT AS injury_crashes
    FROM {_KNOWN_BOROUGH_ROWS} AND street IS NOT NULL AND cross_street IS NOT NULL GROUP BY ALL
)
SELECT borough, day_part,
    row_number() OVER (PARTITION BY borough, day_part
        ORDER BY injury_crashes DESC, crashes DESC, street, cross_street)::INT AS position,
    street, cross_street, crashes, injury_crashes
FROM crossings WHERE injury_crashes > 0 QUALIFY position <= 10"""

SEVERITY_BY_VEHICLE_PAIR = f"""{WITH_STAGES},
pairs AS (
    SELECT *, CASE WHEN vehicle_2 IS NOT NULL THEN coalesce(
        (SELECT arg_min(rule.vehicle_class, rule_no) FROM vehicle_rules rule
         WHERE contains(lower(vehicle_2), lower(fragment))), 'other') END AS vehicle_2_class
    FROM clean
)
SELECT vehicle_class, vehicle_2_class, {SEVERITY_MEASURES} FROM pairs GROUP BY ALL"""

SEVERITY_BY_WEEKDAY_HOUR = f"""{WITH_STAGES}
SELECT isodow(crash_date)::INT AS weekday, hour, {SEVERITY_MEASURES} FROM clean GROUP BY ALL"""

INJURY_HOTSPOT_MAP = f"""{WITH_STAGES},
placed AS (
    SELECT floor(latitude * 200) AS y, floor(longitude * 200) AS x, label FROM clean
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND latitude <> 0 AND longitude <> 0
      AND isfinite(latitude + longitude)
),
cells AS (SELECT y, x, count(*) AS n, sum(label)::BIGINT AS hurt FROM placed GROUP BY ALL),
areas AS (
    SELECT own.y / 200 AS latitude, own.x / 200 AS longitude,
        own.n AS crashes, own.hurt AS injury_crashes,
        sum(near.n)::BIGINT AS area_crashes, sum(near.hurt)::BIGINT AS area_injury_crashes
    FROM cells own JOIN cells near
        ON near.y BETWEEN own.y - 1 AND own.y + 1 AND abs(near.x - own.x) <= 1
    GROUP BY ALL
)
SELECT * EXCLUDE (total, rate),
    coalesce((area_injury_crashes - rate * area_crashes) / nullif(
        sqrt(rate * (1 - rate) * area_crashes * (1 - area_crashes / total)), 0), 0) AS z_score
FROM (
    SELECT *, (SELECT count(*) FROM placed) AS total, (SELECT avg(label) FROM placed) AS rate
    FROM areas
)"""

UNUSUAL_CRASH_DAYS = f"""{WITH_STAGES},
daily AS (
    SELECT borough, crash_date, count(*) AS n
    FROM (SELECT coalesce(borough, 'other') AS borough, crash_date FROM scoped)
    GROUP BY GROUPING SETS ((borough, crash_date), (crash_date))
),
calendar AS (
    SELECT borough, DATE '2022-01-01' + unnest(range(365))::INT AS crash_date
    FROM (SELECT DISTINCT borough FROM daily)
),
filled AS (
    SELECT c.*, coalesce(n, 0) AS crashes FROM calendar c
    LEFT JOIN daily d ON c.borough IS NOT DISTINCT FROM d.borough AND c.crash_date = d.crash_date
),
compared AS (
    SELECT *, median(crashes) OVER (
        PARTITION BY borough, dayofweek(crash_date) ORDER BY crash_date
        ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING EXCLUDE CURRENT ROW) AS expected
    FROM filled
)
SELECT *, (crashes - expected) / sqrt(greatest(expected, 1)) AS score, abs(score) > 3 AS unusual
FROM compared"""
