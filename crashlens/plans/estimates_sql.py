"""DuckDB SQL equivalent of the only ``estimates`` job with exact results."""

from crashlens.plans.register_sql import WITH_STAGES

APPROX_TIME_BINS = f"""{WITH_STAGES}
SELECT borough, cut_no::INT AS cut_no, len(times) AS row_count,
    times[ceil(cut_no * len(times) / 32)::BIGINT] AS cut_point
FROM (
    SELECT *, unnest(range(1, 32)) AS cut_no
    FROM (SELECT borough, list_sort(list(fractional_hour)) AS times FROM clean GROUP BY ALL)
)"""
