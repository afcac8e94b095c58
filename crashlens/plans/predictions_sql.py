"""DuckDB reference query for the baseline risk scores in ``predictions``."""

from crashlens.plans.register_sql import WITH_STAGES

BASELINE_RISK_SCORES = f"""{WITH_STAGES},
rates AS (
    SELECT factor_group, vehicle_class, count(*) AS n, sum(label) / count(*) AS rate
    FROM split WHERE bucket < 80 GROUP BY ALL
),
scored AS (
    SELECT collision_id, label, coalesce(n, 0) AS support,
        coalesce(rate, (SELECT sum(label) / count(*) FROM split WHERE bucket < 80), 0)
            AS probability
    FROM split LEFT JOIN rates USING (factor_group, vehicle_class) WHERE bucket >= 80
)
SELECT *, (probability > 0.48)::INT AS prediction FROM scored"""
