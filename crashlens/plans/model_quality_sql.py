"""DuckDB reference query for the baseline metrics in ``model_quality``."""

from crashlens.plans.predictions_sql import BASELINE_RISK_SCORES

_CONFUSION_MATRICES = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, count(*) AS test_rows,
        count(*) FILTER (label = 1 AND {prediction_expr} = 1) AS tp,
        count(*) FILTER (label = 0 AND {prediction_expr} = 1) AS fp,
        count(*) FILTER (label = 1 AND {prediction_expr} = 0) AS fn,
        count(*) FILTER (label = 0 AND {prediction_expr} = 0) AS tn
    FROM baseline"""
    for model, prediction_expr in {
        "never": "0",
        "always": "1",
        "cell_rate": "prediction",
    }.items()
)

BASELINE_METRICS = f"""WITH baseline AS ({BASELINE_RISK_SCORES})
SELECT *, (tp + tn) / nullif(test_rows, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall, 2 * nullif(tp, 0) / (2 * tp + fp + fn) AS f1
FROM ({_CONFUSION_MATRICES})"""
