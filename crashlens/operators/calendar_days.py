"""Anomaly detection on daily counts against a same-weekday baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASELINE_WEEKS_EACH_SIDE = 4
ANOMALY_THRESHOLD = 3


def score_days(daily_counts: DataFrame, by: str, year: int) -> DataFrame:
    """Score every ``crash_date`` in ``year`` per group, filling missing days with 0 ``crashes``.

    ``expected`` is the median for the same weekday over the four weeks before and after, limited
    to dates within the year. ``score`` is the deviation from it in Poisson standard deviations.
    Each group's series is one row of at most 366 counts, so this scales to any number of groups.
    """
    days = F.sequence(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 31)))
    crashes_by_date = F.map_from_entries(
        F.collect_list(F.struct("crash_date", "crashes"))
    )
    series = F.transform(
        days, lambda day: F.zeroifnull(F.try_element_at("by_date", day))
    )

    week_offsets = [
        week
        for week in range(-BASELINE_WEEKS_EACH_SIDE, BASELINE_WEEKS_EACH_SIDE + 1)
        if week
    ]
    baseline_counts = F.array(
        *(F.get("series", F.col("day") + 7 * week) for week in week_offsets)
    )
    median = F.expr("(peers[(size(peers) - 1) div 2] + peers[size(peers) div 2]) / 2")
    score = (F.col("crashes") - F.col("expected")) / F.sqrt(
        F.greatest("expected", F.lit(1))
    )
    return (
        daily_counts.groupBy(by)
        .agg(crashes_by_date.alias("by_date"))
        .select(by, series.alias("series"))
        .select("*", F.posexplode(days).alias("day", "crash_date"))
        .withColumn("peers", F.sort_array(F.array_compact(baseline_counts)))
        .select(
            by,
            "crash_date",
            F.get("series", "day").alias("crashes"),
            median.alias("expected"),
        )
        .withColumn("score", score)
        .withColumn("unusual", F.abs("score") > ANOMALY_THRESHOLD)
    )
