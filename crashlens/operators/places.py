"""Aggregations by street, intersection and grid cell. Location keys can be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.categories import first_match
from crashlens.functions.statistics import chi_square_2x2, most_frequent, sum_if
from crashlens.operators.cleaning import has_known_borough
from crashlens.operators.counting import (
    grand_total,
    injury_measures,
    severity_measures,
    sum_by,
)
from crashlens.operators.joins import lookup_join
from crashlens.operators.ranking import rank_by_count, top_k_per_group
from crashlens.rules import OTHER, SEVERITIES
from crashlens.runtime import materialize

INTERSECTION_COLUMNS = ("street", "cross_street")


def impute_boroughs(collisions_df: DataFrame, condition: Column) -> DataFrame:
    """Return ``collision_id``, ``borough`` and its ``origin`` for rows matching ``condition``.

    A missing borough is imputed with the most frequent borough at the same intersection across the
    full dataset, falling back to the same street and then to ``OTHER``. The value is computed once
    per intersection, so rows without a borough need a single join and the other rows need none.
    """
    # Structs with null fields compare equal, so this join key also matches a null cross street.
    site = F.struct(*INTERSECTION_COLUMNS).alias("site")
    relevant_df = collisions_df.filter(
        has_known_borough() | (condition & F.isnull("borough"))
    )
    counts = materialize(
        relevant_df.filter(F.isnotnull("street")).groupBy(site, "borough").count()
    )
    top_borough = most_frequent(F.col("borough"), F.col("count"))
    streets = sum_by(counts, ["site.street", "borough"], ["count"])
    streets = streets.groupBy("street").agg(top_borough.alias("by_street"))
    intersections = (
        counts.groupBy("site")
        .agg(
            top_borough.alias("winner"),
            F.bool_or(F.isnull("borough")).alias("is_needed"),
        )
        .filter("is_needed")
        .select(
            "site",
            "site.street",
            F.when(F.isnotnull("site.cross_street"), F.col("winner")).alias(
                "by_crossing"
            ),
        )
    )
    borough_lookup = lookup_join(intersections, streets, ["street"]).drop("street")

    records = collisions_df.filter(condition)
    missing = records.filter(F.isnull("borough")).select("collision_id", site)
    origins = [
        (F.isnotnull("by_crossing"), "crossing"),
        (F.isnotnull("by_street"), "street"),
    ]
    imputed = lookup_join(missing, borough_lookup, ["site"]).select(
        "collision_id",
        F.coalesce("by_crossing", "by_street", F.lit(OTHER)).alias("borough"),
        first_match(origins, "default").alias("origin"),
    )
    present = records.filter(F.isnotnull("borough"))
    return present.select(
        "collision_id", "borough", F.lit("given").alias("origin")
    ).union(imputed)


def top_intersections_by_injuries(
    clean_df: DataFrame, by: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` intersections with the most injury crashes in each ``by`` group."""
    intersections = (
        clean_df.dropna(subset=INTERSECTION_COLUMNS)
        .groupBy(*by, *INTERSECTION_COLUMNS)
        .agg(*injury_measures())
        .filter(F.col("injury_crashes") > 0)
    )
    order = [F.desc("injury_crashes"), F.desc("crashes"), *INTERSECTION_COLUMNS]
    return top_k_per_group(intersections, by, order, k).select(
        *by, "position", *INTERSECTION_COLUMNS, "crashes", "injury_crashes"
    )


def street_summary(clean_df: DataFrame) -> DataFrame:
    """Return each street's severity counts, cross street count, top factor group and rank."""
    # Grouping sets aggregate each street by cross street and by factor group in a single scan.
    counts = (
        clean_df.filter(F.isnotnull("street"))
        .groupingSets(
            [INTERSECTION_COLUMNS, ("street", "factor_group")],
            *INTERSECTION_COLUMNS,
            "factor_group",
        )
        .agg(*severity_measures())
    )
    is_factor_row = F.isnotnull("factor_group")
    streets = counts.groupBy("street").agg(
        *(
            sum_if(F.col(name), is_factor_row).alias(name)
            for name in ("crashes", *SEVERITIES)
        ),
        F.count("cross_street").alias("cross_streets"),
        most_frequent(F.col("factor_group"), F.col("crashes")).alias(
            "top_factor_group"
        ),
    )
    return rank_by_count(materialize(streets), "crashes", "crash_rank")


def aggregate_injuries_by_grid(clean_df: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return crash counts for each non-empty grid cell, keyed by its south-west corner.

    The ``area_`` counts cover the cell and its eight neighbours, so a cluster on a cell boundary is
    not split. ``z_score`` is the number of standard errors by which the area's injury rate exceeds
    the rate elsewhere. A coordinate of 0 means unknown in the source data and is excluded.
    """
    measures = ["crashes", "injury_crashes"]
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_bounds = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    cells = materialize(
        clean_df.filter(in_bounds & (latitude != 0) & (longitude != 0))
        .groupBy(
            F.floor(latitude * cells_per_degree).alias("y"),
            F.floor(longitude * cells_per_degree).alias("x"),
        )
        .agg(*injury_measures())
    )
    is_central_cell = (F.col("y") == F.col("area_y")) & (F.col("x") == F.col("area_x"))
    areas = (
        cells.withColumn(
            "area_y", F.explode(F.sequence(F.col("y") - 1, F.col("y") + 1))
        )
        .withColumn("area_x", F.explode(F.sequence(F.col("x") - 1, F.col("x") + 1)))
        .groupBy("area_y", "area_x")
        .agg(
            *(sum_if(F.col(name), is_central_cell).alias(name) for name in measures),
            *(F.sum(name).alias(f"area_{name}") for name in measures),
        )
        .filter(F.col("crashes") > 0)
        .withColumns({f"all_{name}": grand_total(cells, name) for name in measures})
    )
    area_crashes = F.col("area_crashes")
    area_injury = F.col("area_injury_crashes")
    total_crashes = F.col("all_crashes")
    total_injury = F.col("all_injury_crashes")
    z_sign = F.signum(area_injury / area_crashes - total_injury / total_crashes)
    z_magnitude = F.sqrt(
        chi_square_2x2(area_crashes, area_injury, total_crashes, total_injury)
    )
    return areas.select(
        (F.col("area_y") / cells_per_degree).alias("latitude"),
        (F.col("area_x") / cells_per_degree).alias("longitude"),
        *measures,
        area_crashes,
        area_injury,
        (z_sign * z_magnitude).alias("z_score"),
    )
