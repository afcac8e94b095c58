"""Tests for cleaning step order, predicate pushdown and column pruning."""

import pytest
from pyspark.sql import functions as F

from crashlens.operators import cleaning, sampling
from crashlens.plans import (
    associations,
    associations_sql,
    features,
    features_sql,
    predictions,
    predictions_sql,
    preparation,
    reports,
    reports_sql,
)
from crashlens.plans.register import CollisionViews, default_clean_folder
from crashlens.rules import FACTOR_GROUPS, VEHICLE_RULES
from crashlens.sources.stored import VersionedTable
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.datasets import make_df, record, write_tables


def test_classify_vehicles_uses_first_matching_rule(spark):
    expected = {
        "4 dr SEDAN": "sedan",
        "Taxi Sedan": "sedan",
        "Station Wagon/SUV": "SUV",
        "Minibus": "bus",
        "Truck Cab": "truck",
        "Motorbike": "bike",
        "Motorscooter": "motorcycle",
        "Pedicab": "taxi",
        "Minivan": "van",
        "E-Scooter": "scooter",
        "SUV": "other",
        "Sedán": "other",
        None: "other",
    }
    raw_df = make_df(spark, "collisions", [record(vehicle=text) for text in expected])
    classified_df = cleaning.classify_vehicles(raw_df, VEHICLE_RULES[::-1])
    assert (
        dict(collect_rows(classified_df.select("vehicle", "vehicle_class"))) == expected
    )


def test_incomplete_records_are_categorized_but_dropped_by_clean(spark):
    fields = ["borough", "time_text", "vehicle", "factor", "injured", "killed"]
    raw_df = make_df(
        spark, "collisions", [record(i, **{f: None}) for i, f in enumerate(fields)]
    )
    categorized_df = cleaning.categorize(cleaning.filter_to_year(raw_df), FACTOR_GROUPS)
    assert collect_rows(categorized_df.select("borough", "day_part", "factor_group"))[
        :4
    ] == [
        ("other", "morning", "road issue"),
        ("EAST", "midnight", "road issue"),
        ("EAST", "morning", "road issue"),
        ("EAST", "morning", None),
    ]
    clean_df = cleaning.clean(raw_df, FACTOR_GROUPS)
    assert collect_rows(clean_df.select("borough", "fractional_hour")) == [
        ("other", 9.5)
    ]


@pytest.mark.parametrize(
    ("column", "text"), [("date_text", "1/5/22"), ("time_text", "24:00")]
)
def test_strict_mode_rejects_malformed_values_but_allows_nulls(spark, column, text):
    def validate_and_filter(value):
        raw_df = make_df(spark, "collisions", [record(), record(**{column: value})])
        return cleaning.filter_to_year(cleaning.fail_on_malformed(raw_df)).collect()

    assert validate_and_filter(None)
    with pytest.raises(Exception, match=f"Malformed {column}: '{text}'"):
        validate_and_filter(text)


def test_rerun_with_default_folder_supersedes_previous_version(spark, tmp_path):
    for ids in ([1], [2, 3]):
        data_dir = write_tables(tmp_path, collisions=map(record, ids))
        preparation.clean_collisions(spark, data_dir)
    table = VersionedTable(spark, f"{default_clean_folder(spark, data_dir)}/2022")
    assert_same_rows(table.read().select("collision_id"), [(2,), (3,)])
    assert len(table.superseded()) == 1


def test_stored_table_is_used_only_when_clean_folder_is_set(spark, tmp_path):
    data_dir = write_tables(tmp_path, collisions=[record(1)])
    for clean_folder in (None, data_dir, f"{data_dir}/clean"):
        preparation.clean_collisions(spark, data_dir, clean_folder=clean_folder)
    write_tables(tmp_path, collisions=[record(1, killed=1)])
    assert collect_rows(reports.severity_counts(spark, data_dir)) == [
        ("serious crash", 1)
    ]
    from_stored_df = reports.severity_counts(spark, data_dir, clean_folder=data_dir)
    assert collect_rows(from_stored_df) == [("no injury crash", 1)]
    with pytest.raises(FileNotFoundError):
        reports.severity_counts(spark, data_dir, 2023, clean_folder=data_dir)


def test_jobs_read_clean_folder_instead_of_raw_data(
    spark, odd_dir, empty_dir, tmp_path
):
    for year in (2022, 2023):
        preparation.clean_collisions(spark, odd_dir, year, str(tmp_path))
    for job, sql in [
        (reports.severity_cube, reports_sql.SEVERITY_CUBE),
        (reports.severity_by_street, reports_sql.SEVERITY_BY_STREET),
        (reports.severity_by_vehicle_pair, reports_sql.SEVERITY_BY_VEHICLE_PAIR),
        (reports.severity_by_weekday_hour, reports_sql.SEVERITY_BY_WEEKDAY_HOUR),
        (reports.injury_hotspot_map, reports_sql.INJURY_HOTSPOT_MAP),
        (features.feature_vectors, features_sql.FEATURE_VECTORS),
        (predictions.baseline_risk_scores, predictions_sql.BASELINE_RISK_SCORES),
        (associations.category_drift, associations_sql.CATEGORY_DRIFT),
    ]:
        assert_matches_sql(
            job(spark, empty_dir, clean_folder=str(tmp_path)), odd_dir, sql
        )
    fit = predictions.weighted_logistic_predictions
    from_stored_df = fit(spark, empty_dir, clean_folder=str(tmp_path))
    assert_same_rows(from_stored_df, collect_rows(fit(spark, odd_dir)), 1e-6)


def test_duplicates_must_match_on_all_non_id_columns(spark, tmp_path):
    near_duplicates = [
        record(1, street=""),
        record(2, street="A"),
        record(3, cross_street="A"),
    ]
    data_dir = write_tables(
        tmp_path, collisions=[*near_duplicates, record(9), record(4), record(7)]
    )
    assert_same_rows(
        preparation.repeated_collisions(spark, data_dir), [(7, 4, 3), (9, 4, 3)]
    )


def test_report_prunes_scan_and_shuffles_once(spark, small_dir):
    plan = get_physical_plan(reports.severity_by_month(spark, small_dir))
    assert "StringEndsWith(date_text,/2022)" in plan
    assert "street" not in plan and "borough" not in plan and "from_json" not in plan
    assert plan.count("Exchange") == 1 and "TakeOrderedAndProject" in plan


def test_multi_year_filter_is_pushed_down(spark, small_dir):
    plan = get_physical_plan(CollisionViews(spark, small_dir).clean_years([2022, 2023]))
    assert "Or(StringEndsWith(date_text,/2022),StringEndsWith(date_text,/2023))" in plan


def test_keyed_split_is_independent_of_partitioning_and_other_rows(spark):
    all_rows = collect_rows(
        sampling.add_holdout_split(spark.range(5000, numPartitions=1), "id")
    )
    subset = collect_rows(
        sampling.add_holdout_split(spark.range(2000, 3000).repartition(7), "id")
    )
    assert set(subset) <= set(all_rows)
    assert abs(sum(split == "test" for _, _, split in all_rows) - 1000) < 100


def test_keyless_split_respects_test_percent(spark):
    split_df = sampling.add_holdout_split(spark.range(5000), key=None, test_percent=30)
    assert abs(split_df.filter(F.col("split") == "test").count() - 1500) < 120


def test_class_weights(spark):
    labels_df = spark.range(10).select((F.col("id") < 2).cast("int").alias("label"))
    counts = sampling.class_counts(labels_df, "label")
    weighted_df = sampling.add_class_weights(labels_df, "label", counts)
    assert_same_rows(weighted_df, [(0, 8, 1.25)] * 8 + [(1, 2, 5.0)] * 2)
    unseen_label_df = sampling.add_class_weights(
        spark.range(7, 8).toDF("label"), "label", counts
    )
    assert collect_rows(unseen_label_df) == [(7, None, None)]
