"""Test jobs on small inline datasets against hand-computed results, without reference SQL."""

import hashlib
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from crashlens.plans import (
    associations,
    deliveries,
    estimates,
    features,
    model_quality,
    predictions,
    preparation,
    profiles,
    reports,
    updates,
)
from crashlens.streaming import feed
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.datasets import make_message, record, write_tables

NO_INJURY = "no injury crash"
MODERATE = "moderate crash"
SERIOUS = "serious crash"


def crashes(count=1, **overrides):
    return [overrides] * count


def lines(**files):
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
        if text is not None
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on groups of ``crashes``, with IDs assigned from 1."""

    def run_job(job, *groups, **tables):
        overrides = (override for group in groups for override in group)
        collisions = [
            record(i) | override for i, override in enumerate(overrides, start=1)
        ]
        return job(spark, write_tables(tmp_path, collisions=collisions, **tables))

    return run_job


def test_dropped_record_is_attributed_to_first_failed_rule(run):
    losses_df = run(
        preparation.cleaning_losses,
        crashes(date_text="2/29/2021", time_text=None),
        crashes(date_text="1/1/2021", time_text=None, killed=1),
        crashes(time_text="24:00", injured=None),
        crashes(injured=2, killed=None, factor=None),
        crashes(2, factor="", vehicle=None),
        crashes(vehicle=None),
        crashes(vehicle="", injured=-1),
    )
    assert sorted(collect_rows(losses_df)) == [
        (1, "invalid_date", 1, 0),
        (2, "other_year", 1, 1),
        (3, "invalid_time", 1, 0),
        (4, "null_persons", 1, 1),
        (5, "null_factor", 0, 0),
        (6, "unmapped_factor", 2, 0),
        (7, "null_vehicle", 1, 0),
        (8, "kept", 1, 0),
    ]


def test_factor_suggestions_are_limited_to_edit_distance_two(run):
    lookup = [{"factor": name, "factor_group": name[-1]} for name in ("Glare", "Glars")]
    factors = ["Glare", "GLARE", "GLARE", "Glarx", "G🛵🛵re", "Gxxxe", None]
    result_df = run(
        preparation.unmapped_factors,
        [{"factor": f} for f in factors],
        factor_groups=lookup,
    )
    expected = [
        ("GLARE", 2, "Glare", "e", 0),
        ("Glarx", 1, "Glare", "e", 1),
        ("G🛵🛵re", 1, "Glare", "e", 2),
        ("Gxxxe", 1, None, None, None),
    ]
    assert_same_rows(result_df, expected)


def test_lowest_numbered_vehicle_rule_takes_precedence(run):
    rules = [
        {"rule_no": rule_no, "fragment": fragment, "vehicle_class": "x"}
        for rule_no, fragment in [(7, "cab"), (2, "TRUCK"), (9, "tram")]
    ]
    rows = [
        {"vehicle": vehicle} for vehicle in ("Truck Cab", "cab", "Cab", "bus", None)
    ]
    expected = [
        (2, "TRUCK", "x", 1, 1, 1, "Truck Cab"),
        (7, "cab", "x", 3, 2, 2, "Cab"),
        (9, "tram", "x", 0, 0, 0, None),
    ]
    assert_same_rows(
        run(preparation.vehicle_rule_coverage, rows, vehicle_rules=rules), expected
    )


def test_every_unclassified_vehicle_is_listed(run):
    carts = [{"vehicle": f"cart {i:03}"} for i in range(150)]
    tanks = crashes(vehicle="Tank", injured=1) + crashes(vehicle="TANK")
    result_df = run(
        preparation.unclassified_vehicles, carts, tanks, crashes(vehicle="Bus")
    )
    expected_carts = [(i + 2, f"cart {i:03}", 1, 0, 0.0) for i in range(150)]
    assert_same_rows(result_df, [(1, "tank", 2, 1, 0.5), *expected_carts])
    assert "hashpartitioning(_range" in get_physical_plan(result_df)


def test_borough_is_imputed_from_intersection_then_street_then_default(run):
    imputed_df = run(
        preparation.fill_borough_from_street,
        crashes(borough=None, street="A", cross_street="X"),
        crashes(borough=None, street="A", cross_street=None),
        crashes(borough=None, street="B", cross_street="X"),
        crashes(borough=None, street="a", cross_street="X"),
        crashes(borough=None, street=None),
        crashes(borough="other", street="a", cross_street="X"),
        crashes(borough="NORTH", street="A", cross_street="X", date_text="1/1/2021"),
        crashes(borough="SOUTH", street="A", cross_street=None, date_text=None),
        crashes(2, borough="WEST", street="A", cross_street="Y", date_text=None),
        crashes(borough="east", street="B", date_text=None),
        crashes(borough="WEST", street="B", date_text=None),
        crashes(borough="WEST", street=None, date_text=None),
    )
    assert sorted(collect_rows(imputed_df)) == [
        (1, "NORTH", "crossing"),
        (2, "WEST", "street"),
        (3, "WEST", "street"),
        (4, "other", "default"),
        (5, "other", "default"),
        (6, "other", "given"),
    ]


def test_schema_inference_selects_narrowest_type(run):
    header = "a,b,c,d,e,f"
    csv_lines = [
        header,
        "007,2147483648,1,9:05,1,",
        "",
        header,
        "-2147483648,1,1e3,, 1",
    ]
    result_df = run(
        deliveries.infer_csv_types,
        export_lines=lines(x=csv_lines, headless=[None, "1"]),
    )
    types = ["int", "bigint", "double", "string", "string", "string"]
    expected = zip("x" * 6, range(1, 7), "abcdef", types, [2] * 6, [0, 0, 0, 1, 0, 2])
    assert_same_rows(result_df, expected)


def test_invalid_csv_line_reports_first_validation_error(run):
    header = "CRASH TIME,CRASH DATE,NUMBER OF PERSONS KILLED,NUMBER OF PERSONS INJURED"
    csv_lines = [
        header,
        header,
        "x,x",
        "x,x,x,x",
        "x,,x,x",
        ",,x,x",
        ",,2147483648,+1",
        ",,,",
        "",
    ]
    result_df = run(
        deliveries.validate_collision_csv,
        export_lines=lines(a=csv_lines, b=[None, ",,,"]),
    )
    reasons = ["repeated_header", "field_count", "date", "time", "injured", "killed"]
    expected = [*zip("a" * 6, range(2, 8), reasons), ("b", 2, "no_header")]
    assert_same_rows(result_df.drop("line_text"), expected)


def test_year_over_year_compares_same_month_of_previous_year(run):
    result_df = run(
        reports.severity_year_over_year,
        crashes(2, date_text="3/1/2020"),
        crashes(3, date_text="03/09/2021"),
        crashes(date_text="3/9/2021", killed=1),
        crashes(date_text="3/1/2023", injured=4),
    )
    expected = [
        (2021, 3, NO_INJURY, 3, 2, 1.5),
        (2021, 3, MODERATE, 0, 0, None),
        (2021, 3, SERIOUS, 1, 0, None),
        (2023, 3, NO_INJURY, 0, None, None),
        (2023, 3, MODERATE, 1, None, None),
        (2023, 3, SERIOUS, 0, None, None),
    ]
    assert_same_rows(result_df.filter("year > 2020"), expected)


def test_daily_anomaly_baseline_uses_same_weekday_within_year(run):
    saturdays = {1: 4, 8: 9, 15: 16, 22: 30}
    groups = [
        crashes(n, date_text=f"1/{day}/2022", borough=None)
        for day, n in saturdays.items()
    ]
    result_df = run(
        reports.unusual_crash_days,
        *groups,
        crashes(3, date_text="6/1/2022", factor=None),
    )
    daily_stats = {row[:2]: row[2:] for row in collect_rows(result_df)}
    assert len(daily_stats) == 3 * 365
    # The baseline for New Year's Day uses only later Saturdays: 9, 16, 30 and 0 crashes.
    assert daily_stats["other", date(2022, 1, 1)] == (
        4,
        12.5,
        -8.5 / math.sqrt(12.5),
        False,
    )
    assert daily_stats[None, date(2022, 1, 22)] == (30, 0.0, 30.0, True)
    assert daily_stats["EAST", date(2022, 6, 1)] == (3, 0.0, 3.0, False)


def test_hotspots_are_ranked_by_injuries_then_crashes_then_names(run):
    result_df = run(
        reports.street_hotspots,
        [
            {"street": s, "cross_street": c, "injured": 1}
            for s in "aB"
            for c in "123456"
        ],
        crashes(street="a", cross_street="6", killed=1),
        crashes(5, street="a", cross_street="5"),
        crashes(9, street="A", cross_street="1"),
        crashes(9, street="A", cross_street=None, injured=1),
        crashes(9, street="A", cross_street="1", injured=1, borough=None),
    )
    expected_order = ["a6", "a5", "B1", "B2", "B3", "B4", "B5", "B6", "a1", "a2"]
    intersections_df = result_df.select("position", F.concat("street", "cross_street"))
    assert_same_rows(intersections_df, enumerate(expected_order, start=1))


def test_streets_with_equal_counts_share_a_rank(run):
    result_df = run(
        reports.severity_by_street,
        crashes(street="A", cross_street="X", injured=5),
        crashes(street="A", cross_street="X", factor="Unspecified"),
        crashes(2, street="", injured=4),
        crashes(street="a"),
        crashes(3, street=None),
    )
    expected = [
        ("A", 2, 1, 0, 1, 1, "other", 1),
        ("", 2, 0, 2, 0, 0, "road issue", 1),
        ("a", 1, 1, 0, 0, 0, "road issue", 3),
    ]
    assert_same_rows(result_df, expected)


def test_cube_includes_all_grouping_sets(run):
    cube = collect_rows(
        run(reports.severity_cube, crashes(), crashes(borough=None, killed=1))
    )
    assert len(cube) == 16 + 2 * 16
    assert (None, None, None, None, None, 2, 1, 0, 1) in cube
    assert ("other", "morning", 3, None, "sedan", 1, 0, 0, 1) in cube


def test_severity_counts_by_vehicle_pair_and_weekday_hour(run):
    groups = crashes(vehicle_2="E-Bike", injured=1), crashes(
        date_text="3/6/2022", time_text="0:59"
    )
    expected_pairs = [("sedan", "bike", 1, 0, 1, 0), ("sedan", None, 1, 1, 0, 0)]
    assert_same_rows(run(reports.severity_by_vehicle_pair, *groups), expected_pairs)
    expected_weekday_hours = [(5, 9, 1, 0, 1, 0), (7, 0, 1, 1, 0, 0)]
    assert_same_rows(
        run(reports.severity_by_weekday_hour, *groups), expected_weekday_hours
    )


def test_interactions_are_ranked_by_chi_square_then_name(run):
    result_df = run(
        associations.interaction_screen,
        crashes(vehicle="Bike", injured=1),
        crashes(vehicle="Bike", borough="WEST"),
        crashes(2),
    )
    # Chi-square is n = 4 when the indicator equals the label, and 4 / 3 for [[0, 2], [1, 1]].
    expected = [
        (1, "borough=EAST & day_part=morning & vehicle_class=bike", 1, 1, 4.0),
        (2, "borough=EAST & factor_group=road issue & vehicle_class=bike", 1, 1, 4.0),
        (3, "borough=EAST & month=3 & vehicle_class=bike", 1, 1, 4.0),
        (4, "borough=EAST & vehicle_class=bike", 1, 1, 4.0),
        (5, "borough=EAST & day_part=morning & vehicle_class=sedan", 2, 0, 4 / 3),
    ]
    assert_same_rows(result_df.filter("position <= 5"), expected)


def test_category_drift_reports_population_stability_index_terms(run):
    result_df = run(
        associations.category_drift,
        crashes(3),
        crashes(borough="WEST"),
        crashes(borough="WEST", date_text="1/1/2023"),
        crashes(borough="West", date_text="1/1/2023"),
        crashes(5, date_text="1/1/2021"),
    )
    expected = [
        ("borough", "EAST", 3, 0, 0.75, 0.0, None),
        ("borough", "WEST", 1, 1, 0.25, 0.5, 0.25 * math.log(2)),
        ("borough", "West", 0, 1, 0.0, 0.5, None),
    ]
    assert_same_rows(result_df.filter("column_name = 'borough'"), expected)


def test_crude_and_adjusted_odds_ratios_match_known_values(run):
    # Rows bike/sedan, columns injury/no injury: EAST [[4, 2], [1, 3]], WEST [[1, 1], [2, 4]].
    cells = [
        (b, v, injured)
        for b in ("EAST", "WEST")
        for v in ("Bike", "Sedan")
        for injured in (1, 0)
    ]
    groups = [
        crashes(count, borough=borough, vehicle=vehicle, injured=injured)
        for count, (borough, vehicle, injured) in zip([4, 2, 1, 3, 1, 1, 2, 4], cells)
    ]
    adjusted_df = run(associations.adjusted_injury_odds, *groups).filter(
        "level IN ('bike', '3')"
    )
    pooled_odds_ratio = (4 * 3 / 10 + 1 * 4 / 8) / (2 * 1 / 10 + 1 * 2 / 8)
    expected = [
        ("vehicle_class", "bike", 8, pooled_odds_ratio),
        ("month", "3", 18, None),
    ]
    assert_same_rows(adjusted_df, expected)
    crude_df = run(associations.injury_risk_by_level, *groups).filter("level = 'bike'")
    assert_same_rows(
        crude_df, [("vehicle_class", "bike", 8, 5, 5 / 8, 5 / 8 / 0.3, 5 * 7 / (3 * 3))]
    )


def test_one_to_one_columns_have_perfect_association(run):
    result_df = run(
        associations.feature_associations,
        crashes(2),
        crashes(borough="W", vehicle="Bus"),
    )
    assert_same_rows(result_df.dropna(), [("borough", "vehicle_class", 3.0, 1, 1.0)])
    assert result_df.count() == 10


def test_frequent_time_produces_duplicate_quantile_boundaries(run):
    groups = (
        crashes(time_text="1:15"),
        crashes(3, time_text="12:00"),
        crashes(time_text="23:30"),
    )
    # With 32 bins, quantile 1/5 falls between boundaries 6 and 7, and 4/5 between 25 and 26.
    boundaries = [1.25] * 6 + [12.0] * 19 + [23.5] * 6
    expected = [
        ("EAST", i, 5, boundary) for i, boundary in enumerate(boundaries, start=1)
    ]
    assert_same_rows(run(estimates.approx_time_bins, *groups), expected)


def test_profiles_use_parsed_dates_and_raw_values_for_other_columns(run):
    groups = (
        crashes(
            date_text="03/04/2022", time_text="09:30", borough=None, factor="glare"
        ),
        crashes(vehicle=""),
        crashes(time_text="24:00", vehicle=None),
        crashes(date_text="2022-03-04"),
    )
    profile = {
        row[0]: row[1:]
        for row in collect_rows(run(profiles.profile_collisions, *groups))
    }
    assert profile["crash_date"] == (3, 0, 1) and profile["time_text"] == (3, 0, 3)
    assert profile["vehicle"] == (3, 1, 2)
    null_counts_df = run(profiles.null_profile_categorized, *groups).filter(
        "null_count > 0"
    )
    assert_same_rows(null_counts_df, [("vehicle", 1), ("factor_group", 1), ("hour", 1)])
    monthly_df = run(profiles.profile_by_month, *groups).filter(
        "column_name = 'vehicle'"
    )
    expected = [
        ("2022-03", "vehicle", 3, 1, 2, "", 1),
        ("invalid", "vehicle", 1, 0, 1, "Sedan", 1),
    ]
    assert_same_rows(monthly_df, expected)


def test_later_year_is_encoded_with_study_year_category_indexes(run):
    groups = (
        crashes(date_text="2/1/2022"),
        crashes(date_text="10/1/2022"),
        crashes(date_text="10/1/2023", borough="East"),
        crashes(date_text="2/1/2023"),
    )
    month_indexes_df = run(features.category_indexes, *groups).filter(
        "column_name = 'month'"
    )
    assert_same_rows(month_indexes_df, [("month", "10", 1, 0), ("month", "2", 1, 1)])
    expected = [(3, [9.5, 9.0, 1.0], 1), (4, [9.5, 9.0, 0.0], 0)]
    assert_same_rows(run(features.encode_later_year, *groups), expected)


def test_baseline_uses_training_rates_and_strict_threshold(run):
    def is_held_out(key):
        return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 100 >= 80

    train_ids = [key for key in range(99) if not is_held_out(key)][:26]
    first_test_id, second_test_id = [key for key in range(99) if is_held_out(key)][:2]
    groups = (
        [
            {"collision_id": key, "injured": int(i < 12)}
            for i, key in enumerate(train_ids[:25])
        ],
        crashes(collision_id=train_ids[25], vehicle="Bus", injured=1),
        crashes(collision_id=first_test_id, injured=1),
        crashes(collision_id=second_test_id, vehicle="Bike", injured=1),
    )
    expected_scores = [(first_test_id, 1, 25, 0.48, 0), (second_test_id, 1, 0, 0.5, 1)]
    assert_same_rows(run(predictions.baseline_risk_scores, *groups), expected_scores)
    expected_metrics = [
        ("never", 2, 0, 0, 2, 0, 0.0, None, 0.0, None),
        ("always", 2, 2, 0, 0, 0, 1.0, 1.0, 1.0, 1.0),
        ("cell_rate", 2, 1, 0, 1, 0, 0.5, 1.0, 0.5, 2 / 3),
    ]
    assert_same_rows(run(model_quality.baseline_metrics, *groups), expected_metrics)


def test_revisions_are_ordered_by_publication_time_then_message_id(run):
    messages = [
        make_message(1, 1, day=5, killed=1),
        make_message(2, 1, day=3, injured=1),
        make_message(3, 1, day=0),
        make_message(5, 2, injured=1),
        make_message(4, 2, injured=None),
        make_message(6, 3),
        make_message(6, 3),
    ]
    expected = [(NO_INJURY, SERIOUS, 1), (None, MODERATE, 1), (NO_INJURY, NO_INJURY, 1)]
    assert_same_rows(run(updates.severity_revisions, collision_feed=messages), expected)


def test_upsert_replaces_entire_record_with_latest_message(run):
    messages = [
        make_message(1, 1, killed=1),
        make_message(3, 2, vehicle=None),
        make_message(2, 2),
        make_message(4, 9),
    ]
    merged_df = run(updates.merge_amendments, crashes(3), collision_feed=messages)
    assert sorted(
        collect_rows(
            merged_df.select("collision_id", "vehicle", "message_id", "outcome")
        )
    ) == [
        (1, "Sedan", 1, "updated"),
        (2, None, 3, "updated"),
        (3, "Sedan", None, "kept"),
        (9, "Sedan", 4, "inserted"),
    ]
    counts_df = run(
        updates.refresh_severity_counts, crashes(3), collision_feed=messages
    )
    assert_same_rows(
        counts_df,
        [(3, "EAST", NO_INJURY, 3, 2, 1, 2), (3, "EAST", SERIOUS, 0, 0, 1, 1)],
    )


def test_streaming_tables_deduplicate_redelivered_messages(run):
    # The 1 March evening window ends at midnight; a message seven days later just misses the cutoff.
    evening = {"date_text": "3/1/2022", "time_text": "18:00"}
    messages = [
        make_message(2, 1, day=8, injured=1, **evening),
        make_message(2, 1, day=8, injured=1, **evening),
        make_message(1, 1, day=7, date_text="3/1/2022", time_text="17:59"),
        make_message(3, 2, day=7, borough=None, factor="", **evening),
    ]
    expected_windows = [
        (datetime(2022, 3, 1, 12), 1, 1),
        (datetime(2022, 3, 1, 18), 2, 1),
    ]
    assert_same_rows(
        run(feed.stream_day_part_windows, collision_feed=messages), expected_windows
    )
    expected_metrics = [
        (date(2022, 3, 8), 2, 2, 0, 0, 1, 0, 0, 1, 0),
        (date(2022, 3, 9), 2, 1, *[0] * 7),
    ]
    assert_same_rows(
        run(feed.stream_quality_monitor, collision_feed=messages), expected_metrics
    )
    counts_df = run(feed.stream_severity_counts, collision_feed=messages)
    assert_same_rows(counts_df, [("EAST", "evening", MODERATE, 1)])
    latest_df = run(feed.stream_latest_collisions, collision_feed=messages)
    assert_same_rows(
        latest_df.select("message_id", "versions", "injured"), [(2, 2, 1), (3, 1, 0)]
    )
