"""Tests for parsing, categorising and splitting values. The malformed inputs are synthetic."""

import csv
import io
import itertools
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens import rules
from crashlens.functions import categories, csv_fields, parsing, statistics
from crashlens.functions.literals import array_literal
from crashlens.runtime import create_literal_df
from crashlens.sources.tables import read_factor_groups, read_vehicle_rules
from tests.brute_force import chi_square_tail


def apply(spark, column_fn, values, data_type="string"):
    df = create_literal_df(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert dict(zip(expected, apply(spark, column_fn, expected, data_type))) == expected


def test_parse_date_accepts_only_valid_calendar_dates(spark):
    expected = {}
    date_parts = itertools.chain(
        itertools.product((0, 1, 1900, 2000, 2022, 2024), range(14), range(33)),
        ((year, 2, 29) for year in range(10_000)),
    )
    for year, month, day in date_parts:
        try:
            parsed = date(year, month, day)
        except ValueError:
            parsed = None
        expected[f"{month}/{day}/{year:04}"] = expected[
            f"{month:02}/{day:02}/{year:04}"
        ] = parsed
    assert_maps(spark, parsing.parse_date, expected)
    assert_maps(
        spark,
        parsing.is_date,
        {text: day is not None for text, day in expected.items()},
    )


def test_parse_date_returns_null_for_unsupported_formats(spark):
    invalid = [
        None,
        "",
        "2022-01-05",
        "1/5/22",
        "001/5/2022",
        " 1/5/2022",
        "1/5/2022\n",
        "١/5/2022",
    ]
    assert_maps(spark, parsing.parse_date, dict.fromkeys(invalid))


def test_time_validation_and_parsing(spark):
    valid = {
        text: hour + minute / 60
        for hour, minute in itertools.product(range(24), range(60))
        for text in (f"{hour}:{minute:02}", f"{hour:02}:{minute:02}")
    }
    invalid = [
        None,
        "",
        "24:00",
        "9:60",
        "9",
        "9:5",
        "009:05",
        "9:05:00",
        "9:05 ",
        "9:05\n",
    ]
    assert all(apply(spark, parsing.is_time, valid))
    assert_maps(spark, parsing.is_time, dict.fromkeys(invalid, False))

    def parse_fractional_hour(text):
        return parsing.fractional_hour(
            parsing.extract_hour(text), parsing.extract_minute(text)
        )

    assert_maps(spark, parse_fractional_hour, valid)


def test_parse_int_accepts_only_signed_32_bit_integers(spark):
    valid = {
        "+1": 1,
        "-0": 0,
        "0" * 30 + "7": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = dict.fromkeys(
        [None, "", "-", "two", "0.0", "1e3", " 1", "1\n", "2147483648"]
    )
    assert_maps(spark, parsing.parse_int, valid | invalid)


def test_day_parts(spark):
    names = ["midnight", "morning", "afternoon", "evening"]
    expected = {hour: names[hour // 6] for hour in range(24)} | {None: "midnight"}
    assert_maps(spark, categories.day_part, expected, "int")


def test_factor_recoding_requires_exact_match(spark):
    unmatched = dict.fromkeys([None, "", "Illness", "unsafe speed", "Glare "])
    expected = dict(rules.FACTOR_GROUPS) | unmatched
    assert_maps(
        spark, lambda text: categories.recode(text, rules.FACTOR_GROUPS), expected
    )


def test_default_rules_match_lookup_tables(spark, small_dir):
    assert read_factor_groups(spark, small_dir) == rules.FACTOR_GROUPS
    assert read_vehicle_rules(spark, small_dir) == list(rules.VEHICLE_RULES)


def test_patterns_are_matched_literally(spark):
    patterns = [("50%", "half"), ("A_B", "joined"), (".*", "star")]
    expected = {
        "50%": "half",
        "500": "other",
        "a_b": "joined",
        "axb": "other",
        None: "other",
    }
    assert_maps(
        spark, lambda text: categories.classify_patterns(text, patterns), expected
    )
    assert_maps(
        spark, lambda text: categories.classify_patterns(text, []), {"bus": "other"}
    )


@pytest.mark.parametrize(
    ("injured", "killed", "severity", "label"),
    [
        (0, 0, rules.NO_INJURY, 0),
        (-1, -1, rules.NO_INJURY, 0),
        (1, 0, rules.MODERATE, 1),
        (4, 0, rules.MODERATE, 1),
        (5, 0, rules.SERIOUS, 1),
        (0, 1, rules.SERIOUS, 1),
        (None, 1, rules.SERIOUS, 1),
        (None, None, rules.NO_INJURY, 0),
    ],
)
def test_severity_and_label(spark, injured, killed, severity, label):
    count_cols = F.lit(injured), F.lit(killed)
    result_cols = categories.classify_severity(*count_cols), categories.injury_label(
        *count_cols
    )
    assert tuple(spark.range(1).select(*result_cols).first()) == (severity, label)


@pytest.mark.parametrize("sep", [",", "|", "\t"])
@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(st.text('ab,|\t"\\ é'), min_size=1), min_size=20))
def test_csv_fields_round_trip(spark, sep, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=sep).writerows(records)

    def parse_line(line):
        return F.transform(csv_fields.split_fields(line, sep), csv_fields.field_value)

    expected = [[value or None for value in record] for record in records]
    assert apply(spark, parse_line, buffer.getvalue().splitlines()) == expected


def test_long_field_with_escaped_quotes_is_not_split(spark):
    field = '"' + 'a,""' * 100_000 + '"'
    assert apply(spark, csv_fields.split_fields, [f"x,{field},"]) == [["x", field, ""]]


def test_infers_narrowest_type(spark):
    values_by_type = {
        "int": ["0", "-007", "+2147483647"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["9223372036854775808", "0.0", "1e5", "-.5", "5.", "1.5E-3"],
        "string": ["9:05", "1/2/2022", " 1", "NaN", "1d", "0x1F", "1e", ".", "-"],
    }
    expected = {
        text: csv_fields.INFERRED_TYPES.index(name)
        for name in values_by_type
        for text in values_by_type[name]
    }
    assert_maps(spark, csv_fields.narrowest_type, expected | {None: None})


@pytest.mark.parametrize("freedom", [1, 2, 23, 1439, 200_000])
def test_chi_square_p_values_match_reference(spark, freedom):
    points = [
        0.0,
        freedom / 2,
        freedom - 0.5,
        freedom + 1.0,
        freedom + 3 * freedom**0.5,
        1e9,
    ]
    actual = apply(
        spark,
        lambda value: statistics.chi_square_p_value(value, F.lit(freedom)),
        points,
        "double",
    )
    assert actual == pytest.approx(
        [chi_square_tail(x, freedom) for x in points], abs=1e-8
    )


def test_2x2_contingency_statistics_do_not_overflow(spark):
    count_cols = [F.lit(count * 10**12) for count in (60, 40, 100, 50)]
    actual_df = spark.range(1).select(
        statistics.chi_square_2x2(*count_cols), statistics.gini_gain(*count_cols)
    )
    assert tuple(actual_df.first()) == pytest.approx((50 / 3 * 10**12, 1 / 12))


def test_array_literal_preserves_special_characters_and_precision(spark):
    strings = ["", "'\"\\", "${x}", "🛵\n"]
    numbers = [0.1 + 0.2, 5e-324, -1e308]
    array_cols = array_literal(strings, "array<string>"), array_literal(
        numbers, "array<double>"
    )
    assert tuple(spark.range(1).select(*array_cols).first()) == (strings, numbers)
