"""Test CSV file ingestion against Python's built-in CSV reader."""

import csv
import gzip
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crashlens.operators.csv_records import COLLISION_HEADERS
from crashlens.plans import deliveries
from crashlens.plans.deliveries_sql import WITH_DELIVERY_STAGES
from crashlens.plans.reports_sql import ALL_REPORTS_FROM_CLEAN
from crashlens.sources import csv_files
from crashlens.sources.stored import VersionedTable
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.datasets import (
    to_csv_lines,
    read_export_files,
    make_edge_case_files,
    record,
    write_files,
)


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Simulate large inputs by reading all but the smallest files in multiple splits."""
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 1500)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def expected_2022_records(files):
    def parse_count(text):
        return (
            int(text)
            if re.fullmatch(r"[+-]?\d+", text or "") and int(text) < 2**31
            else None
        )

    for name, lines in files.items():
        for row in csv.DictReader(lines):
            crash_date, time, borough, injured, killed, factor, vehicle = (
                row.get(header) or None for header in COLLISION_HEADERS.values()
            )
            if re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/2022", crash_date or ""):
                try:
                    crash_date = datetime.strptime(crash_date, "%m/%d/%Y").date()
                except ValueError:
                    continue
                yield name, crash_date, time, borough, parse_count(
                    injured
                ), parse_count(killed), factor, vehicle


def test_loads_and_reports_delivery(spark, medium_dir, tmp_path):
    files = read_export_files(medium_dir)
    path = write_files(tmp_path, files)
    assert_same_rows(
        deliveries.load_delivery(spark, path), expected_2022_records(files)
    )
    reports_df = deliveries.report_delivery(spark, path)
    assert_matches_sql(
        reports_df, medium_dir, WITH_DELIVERY_STAGES + ALL_REPORTS_FROM_CLEAN
    )


def test_load_delivery_scans_once_without_shuffle(spark, medium_dir, tmp_path):
    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(entry.getBytesRead() for entry in statistics)

    path = write_files(tmp_path, read_export_files(medium_dir))
    bytes_before = get_bytes_read()
    loaded_df = deliveries.load_delivery(spark, path)
    assert loaded_df.toArrow()
    assert get_bytes_read() - bytes_before == sum(
        file.stat().st_size for file in tmp_path.iterdir()
    )
    assert "Exchange" not in get_physical_plan(loaded_df)


def test_header_is_applied_to_every_file_split(spark, tmp_path, small_blocks):
    files = make_edge_case_files() | {
        "march/standard.csv": to_csv_lines([record()], ["vehicle", "date_text"])
    }
    loaded_df = deliveries.load_delivery(spark, write_files(tmp_path, files))
    assert_same_rows(loaded_df, expected_2022_records(files))


def test_line_numbers_are_continuous_across_splits(spark, tmp_path, small_blocks):
    files = make_edge_case_files()
    expected = [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]
    assert_same_rows(
        csv_files.read_numbered_lines(spark, write_files(tmp_path, files)), expected
    )


def test_accepts_file_path_or_glob_pattern(spark, tmp_path):
    write_files(
        tmp_path,
        dict.fromkeys(["a.csv", "b.txt", "sub/a.csv"], to_csv_lines([record()])),
    )
    for path, name in {
        "a.csv": "a.csv",
        "*.txt": "b.txt",
        "s*/*.csv": "sub/a.csv",
    }.items():
        loaded_df = deliveries.load_delivery(spark, f"file://{tmp_path}/{path}")
        assert collect_rows(loaded_df.select("file_name")) == [(name,)]


def test_handles_gzip_bom_and_crlf(spark, tmp_path):
    lines = to_csv_lines([record(), record(vehicle="Vélo")])
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode("utf-8-sig"))
    )
    loaded_df = deliveries.load_delivery(spark, str(tmp_path))
    assert_same_rows(loaded_df, expected_2022_records({"a.csv.gz": lines}))


def test_infers_schema_across_all_files(spark, tmp_path):
    files = {
        "a.csv": ["id;speed;at;a.b", "1;30;9:05;", "2;;10:00;"],
        "b.csv": ["id;speed;at;a.b;note", '5000000000;30.5;;;"x;y"', "3"],
    }
    df = csv_files.read_csv(spark, write_files(tmp_path, files), sep=";")
    assert df.dtypes == [
        ("id", "bigint"),
        ("speed", "double"),
        ("at", "string"),
        ("a.b", "string"),
        ("note", "string"),
    ]
    expected = [
        (1, 30.0, "9:05", None, None),
        (2, None, "10:00", None, None),
        (3, None, None, None, None),
        (5_000_000_000, 30.5, None, None, "x;y"),
    ]
    assert_same_rows(df, expected)


def test_explicit_schema_resolves_columns_by_name(spark, tmp_path):
    path = write_files(
        tmp_path, {"a.csv": ["x,y", "1,a", "two,b"], "b.csv": ["y,x", "c,3"]}
    )
    df = csv_files.read_csv(spark, path, "y string, x int, z int")
    assert_same_rows(df, [("a", 1, None), ("b", None, None), ("c", 3, None)])


def test_each_validated_line_is_either_accepted_or_quarantined(spark, tmp_path):
    files = make_edge_case_files()
    lines_df = csv_files.read_numbered_lines(spark, write_files(tmp_path / "in", files))
    malformed_df = deliveries.quarantine_malformed_lines(lines_df, tmp_path / "out")
    (part,) = VersionedTable(spark, tmp_path / "out").version().parts
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/out/{part.name}/status={status}")
        for status in ("accepted", "quarantined")
    )
    assert_same_rows(quarantined_df, collect_rows(malformed_df))
    assert accepted_df.filter(F.isnotnull("reason")).isEmpty()
    expected = [
        (name, line_number, line)
        for name in files
        for line_number, line in enumerate(files[name][1:], start=2)
        if line
    ]
    assert_same_rows(accepted_df.union(quarantined_df).drop("reason"), expected)
