"""End-to-end tests for running the study from CSV files and through the CLI."""

import math
import os

import pytest
from pyspark.sql import functions as F

from crashlens import cli
from crashlens.models.logistic import LogisticModel
from crashlens.models.settings import Settings
from crashlens.operators.evaluation import balanced_accuracy
from crashlens.plans import profiles_sql, reports_sql
from crashlens.plans.deliveries_sql import WITH_DELIVERY_STAGES
from crashlens.plans.register_sql import WITH_STAGES
from crashlens.plans.study import run_study
from crashlens.sources.stored import VersionedTable
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.datasets import read_export_files, make_edge_case_files, write_files


def test_run_study_end_to_end(spark, samples_dir, tmp_path):
    data_dir = os.path.join(samples_dir, "sf0.1")
    input_path = write_files(tmp_path / "in", read_export_files(data_dir))
    results = run_study(spark, input_path, folder=str(tmp_path / "out"))

    reference_queries = {
        "profile": profiles_sql.PROFILE_COLLISIONS,
        "factor_frequency": profiles_sql.FACTOR_FREQUENCY,
        "vehicle_frequency": profiles_sql.VEHICLE_FREQUENCY,
        "factor_group_counts": profiles_sql.FACTOR_GROUP_COUNTS,
        "vehicle_class_counts": profiles_sql.VEHICLE_CLASS_COUNTS,
        "day_part_counts": profiles_sql.DAY_PART_COUNTS,
        "null_profile_categorized": profiles_sql.NULL_PROFILE_CATEGORIZED,
        "severity_counts": reports_sql.SEVERITY_COUNTS,
        "severity_reports": reports_sql.ALL_REPORTS_FROM_CLEAN,
    }
    assert list(results) == [*reference_queries, "chi_square_features", "model_report"]
    for name, sql in reference_queries.items():
        stored_df = VersionedTable(spark, tmp_path / "out" / name).read()
        assert_matches_sql(
            stored_df, data_dir, WITH_DELIVERY_STAGES + sql.removeprefix(WITH_STAGES)
        )

    clean_rows = run_sql(
        data_dir, f"{WITH_DELIVERY_STAGES} SELECT * FROM clean"
    ).to_pandas()
    expected_chi_square = [
        (slot, name, *brute_force.chi_square(values, clean_rows["label"]))
        for slot, (name, values) in enumerate(
            brute_force.encode(clean_rows, clean_rows).items()
        )
    ]
    assert_same_rows(results["chi_square_features"], expected_chi_square)

    tree, regression = sorted(results["model_report"].collect())
    assert (tree.model, regression.model) == ("decision_tree", "logistic_regression")
    expected_counts = (
        results["profile"].first().row_count,
        len(clean_rows),
        clean_rows["label"].sum(),
        tree.test_rows,
    )
    assert tree[1:5] == regression[1:5] == expected_counts
    assert tree.tp + tree.fn == regression.tp + regression.fn
    assert abs(tree.test_rows - len(clean_rows) / 5) <= 2 * math.sqrt(len(clean_rows))
    assert results["model_report"].select(F.min(balanced_accuracy())).first()[0] > 0.56


def test_cli_prints_all_results(spark, tmp_path, capsys):
    cli.main(
        [
            "run_study",
            write_files(tmp_path, make_edge_case_files()),
            "--year",
            "2023",
            "--rows",
            "2",
        ]
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("profile\n", "severity_reports\n", "|decision_tree")
    )


def test_cli_writes_parquet(spark, small_dir, tmp_path):
    cli.main(["severity_counts", small_dir, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "severity_counts"))
    assert_matches_sql(output_df, small_dir, reports_sql.SEVERITY_COUNTS)


def test_cli_passes_model_settings(spark, odd_dir, tmp_path):
    options = "--degree 1 --penalty 0.25 --threshold 0.9 --max-iterations 40 --test-percent 50"
    cli.main(
        [
            "score_later_year",
            odd_dir,
            "--folder",
            str(tmp_path / "model"),
            *options.split(),
        ]
    )
    saved_settings = LogisticModel.load(spark, tmp_path / "model").settings
    assert saved_settings == Settings(
        1, penalty=0.25, threshold=0.9, max_iterations=40, test_percent=50
    )

    cli.main(
        ["decision_tree_rules", odd_dir, "--max-depth", "1", "--output", str(tmp_path)]
    )
    assert spark.read.parquet(str(tmp_path / "decision_tree_rules")).count() <= 3


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in cli.find_jobs())
