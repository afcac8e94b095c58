"""Check chi-square tests and the log-linear fit against their mathematical definitions."""

import math
from functools import partial

import numpy as np
import pytest

from crashlens.operators import loglinear
from crashlens.operators.independence import chi_square_tests
from crashlens.plans import associations, features
from crashlens.rules import DIMENSIONS
from crashlens.runtime import create_literal_df
from tests import brute_force
from tests.comparing import assert_same_rows

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium", "odd"], indirect=True
)


def test_chi_square_on_known_contingency_tables(spark):
    trillion = 10**12
    tables = {
        "related": [[30, 10], [20, 40]],
        "diagonal": [[5, 0], [0, 5]],
        "one level": [[3, 4]],
        "huge and independent": [
            [trillion, 2 * trillion],
            [7 * trillion, 14 * trillion],
        ],
    }
    cells = [
        (name, *map(int, (*index, count)))
        for name, table in tables.items()
        for index, count in np.ndenumerate(table)
    ]
    cells = create_literal_df(
        spark, cells, "name string, level int, outcome int, count bigint"
    )
    expected = [
        ("related", 100, 2, 50 / 3, 1, 0.000045, math.sqrt(1 / 6)),
        ("diagonal", 10, 2, 10.0, 1, 0.001565, 1.0),
        ("one level", 7, 1, 0.0, 0, 1.0, None),
    ]
    result_df = chi_square_tests(cells, ["name"], "level", "outcome")
    assert_same_rows(result_df.filter("row_count < 1000"), expected)
    assert result_df.filter("row_count > 1000").first().statistic < 1e-6


@parametrize_datasets
def test_chi_square_features(spark, data_dir):
    weighted_pdf = brute_force.load_weighted_stage(data_dir)
    expected = [
        (feature_index, name, *brute_force.chi_square(values, weighted_pdf["label"]))
        for feature_index, (name, values) in enumerate(
            brute_force.encode(weighted_pdf, weighted_pdf).items()
        )
    ]
    assert_same_rows(features.chi_square_features(spark, data_dir), expected)


@parametrize_datasets
def test_chi_square_by_column(spark, data_dir):
    weighted_pdf = brute_force.load_weighted_stage(data_dir)
    expected = []
    for column in (*DIMENSIONS, "hour", "street"):
        non_null_pdf = weighted_pdf.dropna(subset=column)
        chi2_result = brute_force.chi_square(
            non_null_pdf[column], non_null_pdf["severity"]
        )
        num_levels = non_null_pdf[column].nunique()
        num_severities = non_null_pdf["severity"].nunique()
        cramers_v = math.sqrt(
            chi2_result[0] / len(non_null_pdf) / (min(num_levels, num_severities) - 1)
        )
        expected.append(
            (column, len(non_null_pdf), num_levels, *chi2_result, cramers_v)
        )
    assert_same_rows(associations.chi_square_by_column(spark, data_dir), expected)


@parametrize_datasets
def test_borough_day_part_interaction(spark, data_dir):
    keys = ["borough", "day_part", "severity"]
    known_borough_pdf = (
        brute_force.load_weighted_stage(data_dir)
        .query("borough != 'other'")[keys]
        .astype("category")
    )
    counts = known_borough_pdf.groupby(keys, observed=False).size()
    fitted = brute_force.proportional_fit(
        counts.to_numpy().reshape(counts.index.levshape)
    )
    expected = [
        (*cell, n, fit)
        for (cell, n), fit in zip(counts.items(), fitted.ravel().tolist())
    ]
    assert_same_rows(
        associations.borough_day_part_interaction(spark, data_dir), expected, 1e-3
    )


def fit_locally(observed):
    compute_sums = partial(loglinear.newton_sums, observed)
    return loglinear.fit_strata(
        observed, loglinear.solve_group_effects(compute_sums, observed.sum(axis=0))
    )


def test_fit_equals_observed_table_when_opposite_corners_are_zero():
    observed = np.array([[[0, 7000], [3000, 9000]], [[5000, 2000], [8000, 0]]])
    assert fit_locally(observed) == pytest.approx(observed, abs=1e-3)


@pytest.mark.parametrize("scale", [2, 10**4, 10**10])
def test_fit_preserves_marginal_totals_of_sparse_tables(scale):
    rng = np.random.default_rng(0)
    for _ in range(20):
        observed = rng.poisson(scale * rng.random((5, 4, 3)) ** 4)
        observed *= rng.integers(0, 2, observed.shape)
        observed = observed[observed.any(axis=(1, 2))]
        residuals = fit_locally(observed) - observed
        assert (
            max(np.abs(residuals.sum(axis)).max() for axis in range(3))
            < 1e-3 + 1e-10 * scale
        )


def test_jobs_handle_empty_input(spark, empty_dir):
    assert features.chi_square_features(spark, empty_dir).isEmpty()
    assert associations.borough_day_part_interaction(spark, empty_dir).isEmpty()
    expected = [
        (column, 0, 0, 0.0, 0, 1.0, None) for column in (*DIMENSIONS, "hour", "street")
    ]
    assert_same_rows(associations.chi_square_by_column(spark, empty_dir), expected)


def test_fit_strata_raises_on_non_convergence(monkeypatch):
    observed = np.array([[[9.0, 1.0], [2.0, 8.0]]])
    effects = np.array([[0.0, 3.0], [0.0, -1.0]])
    assert loglinear.fit_strata(observed, effects)[0].sum(axis=0) == pytest.approx(
        [11, 9]
    )
    monkeypatch.setattr(loglinear, "_MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        loglinear.fit_strata(observed, effects)
