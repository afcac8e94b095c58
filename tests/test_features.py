"""Tests for feature encoding, polynomial expansion and scorecards."""

import itertools

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from crashlens.models import polynomial
from crashlens.models.encoding import FeatureEncoding
from crashlens.models.experiment import Experiment
from crashlens.models.ml_stages import feature_pipeline
from crashlens.models.scorecard import add_linear_scores
from crashlens.models.term_layout import TermLayout
from crashlens.plans import features
from crashlens.plans.register import CollisionViews
from crashlens.runtime import create_literal_df
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import make_edge_case_records, record, write_tables

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["small", "odd"], indirect=True
)


def test_levels_are_ordered_by_frequency_then_lexicographically(spark):
    train_df = create_literal_df(
        spark, [(2, 1), (10, 1), (1, 1), (3, 2)], "month int, count int"
    )
    encoding = FeatureEncoding.fit(train_df, ["month"], ["month"])
    assert encoding.levels == {"month": ["3", "1", "10", "2"]}
    months_df = create_literal_df(spark, zip([3, 1, 10, 2, 12, None]), "month int")
    assert collect_rows(
        months_df.select(encoding.features(), encoding.unseen_levels())
    ) == [
        ([1, 0, 0], 0),
        ([0, 1, 0], 0),
        ([0, 0, 1], 0),
        ([0, 0, 0], 0),
        ([0, 0, 0], 1),
        ([0, 0, 0], 1),
    ]


def test_encoding_save_load_round_trip(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FeatureEncoding.load(spark, tmp_path)
    for levels in (["a"], ["", "🛵", '"\n']):
        encoding = FeatureEncoding(["x", "kind"], {"kind": levels})
        encoding.save(spark, tmp_path)
        assert FeatureEncoding.load(spark, tmp_path) == encoding


def test_polynomial_term_order(spark):
    input_df = create_literal_df(spark, [(2, 3), (0, 3), (0, 0)], "x int, y int")
    expanded_df = polynomial.nonzero_terms(input_df, FeatureEncoding(["x", "y"], {}))
    assert collect_rows(expanded_df.select("slots", "term_values")) == [
        (list(range(9)), [2, 4, 8, 3, 6, 12, 9, 18, 27]),
        ([3, 6, 8], [3, 9, 27]),
        ([], []),
    ]


@pytest.mark.parametrize("degree", [1, 2, 3, 4])
def test_computed_slots_match_enumeration_order(spark, degree):
    products = list(polynomial.iter_products(range(5), degree))
    assert [polynomial.get_term_slot(term, degree) for term in products] == list(
        range(len(products))
    )
    names = (" * ".join("abcde"[position] for position in term) for term in products)
    assert_same_rows(
        polynomial.build_term_lookup(spark, FeatureEncoding("abcde", {}), degree),
        enumerate(names),
    )


def test_high_cardinality_borough_levels_remain_distinct(spark, tmp_path):
    rare_records = [
        record(1000 + i, borough=f"Ward {i // 4}", injured=i // 4 % 2)
        for i in range(1200)
    ]
    data_dir = write_tables(
        tmp_path, collisions=make_edge_case_records(300, seed=1) + rare_records
    )
    experiment = CollisionViews(spark, data_dir).experiment()
    assert polynomial.term_count(experiment.encoding) > 5_000_000
    tree, regression = experiment.both_models().values()
    assert len(regression.terms) < 20_000 and tree.splits
    assert tree.score(experiment.rows).count() == experiment.rows.count()
    wards_df = regression.score(experiment.train).filter(
        F.col("borough").startswith("Ward")
    )
    assert wards_df.filter(F.col("prediction") != F.col("label")).isEmpty()

    stats_df = features.expanded_feature_stats(spark, data_dir)
    term_count = polynomial.term_count(FeatureEncoding.fit(experiment.cells))
    ward_nonzero_rows = F.sum(
        F.when(F.col("term") == "borough=Ward 7 * hour", F.col("nonzero_rows"))
    )
    assert stats_df.agg(F.count("*"), F.max("slot"), ward_nonzero_rows).first() == (
        term_count,
        term_count - 1,
        4,
    )


def test_feature_screening_does_not_collect_levels(spark, odd_dir, monkeypatch):
    rows = brute_force.load_weighted_stage(odd_dir)
    names = list(brute_force.encode(rows, rows))
    monkeypatch.setattr("crashlens.models.encoding.MAX_LEVELS", 1)
    for job in (features.chi_square_features, features.best_single_splits):
        assert_same_rows(
            job(spark, odd_dir).select("slot", "feature"), enumerate(names)
        )


@parametrize_datasets
def test_polynomial_features_and_stats_match_reference(spark, data_dir):
    rows = brute_force.load_weighted_stage(data_dir)
    terms = brute_force.expand(brute_force.encode(rows, rows))
    values = terms.to_numpy()
    expected = [
        (collision_id, len(row), np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for collision_id, row in zip(rows["collision_id"], values)
    ]
    assert_same_rows(features.polynomial_features(spark, data_dir), expected)

    stats = (values != 0).sum(0), *brute_force.weighted_moments(
        values, rows["weight"].values
    )
    expected = zip(
        range(values.shape[1]), terms.columns, *(stat.tolist() for stat in stats)
    )
    assert_same_rows(features.expanded_feature_stats(spark, data_dir), expected)


def test_single_collision_has_only_constant_time_terms(spark, tmp_path):
    data_dir = write_tables(tmp_path, collisions=[record(time_text="2:30")])
    assert collect_rows(features.feature_vectors(spark, data_dir)) == [
        (1, 0, [2.5, 2.0])
    ]
    stats_df = features.expanded_feature_stats(spark, data_dir)
    assert collect_rows(stats_df.select("nonzero_rows", "sd")) == [(1, 0.0)] * 9
    assert features.best_single_splits(spark, data_dir).isEmpty()


@pytest.mark.parametrize("max_card_rows", [10**6, 1])
def test_scorecards_match_dense_dot_product(spark, odd_dir, max_card_rows):
    rows = brute_force.load_weighted_stage(odd_dir)
    terms = brute_force.expand(
        brute_force.encode(brute_force.split_train_test(rows)[0], rows)
    ).to_numpy()
    coefficients = np.random.default_rng(0).normal(size=(2, terms.shape[1]))
    experiment = Experiment(CollisionViews(spark, odd_dir).split())
    encoding = experiment.encoding
    layout = TermLayout(experiment.cells, encoding, 3, lambda shape: True)
    slots = [polynomial.get_term_slot(term, 3) for term in layout.terms]
    coefficients_by_name = dict(zip("ab", coefficients[:, slots]))
    scored_df = add_linear_scores(
        experiment.rows, encoding, layout.terms, coefficients_by_name, max_card_rows
    )
    expected = zip(rows["collision_id"], *(coefficients @ terms.T).tolist())
    assert_same_rows(scored_df.select("collision_id", "a", "b"), expected)


def test_reloaded_mllib_pipeline_matches_reference(spark, odd_dir, tmp_path):
    clean_df = CollisionViews(spark, odd_dir).clean()
    feature_pipeline(degree=2).fit(clean_df).save(str(tmp_path / "stages"))
    expanded_df = PipelineModel.load(str(tmp_path / "stages")).transform(clean_df)
    rows = brute_force.load_weighted_stage(odd_dir)
    terms = brute_force.expand(brute_force.encode(rows, rows), degree=2)
    expected = zip(rows["collision_id"], terms.to_numpy().tolist())
    assert_same_rows(
        expanded_df.select("collision_id", vector_to_array("features")), expected
    )


def test_pipeline_accepts_estimator_as_final_stage(spark, tmp_path):
    combinations = enumerate(
        itertools.product(["EAST", "WEST"], ["Bike", "Bus"], ["3:00", "15:00"])
    )
    collisions = [
        record(
            i,
            borough=b,
            vehicle=v,
            time_text=t,
            injured=int((b, v) == ("EAST", "Bike")),
        )
        for i, (b, v, t) in combinations
    ]
    clean_df = CollisionViews(
        spark, write_tables(tmp_path, collisions=collisions)
    ).clean()
    model = feature_pipeline(2, DecisionTreeClassifier(maxDepth=1)).fit(clean_df)
    assert set(
        collect_rows(model.transform(clean_df).select("label", "prediction"))
    ) == {(0, 0), (1, 1)}
