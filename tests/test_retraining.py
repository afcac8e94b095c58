"""Tests for retraining on amended records and model promotion."""

from crashlens.models.settings import Settings
from crashlens.plans import model_quality, retraining
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import make_message, make_edge_case_records, record, write_tables


def test_retrained_model_is_promoted_when_amendments_flip_labels(spark, tmp_path):
    vehicles = list(enumerate(["Bike", "Bus"] * 40))
    data_dir = write_tables(
        tmp_path,
        collisions=[
            record(i, vehicle=v, injured=int(v == "Bike")) for i, v in vehicles
        ],
        collision_feed=[
            make_message(i, i, vehicle=v, injured=int(v == "Bus"), date_text="3/4/2023")
            for i, v in vehicles
        ],
    )
    model_dir = str(tmp_path / "models")
    settings = Settings(degree=2, max_depth=2, test_percent=40)
    promotion_df = retraining.retrain_and_promote(
        spark, data_dir, folder=model_dir, settings=settings
    )
    actual_df = promotion_df.selectExpr(
        "version", "train_rows + test_rows", *promotion_df.columns[-2:]
    )
    assert_same_rows(
        actual_df, [("current", 80, 0.0, False), ("refitted", 80, 1.0, True)] * 2
    )
    for name, model_cls in retraining.MODELS.items():
        promoted_model = retraining.load_promoted_model(spark, model_dir, name)
        assert promoted_model == model_cls.load(spark, f"{model_dir}/{name}/refitted")
        assert promoted_model.settings == settings


def test_retrained_model_is_not_promoted_on_tie(spark, tmp_path):
    collisions = [
        row | {"date_text": "3/4/2022"} for row in make_edge_case_records(300, seed=1)
    ]
    data_dir = write_tables(tmp_path, collisions=collisions)
    promotion_df = retraining.retrain_and_promote(spark, data_dir)
    report_df = model_quality.model_report(spark, data_dir)
    columns = report_df.columns[:8]
    assert_same_rows(
        promotion_df.select(columns), 2 * collect_rows(report_df.select(columns))
    )
    assert (
        collect_rows(promotion_df.filter("in_service").select("version"))
        == [("current",)] * 2
    )


def test_empty_input_keeps_current_models(spark, empty_dir):
    promotion_df = retraining.retrain_and_promote(spark, empty_dir).drop("model")
    empty_metrics = (*[0] * 7, None)
    assert_same_rows(
        promotion_df,
        [("current", *empty_metrics, True), ("refitted", *empty_metrics, False)] * 2,
    )
