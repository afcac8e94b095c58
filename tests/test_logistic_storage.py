"""Test the checkpoint size of a regression fit while no other job uses the checkpoint directory."""

from pathlib import Path
from urllib.parse import urlparse

from crashlens.plans.register import CollisionViews


def test_fit_does_not_checkpoint_expanded_terms(spark, odd_dir):
    experiment = CollisionViews(spark, odd_dir).experiment()
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    files_before = set(checkpoint_dir.glob("*/part-*"))
    experiment.regression()
    bytes_written = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.glob("*/part-*")) - files_before
    )
    assert bytes_written < 200 * experiment.train.count()
