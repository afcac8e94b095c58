"""Configuration for the injury models."""

from __future__ import annotations

from dataclasses import dataclass, field

from crashlens.operators.sampling import SEED, TEST_PERCENT


def _setting(default: float, description: str):
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Settings:
    """Train/test split, feature expansion and training parameters. Defaults match the study."""

    degree: int = _setting(3, "the most inputs that one term multiplies")
    max_depth: int = _setting(5, "the depth of the tree")
    max_bins: int = _setting(32, "the bins into which the tree cuts a number")
    penalty: float = _setting(1.0, "the regression's L2 penalty on standardised terms")
    max_iterations: int = _setting(150, "the regression's limit of iterations")
    threshold: float = _setting(
        0.48, "the probability above which the regression predicts injury"
    )
    test_percent: int = _setting(
        TEST_PERCENT, "the share of collisions that is held out"
    )
    seed: int = _setting(SEED, "the seed of the split and of the tree")


DEFAULTS = Settings()
