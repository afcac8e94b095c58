"""Extract the main text of web pages, removing boilerplate with a minimum cut.

Each block's log-odds of being content set its source or sink capacity. Edges connect adjacent
blocks and blocks in the same section, so an ambiguous block takes the label of its neighbours.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import apply_text_udf
from crashlens.llm.html_blocks import HEADING_TAGS, Block, ContentHint, split_blocks
from crashlens.llm.min_cut import label_by_min_cut
from crashlens.llm.training_sample import SampleLimits, sample_by_column

# Prior weight of each block feature, before any fitting.
PRIOR_WEIGHTS = {
    "intercept": -3.5,
    "link_share": -5.0,
    "log_words": 0.5,
    "ends_sentence": 0.5,
    "is_heading": 1.5,
    "section_share": 4.0,
    "is_notice": -2.0,
}
_PRIOR_STRENGTH = 5.0
_FIT_STEPS = 100

# Log-odds contributed by markup. Tags outweigh the block features, whose log-odds are clipped.
_BOILERPLATE_LOG_ODDS = -10.0
_INSIDE_HINT_LOG_ODDS = {
    ContentHint.NONE: 0.0,
    ContentHint.CLASS_NAME: 2.0,
    ContentHint.MAIN: 5.0,
    ContentHint.ARTICLE: 7.0,
}
_OUTSIDE_HINT_LOG_ODDS = -5.0
_MAX_FEATURE_LOG_ODDS = 4.0

_CAPACITY_PER_LOG_ODDS = 100
_NOTICE = re.compile(
    r"©|cookies|all rights reserved|privacy policy|subscribe|advertisement"
)


@dataclass(frozen=True)
class Extractor:
    """Main text extractor.

    ``weights`` are the block classifier's coefficients. ``smoothness`` is the penalty for
    assigning different labels to adjacent sibling blocks.
    """

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    smoothness: float = 1.0

    def main_text(self, html: str) -> str:
        """Return a page's content blocks in document order, one per line."""
        blocks = split_blocks(html)
        feature_log_odds = np.clip(
            _extract_block_features(blocks) @ self.weights,
            -_MAX_FEATURE_LOG_ODDS,
            _MAX_FEATURE_LOG_ODDS,
        )
        capacities = np.rint(
            (feature_log_odds + _compute_markup_log_odds(blocks))
            * _CAPACITY_PER_LOG_ODDS
        )
        is_content = label_by_min_cut(
            capacities.astype(int).tolist(), self._edges(blocks)
        )
        return "\n".join(block.text for block, keep in zip(blocks, is_content) if keep)

    def _edges(self, blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
        """Yield the ``(i, j, capacity)`` edges between blocks.

        Capacity between adjacent blocks decreases with tree distance. Successive blocks of a
        section are also connected when other blocks lie between them.
        """
        base_capacity = self.smoothness * _CAPACITY_PER_LOG_ODDS
        last_in_section: dict[int, int] = {}
        for index, block in enumerate(blocks):
            if index:
                yield index - 1, index, round(2 * base_capacity / max(block.steps, 2))
            if (prev_index := last_in_section.get(block.section, index)) < index - 1:
                yield prev_index, index, round(base_capacity / 2)
            last_in_section[block.section] = index


def extract_main_text(
    pages: DataFrame, extractor: Extractor = Extractor()
) -> DataFrame:
    """Replace the ``html`` column with the extracted ``text`` and its length ``n_chars``.

    Each page is processed in full and independently, and malformed HTML is parsed best-effort.
    Null HTML and pages without content produce empty text. Existing ``text`` and ``n_chars``
    columns are overwritten. Blocks tied between content and boilerplate are dropped. Empty input
    returns an empty DataFrame.
    """

    def extract(html: pa.Array) -> list[list[str]]:
        return [[extractor.main_text(page) for page in html.to_pylist()]]

    extracted = pages.withColumn(
        "text", apply_text_udf(F.col("html"), extract, "text string")["text"]
    )
    return extracted.drop("html").withColumn("n_chars", F.length("text").cast("long"))


def fit_extractor(
    pages: DataFrame,
    limits: SampleLimits = SampleLimits(rows=500),
    smoothness: float = 1.0,
) -> Extractor:
    """Fit the block classifier with weak supervision on pages sampled within ``limits``.

    Blocks marked up as content or boilerplate serve as labelled examples. A logistic regression
    on their features generalises to pages without such markup. Weights are regularised towards
    ``PRIOR_WEIGHTS``, which are used unchanged if there are no labelled blocks.
    """
    sample = sample_by_column(
        pages.select(F.col("html").alias("text")), F.lit(0), limits
    )
    features = [_extract_block_features([])]
    labels = []
    for blocks in map(split_blocks, sample["text"].to_pylist()):
        markup_log_odds = np.array(_compute_markup_log_odds(blocks))
        has_label = np.abs(markup_log_odds) > _MAX_FEATURE_LOG_ODDS
        features.append(_extract_block_features(blocks)[has_label])
        labels.extend(markup_log_odds[has_label] > 0)
    return Extractor(
        tuple(_fit_block_weights(np.vstack(features), np.array(labels))), smoothness
    )


def _fit_block_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights with Newton steps.

    Uses Böhning's fixed bound on the Hessian, so steps cannot overshoot.
    """
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    inv_hessian = np.linalg.inv(
        features.T @ features / 4 + _PRIOR_STRENGTH * np.eye(len(prior))
    )
    for _ in range(_FIT_STEPS):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        weights = weights - inv_hessian @ (
            features.T @ errors + _PRIOR_STRENGTH * (weights - prior)
        )
    return weights


def _extract_block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Build a feature matrix with one row per block and columns in ``PRIOR_WEIGHTS`` order."""
    non_link_chars: Counter[int] = Counter()
    for block in blocks:
        non_link_chars[block.section] += len(block.text) * (1 - block.link_share)
    max_non_link_chars = max([1, *non_link_chars.values()])
    rows = [
        (
            1,
            block.link_share,
            math.log(block.text.count(" ") + 1),
            block.text[-1] in ".!?。",
            block.tag in HEADING_TAGS,
            non_link_chars[block.section] / max_non_link_chars,
            _NOTICE.search(block.text.lower()) is not None,
        )
        for block in blocks
    ]
    return np.array(rows, float).reshape(len(blocks), len(PRIOR_WEIGHTS))


def _compute_markup_log_odds(blocks: Sequence[Block]) -> list[float]:
    """Compute each block's log-odds of being content from its markup.

    Uses the strongest content hint that covers a headline or at least 20% of the non-link text,
    which rules out article teasers.
    """
    non_link_chars: Counter[ContentHint] = Counter()
    for block in blocks:
        non_link_chars[block.claim] += (
            len(block.text) * (1 - block.link_share) * (not block.in_furniture)
        )
    headline_hints = {
        b.claim
        for b in blocks
        if b.tag == "h1" and not (b.link_share or b.in_furniture)
    }
    high_coverage_hints = (
        hint
        for hint in ContentHint
        if 5 * non_link_chars[hint] >= non_link_chars.total()
    )
    best_hint = max(
        [
            *high_coverage_hints,
            *(hint for hint in headline_hints if hint >= ContentHint.MAIN),
        ]
    )

    def score_block(block: Block) -> float:
        if block.in_furniture:
            return _BOILERPLATE_LOG_ODDS
        if block.claim < best_hint:
            is_headline = (
                block.claim and block.tag == "h1" and best_hint not in headline_hints
            )
            return (
                _INSIDE_HINT_LOG_ODDS[block.claim]
                if is_headline
                else _OUTSIDE_HINT_LOG_ODDS
            )
        return _INSIDE_HINT_LOG_ODDS[best_hint] * (
            1 if block.tag in HEADING_TAGS else 1 - block.link_share**2
        )

    return [score_block(block) for block in blocks]
