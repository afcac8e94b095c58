"""Toxicity classification using bag-of-subwords features for robustness to misspellings."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import TokenizedTexts, character_ngrams
from crashlens.llm.embedding_bag import (
    FeatureBags,
    EmbeddingBag,
    TrainingConfig,
    fit_embedding_bag,
)
from crashlens.llm.training_sample import SampleLimits, sample_by_labels

SUBWORD_LENGTHS = range(3, 6)


def subword_bags(texts: pa.Array, bits: int) -> FeatureBags:
    """Encode each word as lowercase character n-grams, without whole-word features."""
    tokens = TokenizedTexts.split(texts)
    subwords = character_ngrams(pc.utf8_lower(tokens.vocabulary), SUBWORD_LENGTHS, bits)
    return FeatureBags(
        len(texts), len(tokens.vocabulary), tokens.owners(), tokens.ids, *subwords
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    training: TrainingConfig = TrainingConfig(embedding_rate=50.0, focus=2.0),
) -> EmbeddingBag:
    """Fit a classifier for ``labels.toxic`` on a sample of labelled ``docs`` limited by ``bound``.

    Rows with a null ID, text or label are ignored, and texts are deduplicated. Text is the only
    model input. A text without words has no subwords, so only the softmax bias sets its score.
    """
    return fit_embedding_bag(
        sample_by_labels(docs, labels, "toxic", bound), subword_bags, training
    )


def drop_toxic(
    docs: DataFrame, model: EmbeddingBag, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score of at most ``threshold``, preserving all columns.

    Rows are scored independently, so duplicates get the same result. A model fitted without labels
    scores every row 0.5 and drops nothing at the default threshold.
    """
    return docs.filter(model.score(F.col("text")) <= threshold)
