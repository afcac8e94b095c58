"""Document quality classifier using learned embeddings of hashed words and character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import TokenizedTexts, character_ngrams, hash_strings
from crashlens.llm.embedding_bag import (
    FeatureBags,
    EmbeddingBag,
    TrainingConfig,
    fit_embedding_bag,
)
from crashlens.llm.training_sample import SampleLimits, sample_by_labels

NGRAM_LENGTHS = range(2, 5)

# Feature buckets for the two special tokens: end of text and consecutive word repeat.
_END_BUCKET, _REPEAT_BUCKET = 0, 1

# Give a repeat token the same weight as all the n-grams of a typical word combined.
_REPEAT_WEIGHT = 16


def word_and_subword_bags(texts: pa.Array, bits: int) -> FeatureBags:
    """Extract hashed word and character n-gram features, preserving case and punctuation.

    Mean pooling ignores order, so a word that repeats the previous one is replaced by a special
    token. Each text also gets an end-of-text token, whose share of the mean encodes text length.
    """
    words = TokenizedTexts.split(texts)
    vocab_size = len(words.vocabulary)
    text_indices = words.owners()
    end_token = vocab_size
    repeat_token = vocab_size + 1
    is_repeat = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    text_tokens = [
        np.where(is_repeat, repeat_token, words.ids),
        np.full(len(texts), end_token),
    ]

    ngram_words, ngram_buckets = character_ngrams(words.vocabulary, NGRAM_LENGTHS, bits)
    word_buckets = (hash_strings(words.vocabulary) >> np.uint64(64 - bits)).astype(
        np.int64
    )
    tokens = [
        ngram_words,
        np.arange(vocab_size),
        [end_token],
        [repeat_token] * _REPEAT_WEIGHT,
    ]
    buckets = [
        ngram_buckets,
        word_buckets,
        [_END_BUCKET],
        [_REPEAT_BUCKET] * _REPEAT_WEIGHT,
    ]
    return FeatureBags(
        n_texts=len(texts),
        n_tokens=vocab_size + 2,
        texts=np.concatenate([text_indices, np.arange(len(texts))]),
        text_tokens=np.concatenate(text_tokens),
        tokens=np.concatenate(tokens),
        token_features=np.concatenate(buckets),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    training: TrainingConfig = TrainingConfig(enough_steps=200),
) -> EmbeddingBag:
    """Train a ``labels.quality`` classifier on a sample of labelled ``docs`` limited by ``bound``.

    Rows with a null id, text or label are excluded, and texts are deduplicated. Text is the only
    model input. Null or empty text is scored on the end-of-text token alone.
    """
    sample = sample_by_labels(docs, labels, "quality", bound)
    return fit_embedding_bag(sample, word_and_subword_bags, training)


def drop_low_quality(
    docs: DataFrame, model: EmbeddingBag, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns.

    Rows are scored independently, so duplicates are either all kept or all dropped. A model trained
    without labels scores every row 0.5 and keeps everything at the default threshold.
    """
    return docs.filter(model.score(F.col("text")) >= threshold)
