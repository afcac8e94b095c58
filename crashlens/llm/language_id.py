"""Language identification by logistic regression on TF-IDF weighted character n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import (
    character_ngrams,
    iter_text_chunks,
    apply_text_udf,
    softmax,
    sanitize_text,
)
from crashlens.llm.ftrl import FtrlOptimizer, FtrlSettings, SparseRows, fit_temperature
from crashlens.llm.training_sample import SampleLimits, sample_by_column

UNDETERMINED = "und"
NGRAM_LENGTHS = range(1, 4)

_BITS = 18
_BUCKETS = 2**_BITS
_INTERCEPT = _BUCKETS
_INTERCEPT_VALUE = 0.1

_BATCH_SIZE = 16
_MIN_STEPS = 200
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` has one row per entry in ``features``. All other features have zero weight.
    """

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return uncalibrated logits with one row per text and one column per language."""
        vectors = tf_idf(texts, self.idf)
        feature_to_column = np.full(_BUCKETS + 1, -1, np.int32)
        feature_to_column[self.features] = np.arange(len(self.features))
        columns = feature_to_column[vectors.columns]
        mask = columns >= 0
        active = SparseRows(
            len(texts), vectors.rows[mask], columns[mask], vectors.values[mask]
        )
        return active.times(self.weights)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        probabilities = softmax(self.logits(texts) / self.temperature)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predicted = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        return (
            np.where(has_letter, predicted, UNDETERMINED),
            probabilities.max(axis=1) * has_letter,
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and the calibrated probability ``score`` for each row.

    Predictions use the full text and no other column. The result is ``und`` with score 0 if the
    text is null or has no letters, or if the model had no training data. Ties are broken
    alphabetically. Duplicate rows get identical results, and empty input gives an empty result.
    """
    prediction = apply_text_udf(
        F.col("text"), model.predict, "lang_pred string, score double"
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def fit_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(rows=5_000),
    settings: FtrlSettings = FtrlSettings(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows where either is null.

    Document frequencies are computed over all remaining rows. A sample within ``limits`` is split
    80/20 between fitting the weights and calibrating the temperature.
    """
    docs = docs.select("text", "lang").dropna()
    sample = sample_by_column(docs, F.col("lang"), limits)
    if not len(sample):
        return LanguageModel([], np.empty(0), np.empty(0), np.empty(0))
    idf = inverse_document_frequencies(docs)
    texts = sample["text"].combine_chunks()
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rows_by_language = [
        np.flatnonzero(labels == label) for label in range(len(languages))
    ]
    stride = _CALIBRATION_STRIDE
    calibration_rows = np.concatenate(
        [rows[stride - 1 :: stride] for rows in rows_by_language]
    )
    train_rows = np.setdiff1d(np.arange(len(texts)), calibration_rows)

    optimizer = FtrlOptimizer(_BUCKETS + 1, len(languages), settings)
    rng = np.random.default_rng(limits.seed)
    steps_per_epoch = math.ceil(len(train_rows) / _BATCH_SIZE)
    for _ in range(math.ceil(_MIN_STEPS / steps_per_epoch)):
        for rows in np.array_split(rng.permutation(train_rows), steps_per_epoch):
            optimizer.step(tf_idf(texts.take(rows), idf), labels[rows])

    features = optimizer.active_features()
    model = LanguageModel(list(languages), idf, features, optimizer.weights(features))
    logits = [
        np.empty((0, len(languages))),
        *map(model.logits, iter_text_chunks(texts.take(calibration_rows))),
    ]
    return replace(
        model, temperature=fit_temperature(np.vstack(logits), labels[calibration_rows])
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised ``(1 + log count) * idf`` vectors with a constant intercept feature."""
    rows, buckets, counts = _ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    norms = np.sqrt(np.bincount(rows, np.square(values), len(texts)))
    return SparseRows(
        len(texts),
        np.concatenate([rows, np.arange(len(texts))]),
        np.concatenate([buckets, np.full(len(texts), _INTERCEPT)]),
        np.concatenate([values / norms[rows], np.full(len(texts), _INTERCEPT_VALUE)]),
    )


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF per n-gram bucket. Each task emits one count per non-empty bucket."""
    partial_counts = docs.select(sanitize_text(F.col("text"))).mapInArrow(
        _count_document_frequencies, "slot long, n long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(_BUCKETS + 1)
    doc_freqs[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + doc_freqs[_INTERCEPT]) / (1 + doc_freqs))).astype(
        np.float32
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(_BUCKETS + 1, np.int64)
    for batch in batches:
        doc_freqs[_INTERCEPT] += len(batch)
        for texts in iter_text_chunks(batch.column(0)):
            doc_freqs += np.bincount(_ngram_counts(texts)[1], minlength=len(doc_freqs))
    nonzero_buckets = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"slot": nonzero_buckets, "n": doc_freqs[nonzero_buckets]})


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, buckets = character_ngrams(pc.utf8_lower(texts), NGRAM_LENGTHS, _BITS)
    # Within a chunk, the row index and bucket pack into a 32-bit key, which sorts fastest.
    rows = (
        rows.view(np.uint32)
        if len(texts) <= 2 ** (32 - _BITS)
        else rows.astype(np.int64)
    )
    keys, counts = np.unique(rows << _BITS | buckets, return_counts=True)
    return keys >> _BITS, keys & (_BUCKETS - 1), counts
