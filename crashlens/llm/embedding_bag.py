"""A text classifier that averages hashed feature embeddings and feeds them to a linear softmax.

Based on fastText: Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import iter_text_chunks, apply_text_udf, softmax

# Both constants prevent large updates to rare features.
_RELEVANCE_SMOOTHING = 20
_DAMPING = 1e-4

_EPSILON = 1e-12


@dataclass(frozen=True)
class FeatureBags:
    """Sparse features for a batch of texts, stored as text-to-token and token-to-feature mappings.

    A word's character n-grams are stored once, regardless of how often it occurs. ``texts`` and
    ``text_tokens`` are parallel arrays, as are ``tokens`` and ``token_features``.
    """

    n_texts: int
    n_tokens: int
    texts: np.ndarray
    text_tokens: np.ndarray
    tokens: np.ndarray
    token_features: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the feature count of each text, including duplicates, with a minimum of 1."""
        token_sizes = np.bincount(self.tokens, minlength=self.n_tokens)
        return np.maximum(
            np.bincount(self.texts, token_sizes[self.text_tokens], self.n_texts), 1
        )

    def sum_by_text(self, feature_values: np.ndarray) -> np.ndarray:
        """Sum ``feature_values`` over the features of each text."""
        token_sums = np.bincount(
            self.tokens, feature_values[self.token_features], self.n_tokens
        )
        return np.bincount(self.texts, token_sums[self.text_tokens], self.n_texts)

    def sum_by_feature(self, text_values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum ``text_values`` over the occurrences of each feature."""
        token_sums = np.bincount(
            self.text_tokens, text_values[self.texts], self.n_tokens
        )
        return np.bincount(self.token_features, token_sums[self.tokens], n_features)

    def each_token_once(self) -> FeatureBags:
        """Return a copy with tokens deduplicated within each text."""
        pair_keys = self.texts.astype(np.int64) * self.n_tokens + self.text_tokens
        first_indices = np.unique(pair_keys, return_index=True)[1]
        return replace(
            self,
            texts=self.texts[first_indices],
            text_tokens=self.text_tokens[first_indices],
        )

    def renumbered(self) -> tuple[FeatureBags, np.ndarray]:
        """Return a copy with contiguous zero-based feature IDs, along with the original IDs."""
        is_used = np.bincount(self.token_features) > 0
        new_ids = np.cumsum(is_used, dtype=np.int32) - 1
        return replace(
            self, token_features=new_ids[self.token_features]
        ), np.flatnonzero(is_used)


# Converts texts to hashed features of the given bit width.
Featurizer = Callable[[pa.Array, int], FeatureBags]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for model size and stochastic gradient descent.

    The model has ``2 ** bits`` embeddings. Training runs for up to ``epochs`` epochs and starts no
    new epoch after ``enough_steps`` minibatches. Learning rates decay with the accumulated squared
    gradients (AdaGrad). A positive ``focus`` lowers the learning rate of features that are
    similarly frequent in both classes.
    """

    bits: int = 18
    dimensions: int = 8
    epochs: int = 15
    enough_steps: int = 300
    batch_size: int = 32
    embedding_rate: float = 3.0
    output_rate: float = 0.5
    focus: float = 0.0
    seed: int = 0


@dataclass(frozen=True)
class EmbeddingBag:
    """A fitted binary classifier with one embedding per hash bucket and a softmax output layer."""

    featurize: Featurizer
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, treating null text as an empty string."""
        featurize, bias = self.featurize, self.bias
        hash_bits = len(self.embeddings).bit_length() - 1
        # The output layer commutes with mean pooling, so tasks need only two logits per bucket.
        bucket_logits = self.output.T @ self.embeddings.T

        def predict_proba(texts: pa.Array) -> list[np.ndarray]:
            bags = featurize(texts, hash_bits)
            return [
                softmax(_mean_pool_logits(bags, bags.sizes(), bucket_logits) + bias)[
                    :, 1
                ]
            ]

        return apply_text_udf(text, predict_proba, "score double")["score"]

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= 0.5``) for each row.

        The score depends only on the text, which is never truncated. Duplicate rows get identical
        results, and empty input produces empty output.
        """
        scored = docs.select("doc_id", self.score(F.col("text")).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _mean_pool_logits(
    bags: FeatureBags, sizes: np.ndarray, bucket_logits: np.ndarray
) -> np.ndarray:
    return np.stack(
        [bags.sum_by_text(class_logits) / sizes for class_logits in bucket_logits],
        axis=1,
    )


def fit_embedding_bag(
    sample: pa.Table, featurize: Featurizer, config: TrainingConfig
) -> EmbeddingBag:
    """Jointly train the embeddings and softmax layer on ``text`` and its binary ``label``.

    Training requires examples of both classes. Otherwise the model predicts a constant
    probability: 0.9 if all labels are 1, 0.1 if all are 0, and 0.5 if the sample is empty.
    """
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    rng = np.random.default_rng(config.seed)
    shape = (2**config.bits, config.dimensions)
    output_weights = np.linalg.qr(rng.normal(size=(config.dimensions, 2)))[0].astype(
        np.float32
    )
    if len(set(labels)) < 2:
        prior = 0.1 + 0.8 * labels[0] if len(labels) else 0.5
        bias = np.log([1 - prior, prior])
        return EmbeddingBag(
            featurize, np.zeros(shape, np.float32), output_weights, bias
        )

    embeddings = rng.uniform(-0.01, 0.01, shape).astype(np.float32)
    model = EmbeddingBag(featurize, embeddings, output_weights, np.zeros(2))
    learning_rates = np.full(len(embeddings), config.embedding_rate, np.float32)
    if config.focus:
        learning_rates *= (
            _compute_feature_relevance(texts, labels, featurize, config.bits)
            ** config.focus
        )
    optimizer = _SgdOptimizer(model, learning_rates, config.output_rate)
    # Oversample the minority class so classes are balanced in small corpora as well as large ones.
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    epoch_indices = np.concatenate(
        [np.resize(indices, max(map(len, class_indices))) for indices in class_indices]
    )
    steps_per_epoch = math.ceil(len(epoch_indices) / config.batch_size)
    for _ in range(
        min(config.epochs, math.ceil(config.enough_steps / steps_per_epoch))
    ):
        for indices in np.array_split(rng.permutation(epoch_indices), steps_per_epoch):
            optimizer.step(featurize(texts.take(indices), config.bits), labels[indices])
    return model


def _compute_feature_relevance(
    texts: pa.Array, labels: np.ndarray, featurize: Featurizer, hash_bits: int
) -> np.ndarray:
    """Score each hash bucket from 0 to 1 by how well it discriminates between the classes.

    Uses the log-count ratio of Wang and Manning (2012). Without this learning rate scaling, mean
    pooling dilutes the few discriminative words among thousands of uninformative ones, whose
    embeddings then overfit the training set.
    """
    counts = np.zeros((2, 2**hash_bits))
    for label in (0, 1):
        for chunk in iter_text_chunks(texts.filter(labels == label)):
            bags = featurize(chunk, hash_bits).each_token_once()
            counts[label] += bags.sum_by_feature(np.ones(len(chunk)), 2**hash_bits)
    totals = counts.sum(axis=1, keepdims=True) + 1
    smoothed_counts = counts * totals.sum() / totals + _RELEVANCE_SMOOTHING
    log_ratios = np.abs(np.log(smoothed_counts[1] / smoothed_counts[0]))
    return log_ratios / max(log_ratios.max(), _EPSILON)


class _SgdOptimizer:
    """Minibatch AdaGrad optimizer that updates a model in place to minimize cross-entropy."""

    def __init__(
        self, model: EmbeddingBag, embedding_rates: np.ndarray, output_rate: float
    ):
        self.model = model
        self.embedding_rates = embedding_rates
        self.output_rate = output_rate
        self.embedding_squares = np.zeros_like(embedding_rates)
        self.output_squares = self.bias_squares = _EPSILON

    def step(self, bags: FeatureBags, labels: np.ndarray) -> None:
        model, sizes = self.model, bags.sizes()
        bags, buckets = bags.renumbered()
        batch_embeddings = model.embeddings.take(buckets, axis=0)
        logits = (
            _mean_pool_logits(bags, sizes, model.output.T @ batch_embeddings.T)
            + model.bias
        )
        logit_grad = (softmax(logits) - np.eye(2)[labels]) / len(labels)
        class_grads = [
            bags.sum_by_feature(grad / sizes, len(buckets)) for grad in logit_grad.T
        ]
        bucket_logit_grad = np.stack(class_grads, axis=1).astype(np.float32)

        embedding_grad = bucket_logit_grad @ model.output.T
        squared_grad_sums = self.embedding_squares[buckets] + np.einsum(
            "ij,ij->i", embedding_grad, embedding_grad
        )
        self.embedding_squares[buckets] = squared_grad_sums
        learning_rates = self.embedding_rates[buckets] / (
            np.sqrt(squared_grad_sums) + _DAMPING
        )
        model.embeddings[buckets] = (
            batch_embeddings - learning_rates[:, None] * embedding_grad
        )

        output_grad = batch_embeddings.T @ bucket_logit_grad
        bias_grad = logit_grad.sum(axis=0)
        self.output_squares += np.square(output_grad).sum()
        self.bias_squares += np.square(bias_grad).sum()
        model.output[:] -= (
            self.output_rate * output_grad / math.sqrt(self.output_squares)
        )
        model.bias[:] -= self.output_rate * bias_grad / math.sqrt(self.bias_squares)
