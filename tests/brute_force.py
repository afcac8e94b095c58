"""Naive single-node reference implementations of the statistics and models."""

import itertools
import math

import numpy as np
import pandas as pd

from crashlens.models.encoding import CATEGORICAL_FEATURES, FEATURES
from crashlens.plans.register_sql import WITH_STAGES
from tests.comparing import run_sql


def load_weighted_stage(data_dir, stage="split"):
    """Compute a cleaning stage in DuckDB and add class weights for its label."""
    df = run_sql(data_dir, f"{WITH_STAGES} SELECT * FROM {stage}").to_pandas()
    return add_class_weights(df.sort_values("collision_id", ignore_index=True))


def add_class_weights(df):
    return df.assign(weight=len(df) / df.groupby("label")["label"].transform("size"))


def split_train_test(df):
    return df[df["split"] == "train"], df[df["split"] == "test"]


def encode(train_df, df):
    """Encode the features of ``df``, ordering one-hot levels by frequency in ``train_df``."""
    features = {}
    for column in FEATURES:
        if column in CATEGORICAL_FEATURES:
            counts = train_df[column].astype(str).value_counts()
            for level in sorted(
                counts.index, key=lambda level: (-counts[level], level)
            )[:-1]:
                features[f"{column}={level}"] = df[column].astype(str) == level
        else:
            features[column] = df[column]
    return pd.DataFrame(features).astype(float)


def expand(features, degree=3):
    """Return all named polynomial terms, ordered by feature exponents from last to first."""
    positions = range(features.shape[1])
    terms = [
        term
        for size in range(1, degree + 1)
        for term in itertools.combinations_with_replacement(positions, size)
    ]
    terms.sort(key=lambda term: [term.count(i) for i in reversed(positions)])
    values = features.to_numpy()
    names = list(features.columns)
    return pd.DataFrame(
        np.column_stack([values[:, term].prod(axis=1) for term in terms]),
        columns=[" * ".join(names[i] for i in term) for term in terms],
    )


def weighted_moments(values, weights):
    mean = np.average(values, axis=0, weights=weights)
    divisor = weights.sum() - (weights**2).sum() / weights.sum()
    sd = np.sqrt(weights @ (values - mean) ** 2 / divisor)
    return mean, np.where(np.ptp(values, axis=0) == 0, 0.0, sd)


class ReferenceLogisticRegression:
    """L2 logistic regression, fitted by accelerated gradient descent on unaggregated dense rows."""

    def __init__(self, train_df, degree=3, penalty=1.0):
        self.train, self.degree = train_df, degree
        terms = expand(encode(train_df, train_df), degree)
        weights = train_df["weight"].to_numpy()
        mean, self.sd = weighted_moments(terms.to_numpy(), weights)
        has_variance = self.sd > 0
        scaled = (terms.to_numpy() - mean)[:, has_variance] / self.sd[has_variance]
        design = np.column_stack([np.ones(len(train_df)), scaled])
        norm_weights = (weights / weights.sum())[:, None]
        targets = pd.get_dummies(train_df["label"]).to_numpy(float)
        # In binary classification, only the second class has coefficients.
        class_mask = (
            np.ones(targets.shape[1]) if targets.shape[1] > 2 else np.array([0.0, 1.0])
        )
        ridge = np.r_[0.0, np.full(has_variance.sum(), penalty)][:, None]

        step_size = 1 / (
            np.linalg.norm(design * np.sqrt(norm_weights), 2) ** 2 / 2 + penalty
        )
        beta = velocity = np.zeros((design.shape[1], len(class_mask)))
        while True:
            lookahead = beta + 0.9 * velocity
            residuals = norm_weights * (_softmax(design @ lookahead) - targets)
            gradient = (design.T @ residuals + ridge * lookahead) * class_mask
            velocity = 0.9 * velocity - step_size * gradient
            beta = beta + velocity
            if np.abs(gradient).max() < 1e-9:
                break

        self.names = list(terms.columns)
        self.slopes = np.zeros((len(has_variance), len(class_mask)))
        self.slopes[has_variance] = beta[1:] / self.sd[has_variance, None]
        self.intercepts = beta[0] - mean @ self.slopes
        self.objective = self.log_loss(train_df) + (ridge * beta**2).sum() / 2

    def probabilities(self, df):
        terms = expand(encode(self.train, df), self.degree).to_numpy()
        return _softmax(terms @ self.slopes + self.intercepts)

    def log_loss(self, df):
        true_class_probs = self.probabilities(df)[np.arange(len(df)), df["label"]]
        return float(np.average(-np.log(true_class_probs), weights=df["weight"]))


def _softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def chi_square(x, y):
    """Return the chi-square statistic, degrees of freedom and p-value for two series."""
    observed = pd.crosstab(x.to_numpy(), y.to_numpy()).to_numpy()
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    if dof == 0:
        return 0.0, 0, 1.0
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    statistic = float(((observed - expected) ** 2 / expected).sum())
    return statistic, dof, round(chi_square_tail(statistic, dof), 6)


def chi_square_tail(statistic, dof):
    """Compute the upper-tail probability using the finite series for integer ``dof``."""
    half = statistic / 2
    if half == 0:
        return 1.0
    powers = np.arange(dof % 2 / 2, dof / 2)
    series = sum(
        math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in powers
    )
    return series + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0)


def metrics(labels, predictions):
    """Return the row count, positive count, tp, fp, fn, tn, accuracy, precision, recall and F1."""
    y_true = np.asarray(labels) == 1
    y_pred = np.asarray(predictions) == 1
    masks = (y_true & y_pred, ~y_true & y_pred, y_true & ~y_pred, ~y_true & ~y_pred)
    tp, fp, fn, tn = (int(mask.sum()) for mask in masks)
    ratios = [
        (tp + tn, len(y_true)),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, tp and 2 * tp + fp + fn),
    ]
    return (
        len(y_true),
        tp + fn,
        tp,
        fp,
        fn,
        tn,
        *(a / b if b else None for a, b in ratios),
    )


def ranking_metrics(labels, scores):
    """Compute ROC AUC and average precision by pairwise comparison."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    roc_auc = (
        np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1
    ) / 2
    avg_precision = np.mean(
        [labels[scores >= score].mean() for score in scores[labels == 1]]
    )
    return float(roc_auc), float(avg_precision)


def calibration(scored_df):
    """Return per-decile calibration rows from a table with collision_id, label and probability."""
    sorted_df = scored_df.sort_values(
        ["probability", "collision_id"], ascending=[False, True]
    )
    rows = []
    cum_positives = 0
    total = int(scored_df["label"].sum())
    for decile, group in sorted_df.groupby(
        10 * np.arange(len(sorted_df)) // len(sorted_df) + 1
    ):
        size = len(group)
        positives = int(group["label"].sum())
        cum_positives += positives
        mean = float(group["probability"].mean())
        recall = cum_positives / total if total else None
        rows.append((int(decile), size, mean, positives, positives / size, recall))
    return rows


def proportional_fit(observed, n_iterations=2000):
    """Fit expected counts to the three two-way marginals by iterative proportional fitting."""
    expected = np.ones(observed.shape)
    for _, axis in itertools.product(range(n_iterations), range(3)):
        marginal = np.maximum(expected.sum(axis, keepdims=True), 1e-300)
        expected = expected / marginal * observed.sum(axis, keepdims=True)
    return expected
