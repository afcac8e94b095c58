"""Test document likelihoods against brute-force enumeration of all segmentations."""

import functools
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashlens.llm import lm_scoring
from crashlens.llm.jobs import PIECES_FILE
from crashlens.llm.lattice import Lattice, PieceModel
from crashlens.llm.lm_scoring import load_piece_model, score_documents
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    tokenize,
)

WEIGHTS = {
    " ": 30,
    " a": 50,
    "a": 40,
    "b": 20,
    "ab": 60,
    "aba": 9,
    "ba": 7,
    "é": 5,
    " abab": 1,
}
MODEL = PieceModel.from_scores(
    {piece: math.log(weight) for piece, weight in WEIGHTS.items()}
)

# Matches the model's vocabulary order: end-of-text token, all single bytes, then longer pieces.
VOCAB_WEIGHTS = {
    b"": 1,
    **{bytes([b]): 1 for b in range(256)},
    **{p.encode(): WEIGHTS[p] for p in WEIGHTS},
}
PIECE_PROBABILITIES = {
    piece: weight / sum(VOCAB_WEIGHTS.values())
    for piece, weight in VOCAB_WEIGHTS.items()
}


@functools.cache
def segmentations(data):
    prefixes = (
        data[:n] for n in range(1, len(data) + 1) if data[:n] in PIECE_PROBABILITIES
    )
    return [
        (prefix, *rest)
        for prefix in prefixes
        for rest in segmentations(data[len(prefix) :])
    ] or [()]


def paths(word, chances=PIECE_PROBABILITIES):
    return {
        path: math.prod(map(chances.get, path))
        for path in segmentations(f" {word}".encode())
    }


def expected_counts(words):
    counts = Counter()
    for path_probs in map(paths, words):
        for path, prob in path_probs.items():
            for piece in path:
                counts[piece] += prob / sum(path_probs.values())
    return counts


def test_lattice_sums_over_all_segmentations():
    words = ["ababab", "a", "ébé", "🛵", "ba", "ab"]
    lattice = Lattice(MODEL, pa.array(words))
    log_marginals = [math.log(sum(paths(word).values())) for word in words]
    assert lattice.log_probabilities() == pytest.approx(log_marginals)
    counts = expected_counts(words + words[:1])
    actual = lattice.expected_counts(np.array([2, 1, 1, 1, 1, 1]))
    assert actual == pytest.approx([counts[piece] for piece in PIECE_PROBABILITIES])


@pytest.mark.parametrize("refits", [0, 1])
def test_scores_are_marginal_probabilities_learned_from_training_rows_only(
    spark, refits
):
    texts = ["abab ba\nABA", "b é ab", None, "bbb held out"]
    piece_probs = PIECE_PROBABILITIES
    if refits:
        counts = expected_counts("abab ba aba b é ab".split()) + Counter({b"": 3})
        total = counts.total() + 10_000
        piece_probs = {
            piece: (counts[piece] + 10_000 * PIECE_PROBABILITIES[piece]) / total
            for piece in PIECE_PROBABILITIES
        }

    def expected_score(text):
        marginals = (
            sum(paths(word, piece_probs).values())
            for word in tokenize(text, lower=True)
        )
        return math.log10(math.prod(marginals) * piece_probs[b""])

    scored_df = score_documents(
        documents(spark, texts), MODEL, F.col("doc_id") < 3, refits
    )
    assert_same_rows(
        scored_df.select("doc_id", "score"), enumerate(map(expected_score, texts))
    )


@pytest.mark.parametrize("frequent_words", [1, 500, 2**20])
def test_word_counts_are_exact_for_any_broadcast_size(
    spark, monkeypatch, frequent_words
):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", frequent_words)
    docs = documents(
        spark,
        [generate_text(50, n, "bb") for n in range(12)],
        make_edge_case_documents(),
    )
    tokenized_docs = [
        (row[0], [*tokenize(row[1], lower=True), None]) for row in collect_rows(docs)
    ]
    counts = Counter(
        t
        for doc_id, tokens in tokenized_docs
        if doc_id is not None and doc_id % 2 == 0
        for t in tokens
    )
    denominator = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 1) / denominator) for token in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]
    scored_df = score_documents(docs, MODEL, F.col("doc_id") % 2 == 0)
    assert_same_rows(scored_df.drop("score"), expected)
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_pretrained_vocabulary_prefers_real_words_without_training_rows(spark):
    model = load_piece_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    docs = documents(spark, ["the house of the people", "eht esuoh fo eht elpoep"])
    real_row, reversed_row = sorted(
        score_documents(docs, model, F.lit(False)).collect()
    )
    assert real_row[1:5] == reversed_row[1:5] == (6, 0, 0, 0.0)
    assert real_row.score > reversed_row.score + 10
