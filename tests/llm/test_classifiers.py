"""Tests for the toxicity, quality and language classifiers, evaluated on held-out text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashlens.llm import ftrl
from crashlens.llm.batches import character_ngrams, softmax
from crashlens.llm.language_id import fit_language_model, identify_languages
from crashlens.llm.quality_classifier import drop_low_quality, fit_quality_model
from crashlens.llm.toxicity import SUBWORD_LENGTHS, drop_toxic, fit_toxicity_model
from crashlens.llm.training_sample import SampleLimits, sample_by_column
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    replace_words,
)

# Synthetic test data: placeholder insults and transformations that corrupt a text.
INSULTS = ["grumpfhead", "zorkface", "quaxbrain"]
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(8)),
]


def make_toxic_text(seed, insult):
    return replace_words(
        generate_text(60, seed), random.Random(seed).sample(range(60), 2), insult
    )


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [generate_text(60, n) for n in range(120)]
    texts += [make_toxic_text(n, INSULTS[n % 3]) for n in range(120, 180)]
    texts += [TEXT_CORRUPTIONS[n % 3](generate_text(60, n)) for n in range(180, 240)]
    labels = [(n, int(n < 180), int(120 <= n < 180)) for n in range(240)]
    labels += [
        (0, 1, 0),
        (1, None, None),
        (None, 0, 1),
        (900, 1, 1),
        (5000, 1, 1),
        (2, 7, -1),
    ]
    return documents(spark, texts, make_edge_case_documents()), table(
        spark, "labels", labels
    )


@pytest.fixture(scope="module")
def toxicity(labelled):
    return fit_toxicity_model(*labelled)


def test_toxicity_filter_drops_unseen_misspellings_and_keeps_clean_text(
    spark, toxicity
):
    misspelt = ["GRUMPFHEADS!", "zorkfaec", "quaxxbrain"]
    texts = [generate_text(60, f"clean {n}") for n in range(20)] + [
        make_toxic_text(w, w) for w in misspelt
    ]
    docs_df = documents(spark, texts)
    assert_same_rows(
        drop_toxic(docs_df, toxicity), collect_rows(docs_df.filter("doc_id < 20"))
    )


def test_toxicity_score_is_softmax_of_projected_mean_embedding(spark, toxicity):
    text = f"{generate_text(70, 'mean')} Zork zork"
    _, buckets = character_ngrams(pa.array(text.lower().split()), SUBWORD_LENGTHS, 18)
    logits = toxicity.embeddings[buckets].mean(axis=0) @ toxicity.output + toxicity.bias
    scores = [
        row.score for row in toxicity.classify(documents(spark, [text, None])).collect()
    ]
    assert scores == pytest.approx(
        softmax(np.stack([logits, toxicity.bias]))[:, 1], abs=1e-4
    )


def test_quality_filter_drops_corrupted_text_and_keeps_prose(spark, labelled):
    texts = [generate_text(80, f"good {n}") for n in range(20)]
    texts += [
        corrupt(generate_text(80, f"bad {n}"))
        for n, corrupt in enumerate(TEXT_CORRUPTIONS * 3)
    ]
    docs_df = documents(spark, texts)
    filtered_df = drop_low_quality(docs_df, fit_quality_model(*labelled))
    assert_same_rows(filtered_df, collect_rows(docs_df.filter("doc_id < 20")))


@pytest.mark.parametrize("fit", [fit_toxicity_model, fit_quality_model])
def test_scores_edge_case_rows(spark, labelled, fit):
    rows = collect_rows(
        fit(*labelled).classify(documents(spark, rows=make_edge_case_documents()))
    )
    assert [row[0] for row in rows] == [row[0] for row in make_edge_case_documents()]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in rows
    )
    assert rows[0][1] == rows[1][1] == rows[2][1] and rows[8] == rows[9]


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([0, 0], 0.1), ([1], 0.9)])
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    docs_df = documents(spark, ["one text", "another", None])
    labels_df = table(
        spark, "labels", [(n, label, label) for n, label in enumerate(marks)]
    )
    model = fit_toxicity_model(docs_df, labels_df)
    assert_same_rows(model.classify(docs_df).select("score"), [(score,)] * 3)
    assert drop_toxic(docs_df, model).count() == (0 if 1 in marks else 3)


def test_sample_respects_limits_and_retains_minority_class(spark):
    rows = [(n, f"text {n:04}", "common", None) for n in range(500)]
    rows += [(n, f"rare {n % 5:04}", "rare", None) for n in range(500, 1500)]
    docs_df = documents(spark, rows=rows)
    sample = sample_by_column(docs_df, F.col("lang"), SampleLimits(rows=40))
    assert len(sample) == 40 and sample["label"].to_pylist().count("rare") == 5
    assert all(
        row["label"][0] == "r" for row in sample.to_pylist() if row["text"][0] == "r"
    )
    assert (
        sample_by_column(docs_df.repartition(5), F.col("lang"), SampleLimits(40, 95))
        == sample[:10]
    )


def make_bilingual_corpus():
    return [
        (n, generate_text(30, n, lang), lang, None)
        for n, lang in enumerate(["aa", "aa", "bb"] * 30)
    ]


def test_l1_penalty_zeroes_most_weights_and_keeps_predictive_features(spark):
    docs_df = documents(spark, rows=make_bilingual_corpus())
    model = fit_language_model(docs_df, settings=ftrl.FtrlSettings(l1=1.0))
    assert 0 < len(model.features) < np.count_nonzero(model.idf < model.idf.max()) / 2
    unseen_texts = pa.array([generate_text(20, "new", lang) for lang in ("aa", "bb")])
    assert list(model.predict(unseen_texts)[0]) == ["aa", "bb"]


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    model = fit_language_model(
        documents(spark, rows=make_bilingual_corpus() + make_edge_case_documents())
    )
    mixed_text = f"{generate_text(50, 0, 'aa')} {generate_text(9000, 0, 'bb')}"
    texts = [
        generate_text(8, "new", "aa"),
        generate_text(8, "new", "bb").upper(),
        mixed_text,
    ]
    rows = collect_rows(
        identify_languages(documents(spark, texts, make_edge_case_documents()), model)
    )
    assert [row[1] for row in rows[:3]] == ["aa", "bb", "bb"]
    assert [row[1:] for row in rows if row[1] == "und"] == [("und", 0.0)] * 5
    assert all(0.5 <= score <= 1 for _, lang, score in rows if lang != "und")


def test_ftrl_step_matches_published_update_rule():
    settings = ftrl.FtrlSettings(alpha=0.5, beta=1.0, l1=0.2, l2=0.1)
    optimizer = ftrl.FtrlOptimizer(3, 2, settings)
    row = ftrl.SparseRows(1, np.array([0, 0]), np.array([0, 2]), np.array([1.0, 0.2]))
    optimizer.step(row, np.array([1]))
    # The gradients are 0.5 and 0.1; the second is below the L1 threshold, so its weights stay zero.
    weight = (0.5 - 0.2) / ((1.0 + 0.5) / 0.5 + 0.1)
    assert optimizer.weights(np.arange(3)).ravel() == pytest.approx(
        [-weight, weight, 0, 0, 0, 0]
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    classes = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert ftrl.fit_temperature(4 * logits, classes) == pytest.approx(4, rel=0.1)
