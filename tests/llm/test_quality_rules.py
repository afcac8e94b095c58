"""Test quality rules against reference counts computed in pure Python."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    common_words,
    js_distance,
)
from crashlens.runtime import create_literal_df, materialize
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
    tokenize,
)


@pytest.fixture(scope="module")
def ordinary(spark):
    rows = [
        (n, generate_text(200, n, lang), lang, None)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    # Synthetic junk makes up a third of one language's documents.
    rows += [(n, "$$$ ### " * 30, "aa", None) for n in range(100, 110)]
    return documents(spark, rows=[*rows, (200, generate_text(30, 0), "rare", None)])


def base_counts(text, width=8):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(width)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_counts(spark):
    passage = generate_text(9, "passage")
    texts = [
        *("w " * n for n in (7, 8, 9, 5000)),
        *(generate_text(n, 0) for n in (19, 20)),
        *(f"{passage} {generate_text(n, 1)}\n{passage}" for n in (41, 42)),
        "a\n\n \n \na\na \na\r\n<#*$%&|>!",
        "ab c d e f g h i a bc d e f g h i",
    ]
    docs = documents(spark, texts, make_edge_case_documents())
    result_df = apply_quality_rules(docs)
    expected = [(doc_id, *base_counts(text)) for doc_id, text, *_ in collect_rows(docs)]
    assert_same_rows(result_df.select(result_df.columns[:7]), expected)
    assert result_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert "Python" not in get_physical_plan(
        result_df
    ) and "hashpartitioning" not in get_physical_plan(result_df)


@pytest.mark.parametrize("width", [3, 6, 70])
def test_repeated_ngram_detection_compares_every_word_at_any_width(spark, width):
    passage = generate_text(width, "passage")
    texts = [
        f"{passage} {replace_words(passage, [position])}" for position in range(width)
    ]
    texts += [f"{passage} {passage}", " ".join(random.Random(0).choices("abc", k=80))]
    result_df = apply_quality_rules(
        documents(spark, texts), QualityRules(repeat_window=width)
    )
    expected = [
        (doc_id, *base_counts(text, width)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(result_df.select(result_df.columns[:7]), expected)


def test_rejects_texts_that_deviate_from_language_profile(spark, ordinary):
    text = generate_text(300, "new")
    cases = [
        (text, "aa", True),
        (text, None, True),
        (text, "rare", True),
        (text, "bb", False),
        (generate_text(49, "new"), "bb", True),
        (text.upper(), None, False),
        (text.replace(" ", " | "), "aa", False),
        (" ".join(map(str, range(100))), "aa", False),
    ]
    docs = documents(spark, rows=[(n, *case[:2], None) for n, case in enumerate(cases)])
    actual = sorted(apply_quality_rules(docs, reference_docs=ordinary).collect())
    assert [(row.base_failed, row.kept) for row in actual] == [
        (False, case[2]) for case in cases
    ]
    assert [row.word_distance is None for row in actual[:3]] == [False, True, True]


def test_common_words_are_alphabetic(ordinary):
    words_by_lang = dict(common_words(ordinary, 5).collect())
    assert words_by_lang.keys() == {"aa", "bb", "rare"}
    assert set(words_by_lang["aa"]) == {"the", "of", "and", "to", "in"}


def most_common_words(rows, count):
    counts_by_lang = {}
    for _, text, lang, _ in rows:
        counts_by_lang.setdefault(lang, Counter()).update(tokenize(text))
    return {
        lang: sorted(
            filter(str.isalpha, word_counts),
            key=lambda word: (-word_counts[word], word),
        )[:count]
        for lang, word_counts in counts_by_lang.items()
        if word_counts
    }


@pytest.mark.parametrize("count", [2, 16])
def test_common_words_are_exact_for_any_word_length(spark, count):
    # The texts and language labels are synthetic.
    texts = {
        "long": f"{'kuitenkin esimerkiksi ' * 400} {generate_text(3000, 'long')}",
        "tied": "x x x zz zz aardvark aardvark",
        "junk first": f"{'1 2 3 -------- ' * 9} a longest",
        "no letters": "123 ... 1234567",
        "no words": " ",
        "flat": " ".join(map("".join, itertools.product("abcd", repeat=6))),
        None: f"{'который ' * 9} {'и в не ' * 3}",
    }
    rows = [
        *make_edge_case_documents(),
        *((1, text, lang, None) for lang, text in texts.items()),
    ]
    actual = common_words(documents(spark, rows=rows), count).collect()
    expected = most_common_words(rows, count)
    assert len(actual) == len(expected) and dict(actual) == expected


def test_common_words_are_empty_for_empty_input(spark):
    assert common_words(documents(spark), 16).isEmpty()


def shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    write_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(shuffled_rows(children.apply(i)) for i in range(children.size()))
    return child_total + (write_metric.get().value() if write_metric.isDefined() else 0)


@pytest.mark.parametrize("frequent", ["the", "kuitenkin"])
def test_rare_words_are_not_shuffled(spark, monkeypatch, frequent):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr("crashlens.llm.quality_rules.materialize", materialize_spy)
    rare_words = list(map("".join, itertools.product("abcde", repeat=6)))
    docs = documents(
        spark, [" ".join(rare_words), f"{frequent} of {frequent} to " * 1000]
    )
    result_df = common_words(docs, 2)
    assert dict(result_df.collect()) == {"aa": [frequent, "of"]}
    plans = [
        df._jdf.queryExecution().executedPlan() for df in (*materialized_dfs, result_df)
    ]
    assert 0 < sum(map(shuffled_rows, plans)) < len(rare_words) / 10
    assert ("Generate" in get_physical_plan(result_df)) == (frequent == "kuitenkin")


def test_jensen_shannon_distance(spark):
    pairs = [
        ([1, 3], [2, 6]),
        ([5, 0], [0, 1]),
        ([2, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1], None),
    ]
    histograms_df = create_literal_df(spark, pairs, "p array<double>, q array<double>")
    distances = [
        row[0]
        for row in histograms_df.select(js_distance(F.col("p"), F.col("q"))).collect()
    ]
    assert distances == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), None, None]
    )
