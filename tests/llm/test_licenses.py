"""Tests for license scanning, checked against brute-force phrase and all-pairs matching."""

import random

import pytest

from crashlens.llm.containment import containment_join
from crashlens.llm.license_templates import PHRASES, TEMPLATES
from crashlens.llm.licenses import scan_licenses
from crashlens.runtime import create_literal_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    tokenize,
)


def phrase_counts(text):
    words = tokenize(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower=True)
    matches = {
        start: label
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    position_bounds = min(matches, default=None), max(matches, default=None)
    return (
        len(words),
        len(matches),
        *position_bounds,
        ",".join(sorted(set(matches.values()))),
    )


def test_matches_phrases_at_any_position(spark):
    texts = [
        "MIT_License; mit\nLICENSE, General-Public License and the Apache License 2.0",
        "submit license, mit licenses, émit license, mit license, general license",
        "it ends in mit",
        "license starts it",
        f"{generate_text(20_000, 0)} apache license",
    ]
    docs_df = documents(spark, texts, make_edge_case_documents())
    result_df = scan_licenses(docs_df)
    expected = [
        (doc_id, *phrase_counts(text)) for doc_id, text, *_ in collect_rows(docs_df)
    ]
    assert_same_rows(result_df.select(result_df.columns[:6]), expected)
    assert result_df.filter("labels <> base_labels OR score <> sign(n_base)").isEmpty()


def test_matches_reworded_and_rewrapped_notice_at_any_offset(spark):
    notice = (
        dict(TEMPLATES)["bsd"].replace("permitted", "allowed").replace(" ", "\n# ", 9)
    )
    texts = [
        f"{generate_text(n, n)} {notice} {generate_text(200, n)}" for n in range(90)
    ]
    result_df = scan_licenses(documents(spark, texts))
    assert_same_rows(
        result_df.select("base_labels", "labels", "score"), [("", "bsd", 0.9)] * 90
    )


def test_ignores_fragmented_or_partial_notices(spark):
    words = dict(TEMPLATES)["bsd"].split()
    fragments = " ".join(words[:10]), " ".join(words[10:])
    texts = [
        f" {generate_text(200, 0)} ".join(fragments),
        "Licensed under CC BY-NC 4.0. MIT license",
    ]
    result_df = scan_licenses(documents(spark, texts))
    assert_same_rows(
        result_df.select("doc_id", "labels"), [(0, ""), (1, "cc-by-nc,mit")]
    )


@pytest.mark.parametrize("percent", [35, 80, 100])
def test_containment_join_filters_keep_all_matching_pairs(spark, percent):
    rng = random.Random(percent)
    templates = [set(rng.sample(range(30), size)) for size in (1, 2, 5, 5, 9, 14, 30)]
    token_sets = [
        set(rng.choices(range(30), range(1, 31), k=rng.randrange(80)))
        for _ in range(300)
    ]
    expected = [
        (row_id, template_id, len(tokens & template) / len(template))
        for row_id, tokens in enumerate(token_sets)
        for template_id, template in enumerate(templates)
        if 100 * len(tokens & template) >= percent * len(template)
    ]
    df = create_literal_df(
        spark, enumerate(map(list, token_sets)), "row int, tokens array<int>"
    )
    assert_same_rows(containment_join(df, templates, percent), expected)
