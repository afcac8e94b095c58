"""Test near-duplicate clusters against a pairwise comparison of full shingle sets."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from crashlens.llm import components, near_duplicates
from crashlens.llm.minhash import MinHashConfig
from crashlens.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from crashlens.runtime import create_literal_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
    tokenize,
)


def shingles(text):
    words = tokenize(text, lower=True)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(docs):
    ids, texts = zip(*collect_rows(docs.select("doc_id", "text")))
    shingle_sets = list(map(shingles, texts))
    labels = np.arange(len(ids))
    for a, b in combinations(range(len(ids)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            labels[labels == labels[b]] = labels[a]
    for doc_id, doc_shingles, label in zip(ids, shingle_sets, labels):
        member_ids = [
            i
            for i, other_label in zip(ids, labels)
            if other_label == label and i is not None
        ]
        canonical_id = min(member_ids, default=None)
        yield doc_id, len(doc_shingles), canonical_id, doc_id == canonical_id


def make_overlapping_texts():
    """Build groups near the similarity threshold, a chain of overlapping texts, and texts sharing a passage."""
    rng, texts = random.Random(1), []
    for group in range(3):
        original = generate_text(120, group)
        for variant in range(50):
            positions = rng.sample(range(120), rng.randint(1, 4))
            texts.append(replace_words(original, positions, f"edit{variant % 7}"))
    chain_words = generate_text(400, "chain").split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{generate_text(60, 'quote')} {generate_text(rng.randint(5, 40), -n)}"
        for n in range(10, 90)
    ]
    rng.shuffle(texts)
    return texts


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = [
        "a b c d e f g",
        "A  b\nc d e f G h",
        "p q r s t u",
        "p q r s t u v",
        "short É",
        "SHORT\tÉ ",
        "short é",
        "z z z z z",
        "z z z z z z z z",
        "z z z z",
    ]
    actual = sorted(collect_rows(find_near_duplicates(documents(spark, texts))))
    assert [row[1] for row in actual] == [3, 4, 2, 3, 1, 1, 1, 1, 1, 1]
    assert [row[2] for row in actual] == [0, 0, 2, 3, 4, 4, 6, 7, 7, 9]


@pytest.mark.parametrize("pivots_per_node", [0, 2])
def test_finds_duplicates_across_block_boundaries(spark, monkeypatch, pivots_per_node):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2**13)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    monkeypatch.setattr(near_duplicates, "_PIVOTS_PER_NODE", pivots_per_node)
    docs = documents(spark, make_overlapping_texts(), make_edge_case_documents())
    assert_same_rows(find_near_duplicates(docs), brute_force_clusters(docs))


def test_keeps_one_row_per_cluster(spark):
    original = generate_text(100, 0)
    texts = [
        replace_words(original, [50]),
        *[original] * 300,
        generate_text(40, "no id"),
    ]
    docs = documents(spark, texts, make_edge_case_documents())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema.names == docs.schema.names
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([0, 301, *range(900, 909), 908, None])
    )


@pytest.mark.parametrize("n_changes", [3, 11])
def test_lsh_collision_rate_matches_theoretical_probability(n_changes):
    config = MinHashConfig()
    num_collisions = 0
    expected = 0
    for seed in range(600):
        pair = [
            generate_text(110, seed),
            replace_words(generate_text(110, seed), range(5, 5 + 9 * n_changes, 9)),
        ]
        left, right = np.array(config.sketch(pa.array(pair))[2].to_pylist())
        num_collisions += (left == right).reshape(2, -1).any(axis=1).all()
        a, b = map(shingles, pair)
        expected += config.chance_to_meet(len(a & b) / len(a | b))
    assert (
        abs(num_collisions - expected)
        <= 1 + 4 * (expected * (1 - expected / 600)) ** 0.5
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 120)
    path = random.Random(0).sample(range(500), 500)
    edges = [
        *pairwise(path),
        *((2000, leaf) for leaf in range(1000, 1400)),
        (3000, 3000),
    ]
    edges_df = create_literal_df(spark, edges, "a long, b long").repartition(8)
    components_df = components.connected_components(edges_df)
    expected_star = [(node, 1000) for node in (*range(1001, 1400), 2000)]
    assert_same_rows(
        components_df, [(node, 0) for node in range(1, 500)] + expected_star
    )
