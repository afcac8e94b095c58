"""Test source mixing against hand-computed water-filling allocations."""

import random
from collections import Counter

import pytest

from crashlens.llm.mixing import (
    cycled_weights,
    mix_sources,
    named_weights,
    repeat_documents,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_documents, tokenize


def make_sized_documents(sizes_by_source):
    source_size_pairs = (
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    )
    return [
        (doc_id, "w " * size, None, source)
        for doc_id, (source, size) in enumerate(source_size_pairs)
    ]


def get_targets_by_source(mix_df):
    return dict(collect_rows(mix_df.select("document.source", "target").distinct()))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # With a 600-word budget and weights 3, 1, 2, 3, "B" is capped immediately,
    # while "b" is capped only after B's excess is redistributed.
    docs = documents(
        spark,
        rows=make_sized_documents({"a": [150], "B": [10], None: [160], "b": [80]}),
    )
    mix_df = mix_sources(docs, cycled_weights([3, 1, 2]), budget=1.5, max_epochs=2)
    assert get_targets_by_source(mix_df) == pytest.approx(
        {"B": 20, "a": 105, "b": 160, None: 315}
    )


def test_budget_exceeding_all_caps_is_left_unfilled(spark):
    docs = documents(
        spark, rows=make_sized_documents({"a": [4, 6], "b": [5], "unweighted": [9]})
    )
    mix_df = mix_sources(docs, named_weights({"a": 1, "b": 9}), budget=50, max_epochs=3)
    assert get_targets_by_source(mix_df) == {"a": 30, "b": 15, "unweighted": 0}
    expected = [(doc_id, repetition) for doc_id in range(3) for repetition in (1, 2, 3)]
    assert_same_rows(repeat_documents(mix_df).select("doc_id", "repetition"), expected)


def test_sampling_approximates_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sizes = {
        "hot": rng.choices(range(1, 200), k=900),
        "b": rng.choices(range(1, 200), k=400),
    }
    docs = documents(spark, rows=make_sized_documents(sizes))

    def collect_mix(df, seed):
        mix_df = mix_sources(df, named_weights({"hot": 1, "b": 1}), seed=seed)
        return sorted(
            collect_rows(
                mix_df.select("document.doc_id", "document.source", *mix_df.columns[1:])
            )
        )

    rows = collect_mix(docs, seed=1)
    sampled_word_counts = Counter()
    for _, source, size, source_size, target, copies in rows:
        assert source_size == sum(sizes[source])
        assert copies - target // source_size in (0, 1)
        sampled_word_counts[source, target] += size * copies
    assert all(
        abs(count - target) <= 5 for (_, target), count in sampled_word_counts.items()
    )
    assert (
        collect_mix(docs.repartition(7, "text"), seed=1)
        == rows
        != collect_mix(docs, seed=2)
    )


def test_assigns_copy_count_to_every_edge_case_row(spark):
    docs = documents(spark, rows=make_edge_case_documents())
    mix_df = mix_sources(docs, cycled_weights([3, 1, 2]), budget=1.5)
    rows = mix_df.collect()
    assert_same_rows(mix_df.select("document.*"), collect_rows(docs))
    assert all(row.size == len(tokenize(row.document.text)) for row in rows)
    assert all(row.copies <= 2 * bool(row.size) for row in rows)
    assert repeat_documents(mix_df).columns == docs.columns
