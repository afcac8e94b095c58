"""Tests for benchmark overlap detection, checked against brute-force sliding-window alignment."""

import random
from itertools import combinations

import pytest

from crashlens.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    replace_words,
)


def brute_force_alignments(texts, items):
    for doc_id, words in enumerate(map(str.split, texts)):
        for item_id, item in enumerate(map(str.split, items)):
            for item_pos in range(len(item) - 12):
                for doc_pos in range(len(words) - 12):
                    mismatches = sum(
                        words[doc_pos + k] != item[item_pos + k] for k in range(13)
                    )
                    if mismatches <= 2:
                        yield doc_id, doc_pos, doc_pos + 12, item_id, mismatches


def test_finds_all_overlaps_within_tolerance(spark):
    rng = random.Random(0)
    items = [generate_text(13, "short item"), generate_text(30, "long item")]
    texts = [
        replace_words(items[0], positions)
        for k in (2, 3)
        for positions in combinations(range(13), k)
    ]
    for n in range(40):
        excerpt = replace_words(items[1], rng.sample(range(30), n % 8)).split()[
            n % 5 : 30 - n % 3
        ]
        texts.append(
            f"{generate_text(n % 9, n)} {' '.join(excerpt)} {generate_text(n % 4, -n)}"
        )
    overlaps_df = find_overlaps(
        documents(spark, texts), table(spark, "benchmark", enumerate(items))
    )
    overlaps_df = overlaps_df.select("row_key.doc_id", *overlaps_df.columns[1:])
    assert_same_rows(overlaps_df, brute_force_alignments(texts, items))
    assert "Python" not in get_physical_plan(overlaps_df)


def test_flags_and_drops_contaminated_rows_including_edge_cases(spark):
    item = generate_text(20, "item")
    short_item = generate_text(9, "short item")
    items = [(7, item), (3, item), (4, short_item), (5, "of the"), (6, None), (8, "")]
    benchmark_df = table(
        spark, "benchmark", [*items, (None, generate_text(40, "twice"))]
    )
    texts = [
        f"{generate_text(20_000, 0)} «{item.upper().replace(' ', ',\n')}»",
        f"one of the {short_item}",
        replace_words(short_item, [8]),
        " ".join(item.split()[:10]),
    ]
    docs_df = documents(spark, texts, make_edge_case_documents())
    flags_df = flag_contaminated(docs_df, benchmark_df)
    expected = [
        (0, 8, 20_000, 20_019, 3),
        (1, 1, 3, 11, 4),
        *[(908, 28, 0, 39, None)] * 2,
    ]
    assert_same_rows(flags_df.filter("contaminated").drop("contaminated"), expected)
    assert flags_df.count() == docs_df.count()
    contaminated_texts = {*texts[:2], generate_text(40, "twice")}
    clean_rows = [
        row for row in collect_rows(docs_df) if row[1] not in contaminated_texts
    ]
    assert_same_rows(drop_contaminated(docs_df, benchmark_df), clean_rows)


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapConfig(masks=("111111",))
