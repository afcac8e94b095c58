"""License detection by exact phrase matching and block-level template containment.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A token is a
word bigram. Blocks are sliding windows of words with 50% overlap. The stride is longer than any
template, so every notice is fully contained in some block, regardless of line wrapping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.literals import array_literal
from crashlens.llm.batches import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    utf8_bytes,
)
from crashlens.llm.containment import containment_join
from crashlens.llm.license_templates import PHRASES, TEMPLATES
from crashlens.runtime import materialize

_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_SCAN_SCHEMA = (
    "n_words long, places array<struct<word: long, label: string>>, "
    "blocks array<struct<start: long, tokens: array<int>>>"
)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold_percent: int = 80,
) -> DataFrame:
    """Scan the full text of each row for license phrases and template matches.

    ``n_base`` counts phrase matches, ``first_word`` and ``last_word`` are the positions of the
    first and last one, and ``base_labels`` lists their labels. ``matches`` lists every block that
    contains at least ``threshold_percent`` of a template's tokens. ``labels`` combines phrase and
    template labels. ``score`` is 1 if a phrase matches, otherwise the highest containment in
    ``matches``, or 0 if there are none.

    Null text is treated as empty and yields no labels and null positions. Every row gets its own
    result, even with a null or duplicate id. Other columns are ignored, and empty input produces
    an empty result.
    """
    scanner = _LicenseScanner(phrases, [text for _, text in templates])
    scan_result = apply_text_udf(F.col("text"), scanner.read, _SCAN_SCHEMA).alias(
        "reading"
    )
    scanned = docs.select("doc_id", scan_result).select("doc_id", "reading.*")
    rows = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))

    label = array_literal([label for label, _ in templates], "array<string>")[
        F.col("template")
    ]
    match = F.struct("start", label.alias("label"), "containment")
    matches = (
        containment_join(
            rows.select("row", F.inline("blocks")),
            scanner.template_sets,
            threshold_percent,
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    matched = rows.drop("blocks").join(matches, "row", "left")
    max_containment = F.zeroifnull(F.array_max("matches.containment"))
    return matched.withColumn("matches", F.coalesce("matches", F.array())).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        _join_distinct_labels(F.col("places.label")).alias("base_labels"),
        _join_distinct_labels(F.concat("places.label", "matches.label")).alias(
            "labels"
        ),
        F.when(F.size("places") > 0, 1.0).otherwise(max_containment).alias("score"),
        "matches",
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _tokenize(text: str) -> list[str]:
    return [
        word.decode()
        for word in text.encode().translate(_BYTE_NORMALIZATION_TABLE).split()
    ]


class _LicenseScanner:
    """Extracts phrase match positions and per-block template tokens from texts."""

    def __init__(self, phrases: Mapping[str, str], templates: Sequence[str]):
        phrase_words = list(map(_tokenize, phrases))
        template_words = list(map(_tokenize, templates))
        if not all(phrase_words) or any(len(words) < 2 for words in template_words):
            raise ValueError("A phrase needs at least one word, and a template two.")
        self.known = sorted(
            {word for words in phrase_words + template_words for word in words}
        )
        word_to_id = {word: position for position, word in enumerate(self.known)}
        self.phrases = [[word_to_id[word] for word in words] for words in phrase_words]
        self.phrase_labels = list(phrases.values())

        bigram_sets = [
            {
                word_to_id[first] * len(word_to_id) + word_to_id[second]
                for first, second in pairwise(words)
            }
            for words in template_words
        ]
        self.pairs = np.array(sorted(set().union(*bigram_sets)), np.int64)
        self.template_sets = [
            set(np.searchsorted(self.pairs, list(s)).tolist()) for s in bigram_sets
        ]
        # Add 25% to the longest template length to allow for inserted words.
        self.stride = max(map(len, template_words), default=4) * 5 // 4

    def read(self, texts: pa.Array) -> list:
        """Scan a batch of texts and return the columns of ``_SCAN_SCHEMA``."""
        data, sizes = utf8_bytes(texts)
        offsets = pa.py_buffer(lengths_to_offsets(sizes))
        normalized = pa.py_buffer(data.tobytes().translate(_BYTE_NORMALIZATION_TABLE))
        words = TokenizedTexts.split(
            pa.LargeStringArray.from_buffers(len(texts), offsets, normalized)
        )
        vocab_indices = pc.index_in(
            words.vocabulary, pa.array(self.known, pa.large_string())
        )
        word_ids = vocab_indices.fill_null(-1).to_numpy().astype(np.int64)[words.ids]
        text_indices = words.owners()
        positions = (
            np.arange(len(word_ids)) - lengths_to_offsets(words.lengths)[text_indices]
        )
        return [
            words.lengths,
            self._phrase_places(word_ids, text_indices, positions, words.lengths),
            self._blocks(word_ids, text_indices, positions, len(texts)),
        ]

    def _phrase_places(
        self,
        word_ids: np.ndarray,
        text_indices: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
    ) -> list[list[tuple[int, str]]]:
        matches: list[list[tuple[int, str]]] = [[] for _ in lengths]
        for phrase, label in zip(self.phrases, self.phrase_labels):
            starts = np.flatnonzero(word_ids == phrase[0])
            starts = starts[
                positions[starts] + len(phrase) <= lengths[text_indices[starts]]
            ]
            for shift, word_id in enumerate(phrase):
                starts = starts[word_ids[starts + shift] == word_id]
            for text_index, position in zip(
                text_indices[starts].tolist(), positions[starts].tolist()
            ):
                matches[text_index].append((position, label))
        return matches

    def _blocks(
        self,
        word_ids: np.ndarray,
        text_indices: np.ndarray,
        positions: np.ndarray,
        n_texts: int,
    ) -> pa.Array:
        starts = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (positions[1:] > 0)
        )
        bigrams = word_ids[starts] * len(self.known) + word_ids[starts + 1]
        in_template = np.isin(bigrams, self.pairs)
        starts = starts[in_template]
        tokens = np.searchsorted(self.pairs, bigrams[in_template])

        # Blocks overlap: a token belongs to the block starting in its stride and the previous one.
        primary = np.stack(
            [text_indices[starts], positions[starts] // self.stride, tokens], axis=1
        )
        entries = np.unique(
            np.vstack([primary, primary[primary[:, 1] > 0] - [0, 1, 0]]), axis=0
        )
        blocks, sizes = np.unique(entries[:, :2], axis=0, return_counts=True)
        fields = [
            blocks[:, 1] * self.stride,
            to_list_array(sizes, entries[:, 2].astype(np.int32)),
        ]
        structs = pa.StructArray.from_arrays(fields, ["start", "tokens"])
        return to_list_array(np.bincount(blocks[:, 0], minlength=n_texts), structs)
