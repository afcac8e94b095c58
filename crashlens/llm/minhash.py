"""Executor-side near-duplicate detection: shingling, MinHash sketches and exact Jaccard checks.

Tensoring is described in Christiani, "Fast Locality-Sensitive Hashing Frameworks" (2019).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crashlens.llm.batches import (
    TokenizedTexts,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    mix_hashes,
)

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, halves array<long>"

_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Texts match if their shingle Jaccard similarity reaches ``percent``.

    A sketch has two collections of ``halves`` half keys, each built from ``hashes_per_half``
    minhashes. Every pair of one half from each collection is the key of an LSH table. The defaults
    give 256 tables of 6 minhashes from 96 minhashes, where standard banding would need 1,536.
    """

    shingle_words: int = 5
    percent: int = 75
    halves: int = 16
    hashes_per_half: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (1 <= self.halves <= 32 and 1 <= self.percent <= 100):
            raise ValueError("halves must be from 1 to 32, and percent from 1 to 100.")

    def chance_to_meet(self, jaccard: float) -> float:
        """Return the probability that two sets collide in any table (0.9997 at 0.75 by default)."""
        return (1 - (1 - jaccard**self.hashes_per_half) ** self.halves) ** 2

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set size and the concatenated sets of sorted 64-bit hashes."""
        width = self.shingle_words
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        # Zero-pad each text so shingles never span two texts and short texts still fill a shingle.
        padded_offsets = lengths_to_offsets(words.lengths + width)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        positions = np.arange(len(words.ids)) + width * words.owners()
        padded[positions] = hash_strings(words.vocabulary)[words.ids]

        counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
        offsets = lengths_to_offsets(counts)
        text_indices = lengths_to_parent_indices(counts)
        shingle_starts = (
            np.arange(offsets[-1]) + (padded_offsets - offsets)[text_indices]
        )
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for shift in range(width):
            hashes = mix_hashes(hashes + padded[shingle_starts + shift])
        for start, stop in pairwise(offsets):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return (
            np.bincount(text_indices[is_first], minlength=len(texts)),
            hashes[is_first],
        )

    def shingle_lists(self, texts: pa.Array) -> list[pa.Array]:
        """Return the shingle sets as a single list column."""
        sizes, hashes = self.shingle_sets(texts)
        return [to_list_array(sizes, hashes.view(np.int64))]

    def sketch(self, texts: pa.Array) -> list:
        """Return the ``SKETCH_SCHEMA`` columns. Fingerprints match iff shingle sets are equal."""
        sizes, hashes = self.shingle_sets(texts)
        offsets = lengths_to_offsets(sizes)
        fingerprints = [
            xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets)
        ]

        shape = (2 * self.halves, self.hashes_per_half)
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )
        values = hashes.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        half_keys = np.empty((len(starts), 2 * self.halves), np.uint64)
        for key_index, permutations in enumerate(multipliers | 1):
            half_key = mix_hashes(np.full(len(starts), key_index + 1, np.uint64))
            for multiplier in permutations:
                half_key = mix_hashes(
                    half_key + np.minimum.reduceat(values * multiplier, starts)
                )
            half_keys[:, key_index] = half_key
        lengths = (sizes > 0) * 2 * self.halves
        return [
            sizes,
            fingerprints,
            to_list_array(lengths, half_keys.ravel().view(np.int64)),
        ]

    def links(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching pairs among a few hundred texts, using exact Jaccard."""
        sizes, hashes = self.shingle_sets(texts)
        _, shingle_ids, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        rows = lengths_to_parent_indices(sizes)[is_shared]
        shared_ids = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
        chunk_ids, columns = np.divmod(shared_ids, _COLUMNS_PER_PRODUCT)

        overlap = np.zeros((len(texts), len(texts)))
        for chunk_id in range(chunk_ids.max(initial=-1) + 1):
            in_chunk = chunk_ids == chunk_id
            incidence = np.zeros((len(texts), columns[in_chunk].max() + 1), np.float32)
            incidence[rows[in_chunk], columns[in_chunk]] = 1
            overlap += incidence @ incidence.T
        union = sizes[:, None] + sizes - overlap
        return np.nonzero(
            np.triu((100 * overlap >= self.percent * union) & (overlap > 0), 1)
        )
