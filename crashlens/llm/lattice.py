"""Word probabilities under a unigram subword model, marginalised over all segmentations.

The model follows Kudo, "Subword Regularization" (2018).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from crashlens.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    utf8_bytes,
)

# Sentinel outside the byte range, inserted before each word so that pieces cannot span words.
_BOUNDARY = 256
_ALPHABET = 257

# Piece 0 is the end-of-text token. It has no bytes, so 0 also marks a missing lattice edge.
END = 0


@dataclass(frozen=True)
class PieceModel:
    """A subword vocabulary with natural-log probabilities and a byte-level trie.

    ``steps`` holds the sorted transition keys, ``state * 257 + byte``. Transition ``i`` leads to
    state ``targets[i]``, and ``pieces[state]`` is the ID of the piece ending there, if any.
    """

    log_probabilities: np.ndarray
    steps: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[str, float]) -> PieceModel:
        """Build a model from per-piece log ``scores``. A leading space marks the start of a word.

        The end-of-text token and single bytes missing from the vocabulary get the minimum score,
        so any text can be encoded (byte fallback). The scores are then normalised.
        """
        min_score = min(scores.values(), default=0.0)
        vocab = {bytes([byte]): min_score for byte in range(256)}
        vocab |= {piece.encode(): score for piece, score in scores.items()}
        trie: dict[int, int] = {}
        terminal_states = []
        for piece_bytes in vocab:
            state = 0
            for byte in piece_bytes:
                state = trie.setdefault(state * _ALPHABET + byte, len(trie) + 1)
            terminal_states.append(state)
        pieces = np.zeros(len(trie) + 1, np.int32)
        pieces[terminal_states] = np.arange(1, len(terminal_states) + 1)
        transition_keys, targets = np.array(sorted(trie.items())).T.copy()
        log_scores = np.array([min_score, *vocab.values()])
        return cls(
            log_scores - np.logaddexp.reduce(log_scores),
            transition_keys,
            targets,
            pieces,
        )

    def reweighted(self, counts: np.ndarray, prior_weight: float) -> PieceModel:
        """Return a copy re-estimated from ``counts``, using this model as the prior."""
        smoothed = counts + prior_weight * np.exp(self.log_probabilities)
        return replace(self, log_probabilities=np.log(smoothed / smoothed.sum()))


class Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space.

    Nodes are positions between bytes. ``forward`` holds the log of the total probability of all
    paths from the start of the word to each node. The forward pass is vectorised across words and
    advances one byte at a time.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        data, sizes = utf8_bytes(words)
        offsets = lengths_to_offsets(sizes + 2)
        starts, self.ends = offsets[:-1], offsets[1:] - 1
        symbols = np.full(offsets[-1] + 1, _BOUNDARY)
        symbols[starts + 1] = ord(" ")
        symbols[np.arange(len(data)) + 2 * lengths_to_parent_indices(sizes) + 2] = data

        length_order = np.argsort(sizes, kind="stable")
        self._starts = starts[length_order]
        self._lengths = sizes[length_order] + 1
        self._depths = range(1, self._lengths.max(initial=0) + 1)
        self._arriving = _match_pieces_by_end(model, symbols)
        self._scores = np.concatenate([[-np.inf], model.log_probabilities[1:]])
        self.forward = np.zeros(len(symbols))
        for nodes, _, _, path_scores in self._layers(self._depths):
            max_scores = path_scores.max(axis=0)
            self.forward[nodes] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        return self.forward[self.ends]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts over all segmentations, weighted by ``word_counts``."""
        node_counts = np.zeros(len(self.forward))
        piece_counts = np.zeros(len(self._scores))
        node_counts[self.ends] = word_counts
        for nodes, start_nodes, pieces, path_scores in self._layers(
            reversed(self._depths)
        ):
            edge_counts = np.exp(path_scores - self.forward[nodes]) * node_counts[nodes]
            node_counts[start_nodes] += edge_counts
            np.add.at(piece_counts, pieces.ravel(), edge_counts.ravel())
        return piece_counts

    def _layers(self, depths: Iterable[int]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each depth's nodes, with start nodes, pieces and path scores per piece length."""
        for depth in depths:
            nodes = self._starts[np.searchsorted(self._lengths, depth) :] + depth
            pieces = self._arriving[:depth].take(nodes, axis=1)
            start_nodes = nodes - np.arange(1, len(pieces) + 1)[:, None]
            yield nodes, start_nodes, pieces, self.forward[start_nodes] + self._scores[
                pieces
            ]


def _match_pieces_by_end(model: PieceModel, symbols: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry ``[k, i]`` is the piece of ``k + 1`` bytes ending at ``i``."""
    positions = np.arange(len(symbols))
    states = np.zeros(len(symbols), np.int64)
    rows = []
    while len(positions):
        transition_keys = states * _ALPHABET + symbols[positions]
        indices = np.searchsorted(model.steps, transition_keys).clip(
            max=len(model.steps) - 1
        )
        is_match = model.steps[indices] == transition_keys
        positions = positions[is_match]
        states = model.targets[indices[is_match]]
        rows.append(np.zeros(len(symbols), np.int32))
        rows[-1][positions] = model.pieces[states]
        positions = positions + 1
    return np.stack(rows)
