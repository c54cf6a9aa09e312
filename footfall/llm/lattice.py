"""Word probabilities under a unigram subword model, marginalised over all segmentations.

The model follows Kudo, "Subword Regularization" (2018). A word's lattice has a node at each byte
boundary and an arc for every matching piece. Every single byte is a piece, so every word has a
path. Each word is prefixed with a space, which only the first byte of a piece can match.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from footfall.llm.arrays import (
    get_bytes_and_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
)

_WORD_BOUNDARY_MARKER = "\u2581"
# Below this many arcs, a scalar loop over a level is cheaper than vectorising it.
_NARROW_LEVEL_THRESHOLD = 24


class Vocabulary:
    """A byte-level trie of subword pieces, with their log-probabilities in ``prior``."""

    def __init__(self, priors: dict[bytes, float]):
        min_prior = min(priors.values(), default=0.0)
        priors = {bytes([byte]): min_prior for byte in range(256)} | priors
        self.pieces = [piece for piece in priors if b" " not in piece[1:]]
        prior = np.array([priors[piece] for piece in self.pieces])
        self.prior = prior - np.logaddexp.reduce(prior)
        # A node's id is the index of its incoming edge, keyed by parent id and byte. The root is -1.
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = -1
            for byte in piece:
                node = edges.setdefault(node * 256 + byte, len(edges))
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._piece_at = np.full(len(edges), -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_sentencepiece(cls, model: bytes) -> "Vocabulary":
        """Build a vocabulary from a SentencePiece model, using its scores as priors.

        A unigram model's scores are log-probabilities. A BPE model stores integer merge ranks
        instead, which are converted to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            n
            for n in range(len(processor))
            if not any(check(n) for check in special_checks)
        ]
        scores = np.array([processor.get_score(n) for n in ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            processor.id_to_piece(n).replace(_WORD_BOUNDARY_MARKER, " ").encode()
            for n in ids
        )
        return cls(dict(zip(pieces, scores)))

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, length and piece id of every match in ``data``."""
        data = np.append(data, np.uint8(ord(" ")))
        starts = np.arange(len(data) - 1)
        nodes = np.full(len(data) - 1, -1)
        matches_by_length = []
        while len(starts) or not matches_by_length:
            nodes = self._edges.get_indexer(
                nodes * 256 + data[starts + len(matches_by_length)]
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            pieces = self._piece_at[nodes]
            hits = np.flatnonzero(pieces >= 0)
            matches_by_length.append(
                (
                    starts[hits],
                    np.full(len(hits), len(matches_by_length) + 1),
                    pieces[hits],
                )
            )
        return tuple(map(np.concatenate, zip(*matches_by_length)))


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattices for a batch of words. ``offsets`` delimits each word's nodes."""

    offsets: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, vocabulary: Vocabulary) -> "Lattice":
        data, offsets = get_bytes_and_offsets(pc.utf8_replace_slice(words, 0, 0, " "))
        starts, lengths, pieces = vocabulary.matches(data)
        sources = starts + counts_to_parent_indices(np.diff(offsets))[starts]
        return cls(
            offsets + np.arange(len(offsets)), sources, sources + lengths, pieces
        )

    def log_marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log marginal probability, given the pieces' log-probabilities."""
        return self._forward(weights[self.pieces])[self.offsets[1:] - 1]

    def expected_uses(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count, given the word frequencies in ``counts``."""
        arc_weights = weights[self.pieces]
        sizes = np.diff(self.offsets)
        reverse_levels = np.repeat(sizes - 1, sizes) - concat_ranges(0, sizes)
        forward = self._forward(arc_weights)
        backward = _compute_log_path_sums(
            reverse_levels, self.targets, self.sources, arc_weights
        )
        log_scale = np.repeat(np.log(counts) - forward[self.offsets[1:] - 1], sizes)
        log_arc_counts = (
            (forward + log_scale)[self.sources] + arc_weights + backward[self.targets]
        )
        return np.bincount(self.pieces, np.exp(log_arc_counts), len(weights))

    def _forward(self, arc_weights: np.ndarray) -> np.ndarray:
        return _compute_log_path_sums(
            concat_ranges(0, np.diff(self.offsets)),
            self.sources,
            self.targets,
            arc_weights,
        )


def _compute_log_path_sums(
    levels: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    arc_weights: np.ndarray,
):
    """Return, for each node, the log of the total weight of all paths to it from level 0."""
    totals = np.where(levels == 0, 0.0, -np.inf)
    arc_levels = levels[targets].astype(np.min_scalar_type(levels.max(initial=0)))
    order = np.argsort(arc_levels, kind="stable")
    sources, targets, arc_weights = sources[order], targets[order], arc_weights[order]
    exp_sums, offset = np.zeros(len(totals)), 0
    for count in find_runs(arc_levels[order])[1]:
        if count < _NARROW_LEVEL_THRESHOLD:
            break
        level, offset = slice(offset, offset + count), offset + count
        nodes = targets[level]
        path_scores = totals[sources[level]] + arc_weights[level]
        np.maximum.at(totals, nodes, path_scores)
        max_scores = totals[nodes]
        np.add.at(exp_sums, nodes, np.exp(path_scores - max_scores))
        totals[nodes] = max_scores + np.log(exp_sums[nodes])
    # The remaining arcs belong to the suffixes of a few very long words.
    totals_view = memoryview(totals)
    for source, target, weight in zip(
        *(memoryview(array[offset:]) for array in (sources, targets, arc_weights))
    ):
        path_score = totals_view[source] + weight
        total = totals_view[target]
        totals_view[target] = max(path_score, total) + math.log1p(
            math.exp(-abs(path_score - total))
        )
    return totals
