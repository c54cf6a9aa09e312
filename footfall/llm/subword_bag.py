"""A linear softmax classifier over averaged embeddings of hashed character n-grams.

This is the classifier of Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import counts_to_offsets, sum_segments
from footfall.llm.frames import MEGABYTE, iter_chunks
from footfall.llm.words import LETTERS, Words

# The 32-bit multiplier of Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# N-grams that would cross a word boundary map to this bucket, whose embedding stays zero.
_PADDING_BUCKET = 0


@dataclass(frozen=True)
class BagSettings:
    """Hyperparameters. Each step trains on ``batch`` random spans of ``stretch`` characters.

    Short spans train the model to classify short texts and reduce overconfidence. Training runs
    for ``steps_per_class`` steps per class.
    """

    hash_bits: int = 18
    dimensions: int = 16
    longest_gram: int = 4
    steps_per_class: int = 200
    batch: int = 32
    stretch: int = 48
    learning_rate: float = 1.0
    seed: int = 42


@dataclass
class SubwordBag:
    settings: BagSettings
    classes: list[str]
    embeddings: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a row of class probabilities per text, uniform if it has no known n-grams."""
        buckets, counts = _grams(texts, self.settings)
        table, weights = self._narrowest
        vectors = table.take(buckets[0], axis=0)
        for ngram_buckets in buckets[1:]:
            vectors += table.take(ngram_buckets, axis=0)
        ngram_counts = sum_segments(
            (buckets != _PADDING_BUCKET).sum(axis=0, dtype=np.int32), counts
        )
        return _softmax(
            sum_segments(vectors, counts) / ngram_counts.clip(1)[:, None] @ weights
        )

    @cached_property
    def _narrowest(self) -> tuple[np.ndarray, np.ndarray]:
        """The lookup table and output weights used for inference.

        The model is linear, so with few classes it is cheaper to average precomputed logits.
        """
        if len(self.classes) < self.settings.dimensions:
            return self.embeddings @ self.weights, np.eye(len(self.classes))
        return self.embeddings, self.weights


def fit_subword_bag(sample: pa.Table, settings: BagSettings) -> SubwordBag:
    """Train on ``text`` and ``label`` using SGD with linear learning rate decay."""
    rng = np.random.default_rng(settings.seed)
    classes, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    embeddings = np.zeros((1 << settings.hash_bits, settings.dimensions), np.float32)
    weights = rng.normal(0, 1, (settings.dimensions, len(classes))).astype(np.float32)
    model = SubwordBag(settings, classes.tolist(), embeddings, weights)
    if len(classes) < 2:
        return model

    features = [
        _grams(chunk["text"], settings)
        for chunk in iter_chunks(sample.to_batches(), "text", MEGABYTE)
    ]
    padding = np.full((settings.longest_gram, 1), _PADDING_BUCKET, np.uint32)
    buckets = np.concatenate(
        [*(chunk_buckets for chunk_buckets, _ in features), padding], axis=1
    )
    counts = np.concatenate([chunk_counts for _, chunk_counts in features])
    del features
    offsets = counts_to_offsets(counts)
    num_steps = settings.steps_per_class * len(classes)
    for step in range(num_steps):
        text_indices = rng.integers(len(labels), size=settings.batch)
        span_starts = offsets[text_indices] + rng.integers(
            (counts[text_indices] - settings.stretch).clip(0) + 1
        )
        positions = span_starts[:, None] + np.arange(settings.stretch)
        positions[positions >= offsets[text_indices + 1, None]] = -1
        learning_rate = settings.learning_rate * (1 - step / num_steps)
        _apply_gradient_step(
            model, np.hstack(buckets[:, positions]), labels[text_indices], learning_rate
        )
    return model


def _apply_gradient_step(
    model: SubwordBag, bags: np.ndarray, labels: np.ndarray, learning_rate: float
) -> None:
    """Apply one SGD step on the cross-entropy loss. ``bags`` has a row of buckets per example."""
    example_indices, positions = np.nonzero(bags != _PADDING_BUCKET)
    active_buckets, column_indices = np.unique(
        bags[example_indices, positions], return_inverse=True
    )
    frequencies = np.zeros((len(bags), len(active_buckets)), np.float32)
    np.add.at(
        frequencies.ravel(),
        example_indices * len(active_buckets) + column_indices,
        np.float32(1),
    )
    frequencies /= frequencies.sum(axis=1, keepdims=True).clip(1)
    mean_embeddings = frequencies @ model.embeddings[active_buckets]
    errors = _softmax(mean_embeddings @ model.weights)
    errors[np.arange(len(bags)), labels] -= 1
    model.embeddings[active_buckets] -= (
        learning_rate * frequencies.T @ (errors @ model.weights.T)
    )
    model.weights -= learning_rate * mean_embeddings.T @ errors / len(bags)


def _grams(texts: pa.Array, settings: BagSettings) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets by n-gram length and start position, and the position count per text.

    Words are reduced to their letters and wrapped in boundary markers, which n-grams may include.
    """
    words = Words.of(texts, LETTERS)
    keep_mask = words.codes != 0
    keep_mask[words.starts - 1] = True
    codes = np.concatenate(
        [words.codes[keep_mask], np.zeros(settings.longest_gram, np.uint32)]
    )
    size = len(codes) - settings.longest_gram
    buckets = np.empty((settings.longest_gram, size), np.uint32)
    hashes = np.ones(size, np.uint32)
    is_within_word = np.ones(size, bool)
    for offset, row in enumerate(buckets):
        hashes = (
            hashes * _HASH_MULTIPLIER + codes[offset : offset + size]
        ) * _HASH_MULTIPLIER
        if offset > 1:
            is_within_word &= codes[offset - 1 : offset - 1 + size] != 0
        np.multiply(
            hashes >> np.uint32(32 - settings.hash_bits), is_within_word, out=row
        )
    buckets[0] *= codes[:size] != 0
    return buckets, sum_segments(words.ends - words.starts + 1, words.counts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
