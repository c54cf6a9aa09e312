"""A small convolutional neural network for binary text classification.

Follows the two-channel model of Kim, "Convolutional Neural Networks for Sentence Classification"
(2014): word embeddings, filters of several widths, global max pooling and a logistic output. Max
pooling lets a three-word phrase determine the label of a 20,000-word text.

Feature hashing replaces a vocabulary. Each word is looked up under several hashes of the full word
and its prefixes, which limits the impact of collisions and lets inflected forms share weights. Each
embedding has trainable dimensions and one static dimension: the hash's log-count ratio for label 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    random_bits,
    concat_ranges,
    is_run_start,
)
from footfall.llm.frames import CHUNK_BYTES, iter_chunks
from footfall.llm.words import LETTERS_AND_DIGITS, Words

# Prefix length hashed for each embedding lookup; None means the whole word.
_LOOKUPS = (None, None, 4, 5, 7)
_LOOKUP_HASH_MULTIPLIERS = random_bits(5, len(_LOOKUPS)) | np.uint64(1)
# Bucket 0 is the padding before and after each text. Its embedding stays zero.
_PADDING_INDEX = 0
_NUM_FOLDS = 5
# Additive smoothing for both counts in a ratio, to limit the influence of rare words.
_PRIOR_COUNT = 2


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters: ``dimensions`` per lookup, ``filters`` per width, ``batch`` texts per step."""

    hash_bits: int = 20
    dimensions: int = 3
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    steps: int = 600
    batch: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    seed: int = 42


@dataclass
class TextCNN:
    """Text classifier with a static channel in ``embeddings[:, 0]`` and one kernel per width."""

    settings: NetworkSettings
    embeddings: np.ndarray
    kernels: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        buckets, counts = _encode_texts(texts, self.settings)
        feature_maps = self.responses(self.inputs(buckets))
        pooled = np.maximum.reduceat(
            feature_maps, counts_to_offsets(counts)[:-1], axis=1
        ).T
        return self.output(pooled)[1]

    def inputs(self, buckets: np.ndarray) -> np.ndarray:
        """Return one row per word, concatenating the embeddings of its hash buckets."""
        return self.embeddings.take(buckets, axis=0).reshape(len(buckets), -1)

    def responses(self, inputs: np.ndarray) -> np.ndarray:
        """Compute feature maps by applying each filter to the window ending at each word."""
        feature_maps = []
        for kernel in self.kernels:
            feature_map = kernel[0] @ inputs.T
            for lag in range(1, len(kernel)):
                feature_map[:, lag:] += kernel[lag] @ inputs[:-lag].T
            feature_maps.append(feature_map)
        return np.concatenate(feature_maps)

    def output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the activated features and probabilities from the max-pooled feature maps."""
        features = np.tanh(pooled + self.biases)
        logits = (features @ self.weights + self.intercept).astype(np.float64)
        return features, np.exp(-np.logaddexp(0, -logits))


def fit_network(
    sample: pa.Table, positive_rate: float, settings: NetworkSettings
) -> TextCNN:
    """Train on ``text`` and a binary ``label``, calibrated to the population's ``positive_rate``.

    If the sample is missing either class, the network predicts ``positive_rate`` for every text.
    """
    rng = np.random.default_rng(settings.seed)
    network = _init_network(settings, rng)
    labels = sample["label"].to_numpy()
    if 0 < labels.sum() < len(labels):
        _train(network, list(_iter_encoded_texts(sample, settings)), labels, rng)
        network.intercept -= _logit(labels.mean())
    network.intercept += _logit(positive_rate)
    return network


def _encode_texts(
    texts: pa.Array, settings: NetworkSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets (one row per word, padded after each text) and row counts per text."""
    words = Words.of(texts, LETTERS_AND_DIGITS)
    counts = words.counts + max(settings.widths)
    positions = concat_ranges(counts_to_offsets(counts)[:-1], words.counts)
    hashes = {prefix_len: words.hashes(prefix_len) for prefix_len in set(_LOOKUPS)}
    buckets = np.full((counts.sum(), len(_LOOKUPS)), _PADDING_INDEX, np.int32)
    for lookup, (prefix_len, multiplier) in enumerate(
        zip(_LOOKUPS, _LOOKUP_HASH_MULTIPLIERS)
    ):
        buckets[positions, lookup] = hashes[prefix_len] * multiplier >> np.uint64(
            64 - settings.hash_bits
        )
    return buckets, counts


def _iter_encoded_texts(
    sample: pa.Table, settings: NetworkSettings
) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(sample.to_batches(), "text", CHUNK_BYTES):
        buckets, counts = _encode_texts(chunk["text"], settings)
        yield from np.split(buckets, counts_to_offsets(counts)[1:-1])


def _init_network(settings: NetworkSettings, rng: np.random.Generator) -> TextCNN:
    input_dim = len(_LOOKUPS) * settings.dimensions
    num_features = len(settings.widths) * settings.filters
    shapes = [(width, settings.filters, input_dim) for width in settings.widths]
    kernels = [
        rng.normal(0, 0.2 / shape[0], shape).astype(np.float32) for shape in shapes
    ]
    # Max pooling only propagates gradients to the argmax window, so initialise filters to respond
    # to words associated with label 1. With fully random weights they may never select those words.
    for kernel in kernels:
        kernel[..., :: settings.dimensions] = abs(kernel[..., :: settings.dimensions])
    return TextCNN(
        settings,
        embeddings=np.zeros((1 << settings.hash_bits, settings.dimensions), np.float32),
        kernels=kernels,
        biases=np.full(num_features, -1, np.float32),
        weights=np.full(num_features, 4 / num_features, np.float32),
        intercept=np.zeros(1, np.float32),
    )


def _compute_log_count_ratios(
    texts: list[np.ndarray], labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Compute per-bucket log-count ratios: one row per held-out fold, then one for all texts.

    Training uses out-of-fold ratios to prevent target leakage through rare words. A word is counted
    once per distinct pair of neighbours, so duplicates and boilerplate do not inflate the counts.
    """
    counts = np.zeros((2, _NUM_FOLDS + 1, num_buckets), np.float32)
    for label, label_counts in enumerate(counts):
        indices = np.flatnonzero(labels == label)
        for text_idx, is_new in zip(
            indices, _flag_unseen_contexts([texts[i] for i in indices])
        ):
            np.add.at(
                label_counts[text_idx % _NUM_FOLDS],
                texts[text_idx][is_new].ravel(),
                np.float32(1),
            )
        np.subtract(label_counts.sum(axis=0), label_counts, out=label_counts)
    counts[..., _PADDING_INDEX] = 0
    for neg_counts, pos_counts in zip(*counts):
        expected = neg_counts * (pos_counts.sum() + 1) / (neg_counts.sum() + 1)
        pos_counts[:] = np.log(
            (pos_counts + _PRIOR_COUNT) / (expected + _PRIOR_COUNT)
        ).clip(0)
    return counts[1]


def _flag_unseen_contexts(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Return per-text masks marking the first occurrence of each (previous, word, next) trigram."""
    offsets = counts_to_offsets(np.array([len(buckets) for buckets in texts]))
    contexts = np.empty(offsets[-1], np.uint64)
    for text_contexts, buckets in zip(np.split(contexts, offsets[1:-1]), texts):
        words = buckets[:, :2].copy().view(np.uint64).ravel()
        text_contexts[:] = (
            np.roll(words, 1) * GOLDEN_GAMMA + words
        ) * GOLDEN_GAMMA + np.roll(words, -1)
    order = np.argsort(contexts, kind="stable")
    is_new = np.empty(len(contexts), bool)
    contexts.sort()
    is_new[order] = is_run_start(contexts)
    return np.split(is_new, offsets[1:-1])


def _train(
    network: TextCNN,
    texts: list[np.ndarray],
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise the logistic loss using Adam for the dense layers and SGD for the embeddings."""
    settings = network.settings
    log_ratios = _compute_log_count_ratios(texts, labels, len(network.embeddings))
    network.embeddings[:, 0] = log_ratios[-1]
    adam = _Adam([*network.kernels, network.biases, network.weights, network.intercept])
    for step, batch in zip(
        range(settings.steps), _iter_minibatches(len(texts), settings.batch, rng)
    ):
        counts = np.array([len(texts[i]) for i in batch])
        buckets = np.concatenate([texts[i] for i in batch])
        folds = np.repeat(batch % _NUM_FOLDS, counts)
        inputs = network.inputs(buckets)
        inputs[:, :: settings.dimensions] = log_ratios[folds[:, None], buckets]
        dense_grads, positions, input_grads = compute_gradients(
            network, inputs, counts, labels[batch]
        )

        lr_decay = 1 - step / settings.steps
        adam.step(dense_grads, settings.learning_rate * lr_decay)
        updates = (
            input_grads.reshape(-1, settings.dimensions)
            * settings.embedding_rate
            * lr_decay
        )
        np.subtract.at(
            network.embeddings[:, 1:], buckets[positions].ravel(), updates[:, 1:]
        )
        network.embeddings[_PADDING_INDEX] = 0


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parts = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, grads: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), grad in zip(
            self._parts, grads, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            param -= learning_rate * first_moment / (1 - 0.9**self._steps) / rms


def compute_gradients(
    network: TextCNN, inputs: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute gradients of the mean loss for the kernels, biases, weights, intercept and inputs.

    Only words in a window selected by max pooling have a gradient, so input gradients are returned
    in sparse form, as row indices and values.
    """
    feature_maps = network.responses(inputs)
    offsets = counts_to_offsets(counts)
    max_indices = np.stack(
        [a + feature_maps[:, a:b].argmax(axis=1) for a, b in zip(offsets, offsets[1:])]
    )
    features, probabilities = network.output(
        feature_maps[np.arange(len(feature_maps)), max_indices]
    )
    errors = ((probabilities - labels) / len(labels)).astype(inputs.dtype)
    pooled_grads = np.outer(errors, network.weights) * (1 - features**2)

    kernel_grads, positions, input_grads = [], [], []
    by_width = (
        np.hsplit(matrix, len(network.kernels))
        for matrix in (max_indices, pooled_grads)
    )
    for kernel, window_ends, grads in zip(network.kernels, *by_width):
        # A window starting before the first text wraps around to the padding after the last text.
        window = window_ends - np.arange(len(kernel))[:, None, None]
        kernel_grads.append(np.einsum("tf,ltfi->lfi", grads, inputs[window]))
        positions.append(window.ravel())
        input_grads.append(
            np.einsum("tf,lfi->ltfi", grads, kernel).reshape(window.size, -1)
        )
    dense_grads = [
        *kernel_grads,
        pooled_grads.sum(axis=0),
        errors @ features,
        errors.sum(keepdims=True),
    ]
    return dense_grads, np.concatenate(positions), np.concatenate(input_grads)


def _iter_minibatches(
    num_texts: int, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while True:
        yield from np.array_split(
            rng.permutation(num_texts), max(1, num_texts // batch_size)
        )


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return float(np.log(probability / (1 - probability)))
