"""A Jaccard self-join on word shingles, with Bayesian pruning of the candidates.

The method is BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search" (2012). MinHash banding generates candidate pairs. A pair's hashes are
then compared in rounds, and it is pruned as soon as the posterior probability that it reaches
the threshold falls below a tolerance. The remaining pairs are verified on their shingle sets.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from footfall.llm.arrays import (
    to_binary_array,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    random_bits,
    is_run_start,
    find_runs,
)
from footfall.llm.banding import (
    SIGNATURE_BYTES,
    SIGNATURE_SCHEMA,
    TILE_ROWS,
    find_duplicate_clusters,
)
from footfall.llm.frames import Columns, map_chunks, deduplicate_by_id, select_texts
from footfall.llm.words import NON_WHITESPACE, Words, hash_shingles

# Each MinHash value is stored in 16 bits, so a band holds four.
NUM_HASHES = SIGNATURE_BYTES // 2
HASHES_PER_ROUND = 16

_PERMUTATIONS = random_bits(7, NUM_HASHES).astype(np.uint32) | np.uint32(1)
_WORDS_PER_BATCH = 1 << 20


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-8,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``; ``class_id``, the minimum id in its connected
    component; ``n_links``, the number of documents it is linked to; and ``copy_of``, the minimum id
    with the same words. There are no false positives. At a similarity of exactly 0.8, banding and
    pruning miss fewer than one pair in a million; banding misses one in 6,500 at 0.7 and one in 85
    at 0.6.

    Text is lowercased and split on whitespace. A text of fewer than ``shingle_words`` words has one
    shingle, so it is linked only to its exact duplicates; null, empty and blank texts are exact
    duplicates of each other. The threshold is inclusive. Rows with a null id are dropped, and rows
    that share an id are deduplicated, keeping the greatest text.
    """
    if not 0 < threshold <= 1 or not 0 < tolerance < 1 or shingle_words < 1:
        raise ValueError(
            "threshold and tolerance lie between 0 and 1, and shingles need a word."
        )
    texts = select_texts(deduplicate_by_id(docs))
    return find_duplicate_clusters(
        texts,
        map_chunks(
            texts, partial(_compute_signatures, shingle_words), SIGNATURE_SCHEMA
        ),
        partial(survives_pruning, compute_min_matches(threshold, tolerance)),
        partial(_meets_jaccard_threshold, threshold, shingle_words),
        tile_rows,
    )


def compute_posterior_tail(
    threshold: float, num_matches: int, num_compared: int
) -> float:
    """Return the posterior probability that a pair's similarity is at least ``threshold``.

    A uniform prior makes the posterior a beta distribution, whose tail is a binomial sum.
    """
    trials = num_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(num_matches + 1)
    )


def compute_min_matches(threshold: float, tolerance: float) -> list[int]:
    """Return the cumulative number of matches a pair needs after each round to stay a candidate."""
    return [
        next(
            (
                m
                for m in range(num_compared)
                if compute_posterior_tail(threshold, m, num_compared) >= tolerance
            ),
            num_compared,
        )
        for num_compared in range(HASHES_PER_ROUND, NUM_HASHES + 1, HASHES_PER_ROUND)
    ]


def survives_pruning(
    fewest: list[int], signatures: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs that reach every round's minimum match count in ``fewest``."""
    hashes_by_round = signatures.view(np.uint16).reshape(
        -1, len(fewest), HASHES_PER_ROUND
    )
    candidates = np.arange(len(left))
    match_counts = np.zeros(len(left), np.int64)
    for round_idx, min_matches in enumerate(fewest):
        hashes = hashes_by_round[:, round_idx]
        match_counts += np.count_nonzero(
            hashes[left[candidates]] == hashes[right[candidates]], axis=1
        )
        is_candidate = match_counts >= min_matches
        candidates = candidates[is_candidate]
        match_counts = match_counts[is_candidate]
    return np.bincount(candidates, minlength=len(left)) > 0


def _compute_signatures(shingle_words: int, rows: pa.RecordBatch) -> Columns:
    words = Words.of(rows["text"], NON_WHITESPACE)
    word_hashes = words.hashes()
    hashes, counts = hash_shingles(word_hashes, words.counts, shingle_words)
    hashes, starts = hashes.astype(np.uint32), counts_to_offsets(counts)[:-1]
    min_hashes = [
        np.minimum.reduceat(hashes * factor, starts) for factor in _PERMUTATIONS
    ]
    signatures = mix64(np.stack(min_hashes, axis=1)).astype(np.uint16)
    word_hashes_by_text = np.split(word_hashes, counts_to_offsets(words.counts)[1:-1])
    return {
        "doc_id": rows["doc_id"],
        "digest": [
            xxhash.xxh3_128_digest(text_hashes) for text_hashes in word_hashes_by_text
        ],
        "size": pc.binary_length(rows["text"]),
        "signature": to_binary_array(signatures, np.full(len(counts), NUM_HASHES)),
    }


def _meets_jaccard_threshold(
    threshold: float,
    shingle_words: int,
    texts: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return a mask of the text pairs whose exact Jaccard similarity is at least ``threshold``."""
    set_sizes, bitsets = _build_shingle_sets(texts, shingle_words)
    intersection_sizes = np.zeros(len(left), np.int64)
    chunk_size = max(1, _WORDS_PER_BATCH // bitsets.shape[1])
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        intersection_sizes[chunk] = np.bitwise_count(
            bitsets[left[chunk]] & bitsets[right[chunk]]
        ).sum(axis=1)
    return (
        intersection_sizes / (set_sizes[left] + set_sizes[right] - intersection_sizes)
        >= threshold
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and a bitset of those shared with other texts."""
    words = Words.of(texts, NON_WHITESPACE)
    hashes, counts = hash_shingles(words.hashes(), words.counts, shingle_words)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_idx = counts_to_parent_indices(counts)[order]
    is_distinct = is_run_start(hashes) | is_run_start(text_idx)
    text_idx = text_idx[is_distinct]
    doc_freqs = find_runs(hashes[is_distinct])[1]
    is_shared = doc_freqs > 1
    word_idx, bit_idx = np.divmod(counts_to_parent_indices(doc_freqs[is_shared]), 64)
    bitsets = np.zeros((len(texts), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    flat_idx = text_idx[np.repeat(is_shared, doc_freqs)] * bitsets.shape[1] + word_idx
    np.add.at(bitsets.ravel(), flat_idx, np.uint64(1) << bit_idx.astype(np.uint64))
    return np.bincount(text_idx, minlength=len(texts)), bitsets
