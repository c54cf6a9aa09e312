"""Vectorized splitting of texts into lowercase words and their 64-bit hashes."""

import sys
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from footfall.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets, concat_ranges

# Regex character classes that define word characters.
NON_WHITESPACE = r"\S"
LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"

# Large enough for a typical chunk of text, so the hash powers are computed only once.
_DEFAULT_POWER_BITS = 19
_SURROGATES = slice(0xD800, 0xE000)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts.

    ``codes`` holds the texts' lowercased code points, with zeros for non-word characters and
    around each text. ``starts`` and ``ends`` are word offsets into it, and ``counts`` is the number
    of words per text. Scripts written without spaces produce one word per phrase.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: str) -> "Words":
        """Split ``texts`` into maximal runs of ``alphabet`` characters. Nulls are not allowed."""
        strings = texts.to_pylist()
        codes = _build_case_fold_table(alphabet).take(
            to_code_points(" ".join(["", *strings, ""]))
        )
        is_word_char = codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_offsets = counts_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        )
        return cls(codes, starts, ends, np.diff(np.searchsorted(starts, text_offsets)))

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Return one hash per word, using only its first ``max_length`` characters if set."""
        ends = (
            self.ends
            if max_length is None
            else np.minimum(self.ends, self.starts + max_length)
        )
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums.take(ends - 1) - prefix_sums.take(self.starts - 1))
            * inverse_powers
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = _compute_hash_powers(
            max(len(self.codes).bit_length(), _DEFAULT_POWER_BITS)
        )
        terms = powers[: len(self.codes)] * self.codes
        return np.cumsum(terms, out=terms), inverse_powers.take(self.starts)


def hash_shingles(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, and the shingle count per text.

    A text with fewer words, including an empty one, is padded to a single shingle.
    """
    padded_counts = np.maximum(counts, width)
    starts = counts_to_offsets(padded_counts)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = hashes
    rolling_hashes = padded[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step - width]
    shingle_counts = padded_counts - width + 1
    return (
        mix64(rolling_hashes[concat_ranges(starts[:-1], shingle_counts)]),
        shingle_counts,
    )


@cache
def _build_case_fold_table(alphabet: str) -> np.ndarray:
    """Map each code point to its lowercase code point plus one, or zero if not in ``alphabet``."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points[_SURROGATES] = ord(" ")
    characters = code_points.tobytes().decode("utf-32-le")
    lowercase_codes = to_code_points(pc.utf8_lower(characters).as_py()) + 1
    table = np.zeros_like(code_points)
    for run in regex.finditer(f"{alphabet}+", characters):
        table[run.start() : run.end()] = lowercase_codes[run.start() : run.end()]
    return table


@lru_cache(maxsize=1)
def _compute_hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``2 ** bits`` powers of the hash base and its inverse, mod ``2 ** 64``."""
    bases = (int(GOLDEN_GAMMA), pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)
