"""Encoding of texts to token ids using a tokenizer file.

The file is read on the driver and sent to the executors, so they do not need a local copy.
"""

import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.arrays import counts_to_offsets, concat_ranges, sum_segments

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_BATCH = 20_000
_PUNCTUATION = ".,;:!?"
# Latin, Greek and Cyrillic letters lie below this code point. None is a combining character.
_SIMPLE_SCRIPTS_END = 0x530
# The fast path is enabled only if its output for this text matches the full tokenizer's.
_PROBE_TEXT = "It's one  Word,\tthen\n\n2024 Éclairs. Größe ΟΔΟΣ слово?! end "


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


class Encoded(NamedTuple):
    """The concatenated token ids of several strings, and the token count per string."""

    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, sequences: Iterable[list[int]]) -> "Encoded":
        ids, counts = array("I"), array("q")
        for sequence in sequences:
            ids.fromlist(sequence)
            counts.append(len(sequence))
        return cls(np.asarray(ids, TOKEN_ID_DTYPE), np.asarray(counts))

    def take(self, indices: np.ndarray) -> "Encoded":
        counts = self.counts[indices]
        return Encoded(
            self.ids[concat_ranges(counts_to_offsets(self.counts)[indices], counts)],
            counts,
        )

    def joined(self, sizes: np.ndarray) -> "Encoded":
        """Merge each group of ``sizes[i]`` consecutive strings into one, keeping the same ids."""
        return Encoded(self.ids, sum_segments(self.counts, sizes))


class Encoder:
    """Encodes texts using a ``tokenizers`` JSON definition, without adding special tokens.

    If the tokenizer drops whitespace and splits on punctuation, a text's ids are the concatenated
    ids of its words. Each distinct word is then encoded once, and words of plain letters go
    directly to the tokenizer's model. This fast path gives a severalfold speedup.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = _get_normalized_letters(self._tokenizer)
        [probe_encoding] = self._by_words([pa.array([_PROBE_TEXT])])
        self._has_shortcut = probe_encoding.ids.tolist() == self._ids(_PROBE_TEXT)

    def encode(self, chunks: Sequence[pa.Array]) -> Iterator[Encoded]:
        """Encode each array of texts in order. More chunks per call reuse more word encodings."""
        if self._has_shortcut:
            return self._by_words(chunks)
        return (Encoded.of(map(self._ids, _iter_strings(texts))) for texts in chunks)

    def _by_words(self, chunks: Sequence[pa.Array]) -> Iterator[Encoded]:
        dict_arrays, word_counts = [], []
        for word_lists in map(pc.ascii_split_whitespace, chunks):
            dict_arrays.append(word_lists.flatten().dictionary_encode())
            word_counts.append(word_lists.value_lengths().to_numpy())
        dict_arrays = pa.chunked_array(dict_arrays).unify_dictionaries().chunks
        lexicon = self._lexicon(dict_arrays[0].dictionary)
        for words, counts in zip(dict_arrays, word_counts):
            yield lexicon.take(words.indices.to_numpy()).joined(counts)

    def _lexicon(self, words: pa.Array) -> Encoded:
        """Encode each word as a stem of plain letters followed by its trailing punctuation.

        Words that do not match this pattern get an empty stem and go through the full tokenizer.
        """
        letters = "".join(map(chr, self._spellings))
        matches = pc.extract_regex(
            words, f"^(?P<letters>[a{letters}]+)(?P<marks>[{_PUNCTUATION}]*)$"
        )
        stems = pc.struct_field(matches, "letters").fill_null("").dictionary_encode()
        remainders = pc.coalesce(
            pc.struct_field(matches, "marks"), words
        ).dictionary_encode()
        tokenize = self._tokenizer.model.tokenize
        normalized_stems = (
            stem.translate(self._spellings) for stem in _iter_strings(stems.dictionary)
        )
        stem_ids = ([token.id for token in tokenize(stem)] for stem in normalized_stems)
        parts = Encoded.of(
            chain(stem_ids, map(self._ids, _iter_strings(remainders.dictionary)))
        )
        pairs = np.stack(
            [stems.indices, remainders.indices.to_numpy() + len(stems.dictionary)],
            axis=1,
        )
        batches = np.array_split(pairs, len(pairs) // _WORDS_PER_BATCH + 1)
        ids = np.concatenate([parts.take(batch.ravel()).ids for batch in batches])
        return Encoded(ids, parts.counts[pairs].sum(axis=1))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _get_normalized_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter's code point to its normalized form, skipping letters that split a word."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        token.content.isalpha() for token in added_tokens
    ):
        return {}
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    translation_table = {}
    for letter in filter(str.isalpha, map(chr, range(_SIMPLE_SCRIPTS_END))):
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalize(f"a{letter}a"))
        if len(pre_tokens) == 1:
            translation_table[ord(letter)] = pre_tokens[0][0][1:-1]
    return translation_table


def _iter_strings(values: pa.Array) -> Iterator[str]:
    for start in range(0, len(values), _WORDS_PER_BATCH):
        yield from values[start : start + _WORDS_PER_BATCH].to_numpy(
            zero_copy_only=False
        )
