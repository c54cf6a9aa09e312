import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from footfall.llm.multikey import Substrings
from footfall.llm.queries import repeat_removal
from footfall.llm.repeats import (
    remove_repeats,
    find_repeated_spans,
    strip_repeats_from_text,
)
from tests.llm.support import collect_by_doc_id, make_documents_df, make_text
from tests.support.tables import load, collect_tuples


def brute_force_repeats(texts_by_id, width):
    """Return (doc_id, start, end) for each byte span covered by repeated ``width``-byte windows."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts_by_id.items()}
    hashes_by_doc = {
        doc_id: [
            hash(data[start : start + width]) for start in range(len(data) - width + 1)
        ]
        for doc_id, data in encoded.items()
    }
    counts = Counter(
        window_hash for hashes in hashes_by_doc.values() for window_hash in hashes
    )
    spans = []
    for doc_id, hashes in hashes_by_doc.items():
        repeat_mask = bytearray(len(encoded[doc_id]))
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                repeat_mask[start : start + width] = b"x" * width
        spans += [(doc_id, *match.span()) for match in re.finditer(b"x+", repeat_mask)]
    return sorted(spans)


@pytest.mark.parametrize("seed", range(20))
def test_multikey_quicksort_matches_builtin_sort(seed):
    rng = np.random.default_rng(seed)
    data = rng.choice(np.array([0, 1, 255], np.uint8), 300, p=[0.9, 0.05, 0.05])
    starts = rng.integers(0, 260, 200)
    lengths = rng.integers(0, 41, 200)
    strings = [
        data[start : start + length].tobytes() for start, length in zip(starts, lengths)
    ]
    order, lcp_lengths = Substrings(data, starts, lengths).sort()
    actual = [strings[index] for index in order]
    assert actual == sorted(strings)
    for previous, current, lcp in zip(actual, actual[1:], lcp_lengths[1:]):
        assert previous[:lcp] == current[:lcp]
        assert lcp == len(previous) or previous[lcp] != current[lcp]


@pytest.mark.parametrize(
    ("width", "bucket_bytes"), [(1, 10**6), (12, 9_000), (60, 6_000)]
)
def test_spans_match_brute_force_across_many_buckets(spark, width, bucket_bytes):
    rng = random.Random(width)

    def make_noise(length):
        return "".join(rng.choices("abc", k=length))

    # This frequent passage is just below the minimum repeat length, unless adjacent bytes also match.
    frequent_passage = make_noise(width * 9 // 10)
    texts = [
        make_noise(rng.randint(0, 15))
        + frequent_passage
        + make_noise(rng.randint(0, 15))
        for _ in range(300)
    ]
    texts += [
        "ab" * 200,
        "z" * width,
        "y" * (width + 1),
        "0123456789"[: width + 1],
        None,
        "",
    ]
    spans_df = find_repeated_spans(make_documents_df(spark, texts), width, bucket_bytes)
    assert collect_tuples(spans_df) == brute_force_repeats(
        dict(enumerate(texts)), width
    )


def test_minimum_repeat_length_is_inclusive(spark):
    below_min, at_min, self_repeated = (
        make_text(seed, 200).encode("ascii", "ignore").decode() for seed in range(3)
    )
    long_text = make_text(9, 150_000)
    rows = [
        (1, f"A{below_min[:399]}B"),
        (2, f"C{below_min[:399]}D"),
        (3, f"A{at_min[:400]}B"),
        (4, f"CC{at_min[:400]}"),
        (5, f"{self_repeated[:450]}|{self_repeated[:450]}"),
        # A passage split across adjacent documents must not count as a repeat.
        (6, at_min[:200]),
        (7, at_min[200:400]),
        (8, None),
        (9, long_text),
        (9, long_text),
        (None, long_text),
        (10, "=" * 300_000),
        (11, make_text(11, 300_000)),
        (12, f"{make_text(11, 300_000)}!"),
    ]
    rows_by_id = collect_by_doc_id(
        remove_repeats(make_documents_df(spark, rows, partitions=1))
    )
    deduplicated_texts = {
        doc_id: row["kept"].decode() for doc_id, row in rows_by_id.items()
    }
    original_texts = {doc_id: text or "" for doc_id, text in rows if doc_id}
    assert deduplicated_texts == original_texts | {
        3: "AB",
        4: "CC",
        5: "|",
        10: "",
        11: "",
        12: "!",
    }
    assert rows_by_id[5]["spans"] == [
        {"start": 0, "end": 450},
        {"start": 451, "end": 901},
    ]
    assert (rows_by_id[5]["n_bytes"], rows_by_id[8]["n_bytes"]) == (901, 0)


def test_strip_repeats_preserves_valid_utf8_and_columns(spark):
    passage = make_text(1, 20)
    # The adjacent characters share a UTF-8 byte: é is C3 A9, ĩ is C4 A9 and è is C3 A8.
    texts = [f"1é{passage}é2", f"3ĩ{passage}è4", f" {passage}\n", None, "", "alone"]
    docs_df = make_documents_df(spark, texts)
    stripped_df = strip_repeats_from_text(docs_df, 50)
    assert stripped_df.columns == docs_df.columns
    assert collect_tuples(stripped_df, "doc_id", "text") == [
        (0, "12"),
        (1, "34"),
        (3, None),
        (4, ""),
        (5, "alone"),
    ]


def test_strips_passages_meeting_either_min_words_or_min_bytes(spark):
    passage_specs = [("ab", 10), ("longer", 9), ("very_much_longer", 6)]
    enough_words, too_short, enough_bytes = (
        " ".join(f"{prefix}{n:02}" for n in range(count))
        for prefix, count in passage_specs
    )
    texts = [
        f"{marker}{passage}{marker}"
        for passage in (enough_words, too_short, enough_bytes)
        for marker in "<>"
    ]
    stripped_df = strip_repeats_from_text(
        make_documents_df(spark, texts), min_bytes=100, min_words=10
    )
    expected = ["<<", ">>", f"<{too_short}<", f">{too_short}>", "<<", ">>"]
    assert collect_tuples(stripped_df, "doc_id", "text") == list(enumerate(expected))


def test_strips_passage_of_single_character_words(spark):
    rng = random.Random(1)
    enough_words = " ".join(rng.choices("abcdefgh", k=51))
    too_few_words = " ".join(f"{n:02}" for n in range(50))
    texts = [
        f"{marker}{passage}{marker}"
        for passage in (enough_words, too_few_words)
        for marker in "<>"
    ]
    stripped_df = strip_repeats_from_text(
        make_documents_df(spark, texts), min_bytes=400, min_words=51
    )
    assert collect_tuples(stripped_df, "doc_id", "text") == list(
        enumerate(["<<", ">>", *texts[2:]])
    )


def test_query_reports_passages_below_removal_threshold(spark, tmp_path):
    short_passage = " ".join(random.Random(1).choices("abcdefgh", k=51))
    too_few_words = " ".join(f"{n:02}" for n in range(50))
    long_passage = " ".join(f"longer{n:02}" for n in range(51))
    texts = [
        f"{marker}{passage}{marker}"
        for passage in (short_passage, too_few_words, long_passage)
        for marker in "<>"
    ]
    make_documents_df(spark, [*texts, None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = repeat_removal(spark, str(tmp_path))
    columns = "doc_id", "n_removed", "n_repeated_passages", "repeated_passage_bytes"
    assert collect_tuples(result_df, *columns) == [
        (0, 0, 1, 101),
        (1, 0, 1, 101),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 458, 1, 458),
        (5, 458, 1, 458),
        (6, 0, 0, 0),
    ]


def test_empty_input_produces_no_repeats(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    texts_by_id = {row["doc_id"]: row["text"] for row in load(sample_dir, "documents")}
    spans = brute_force_repeats(texts_by_id, 400)
    short_spans = brute_force_repeats(texts_by_id, 101)
    expected = []
    for doc_id, text in texts_by_id.items():
        doc_spans = [span[1:] for span in spans if span[0] == doc_id]
        remaining_bytes = bytearray(text.encode())
        for start, end in reversed(doc_spans):
            del remaining_bytes[start:end]
        size = len(text.encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        passages = [
            text.encode()[start:end]
            for span_doc_id, start, end in short_spans
            if span_doc_id == doc_id
        ]
        passage_sizes = [
            len(passage) for passage in passages if len(passage.split()) > 50
        ]
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(doc_spans),
                digest,
                len(passage_sizes),
                sum(passage_sizes),
            )
        )
    assert spans and collect_tuples(repeat_removal(spark, sample_dir)) == sorted(
        expected
    )
