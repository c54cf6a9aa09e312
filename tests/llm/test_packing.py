import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from footfall.llm.bins import best_fit_decreasing, compute_bin_lower_bound, repack
from footfall.llm.packing import pack_pieces, build_packed_sequences, build_packing_plan
from footfall.llm.queries import sequence_packing
from footfall.llm.tokens import TOKEN_ID_DTYPE, Encoder, read_tokenizer
from footfall.session import create_local_df
from tests.llm.support import make_documents_df, make_text
from tests.support.tables import load, collect_rows, collect_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_tokenizer(None, "word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:n], bin_load + first, *loads[n + 1 :])
        for n, bin_load in enumerate((*loads, 0))
    ]
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_tokenizer_ids(name):
    rng = random.Random(0)
    tokenizer_json = read_tokenizer(None, name)
    fragments = [
        *"aB.,?'1 \n\t\x0b\x1c\x00\xa0\u0301\u2003İΣßǅ漢\N{FIRE}",
        "'s",
        "word",
        "<|endoftext|>",
        " ",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts += [f"{chr(n)} x{chr(n)}. {chr(n)}{chr(n + 1)}" for n in range(0x1200)]
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    [encoded] = Encoder(tokenizer_json).encode([pa.array(texts)])
    assert [
        ids.tolist() for ids in np.split(encoded.ids, np.cumsum(encoded.counts)[:-1])
    ] == expected


def test_optimal_bin_count_is_between_lower_bound_and_heuristics():
    rng, num_tight_bounds = random.Random(1), 0
    for _ in range(300):
        capacity = rng.choice([1, 11, 12, 30])
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 7))])
        optimum = min_bin_count(lengths.tolist(), capacity)
        assert (
            math.ceil(lengths.sum() / capacity)
            <= compute_bin_lower_bound(lengths, capacity)
            <= optimum
        )
        num_tight_bounds += compute_bin_lower_bound(lengths, capacity) == optimum
        for pack in best_fit_decreasing, repack:
            loads = np.bincount(pack(lengths, capacity), lengths)
            assert (
                0 < loads.min()
                and loads.max() <= capacity
                and len(loads) <= optimum + 1
            )
    assert num_tight_bounds > 290


def test_lower_bound_is_tighter_than_volume_bound():
    assert compute_bin_lower_bound(np.full(10, 51), 100) == 10
    assert compute_bin_lower_bound(np.full(10, 34), 100) == 5


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit_decreasing(np.array([7, 4, 4, 2]), 10).tolist() == [0, 1, 1, 1]


def test_exchanges_reduce_sequence_count_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(n, 0, rng.randint(20, 50), "kept", "replaced") for n in range(3000)]
    pieces_df = create_local_df(
        spark, rows, "doc_id long, piece int, length long, bin string, offset string"
    )
    baseline_rows = collect_rows(
        pack_pieces(pieces_df, 100, exchanges=0, partition_pieces=600)
    )
    exchanged_df = pack_pieces(pieces_df, 100, partition_pieces=600)
    assert count_gapless_sequences(
        collect_rows(exchanged_df), 100
    ) < count_gapless_sequences(baseline_rows, 100)
    for partition in range(5):
        partition_rows = collect_rows(
            exchanged_df.filter(f"sequence_id % 5 = {partition}")
        )
        lower_bound = compute_bin_lower_bound(
            np.array([row["length"] for row in partition_rows]), 100
        )
        assert {row["gap"] for row in partition_rows} == {
            count_gapless_sequences(partition_rows, 100) - lower_bound
        }
    assert collect_tuples(exchanged_df) == collect_tuples(
        pack_pieces(pieces_df.repartition(5), 100, partition_pieces=600)
    )
    assert {row["bin"] for row in baseline_rows} == {"kept"}


def test_edge_case_documents_round_trip_through_packed_sequences(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, make_text(1, 30_000)),
    ]
    rows += [
        (6, "twice"),
        (6, "twice"),
        (None, "no id"),
        *((10 + n, "a tie") for n in range(50)),
    ]
    pieces_by_doc = defaultdict(dict)
    for sequence in collect_rows(
        build_packed_sequences(make_documents_df(spark, rows), capacity=64)
    ):
        ids = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist()
        assert len(ids) == sum(piece["length"] for piece in sequence["pieces"]) <= 64
        for piece in sequence["pieces"]:
            pieces_by_doc[piece["doc_id"]][piece["piece"]] = ids[piece["offset"] :][
                : piece["length"]
            ]
    reassembled = {
        doc_id: [n for key in sorted(pieces) for n in pieces[key]]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reassembled == {doc_id: ids_of(text) for doc_id, text in rows if doc_id}
    assert (len(pieces_by_doc[3]), len(pieces_by_doc[4])) == (1, 2)


def test_empty_input_produces_no_sequences(spark):
    assert build_packing_plan(make_documents_df(spark, [])).collect() == []


def test_query_packs_all_pieces_near_optimally(spark, sample_dir, ids_of):
    expected = []
    for row in load(sample_dir, "documents"):
        ids = np.array(ids_of(row["text"]), TOKEN_ID_DTYPE)
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (
                    row["doc_id"],
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    plan_df = sequence_packing(spark, sample_dir)
    assert collect_tuples(
        plan_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    volume_bound = math.ceil(sum(piece[3] for piece in expected) / 2048)
    assert count_gapless_sequences(collect_rows(plan_df), 2048) <= volume_bound + 1
