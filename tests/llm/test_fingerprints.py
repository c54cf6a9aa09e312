import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import edit_distance, edit_join, edit_sketches, fingerprints
from footfall.llm.edit_distance import compute_edit_distances, within_distances
from footfall.llm.edit_join import cluster_by_edit_distance
from footfall.llm.fingerprints import (
    find_edit_duplicates,
    edit_fingerprint,
    fingerprints_of,
    fingerprint_similarity,
)
from footfall.llm.words import to_code_points
from tests.llm.support import collect_by_doc_id, make_documents_df, make_text
from tests.support.tables import collect_tuples


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def apply_random_edits(text, num_edits, rng, alphabet="xyz"):
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


def written_out(text):
    """Compute a reference fingerprint for one text by fully materializing its embeddings."""
    code_points, samples = to_code_points(text), []
    for start_step, walk_sample_steps in zip(
        fingerprints.WALK_START_STEPS.tolist(), fingerprints.sampled_steps()
    ):
        embedding = []
        for code_point, offset in zip(
            code_points, fingerprints.get_random_table_offsets(code_points).tolist()
        ):
            repeat_count = fingerprints.waits().take(
                start_step + len(embedding) + offset, mode="wrap"
            )
            embedding += [code_point] * repeat_count
        samples.append(
            [
                embedding[steps[steps < len(embedding)][-1]]
                for steps in walk_sample_steps
            ]
        )
    return fingerprints.hash_samples_to_bytes(np.array(samples)).tobytes()


def signature_similarity(left, right):
    left_signature, right_signature = (
        np.frombuffer(f.as_py(), np.uint8)
        for f in fingerprints_of(pa.array([left, right]))
    )
    return (left_signature == right_signature).mean()


def test_vectorized_fingerprints_match_reference():
    texts = ["a", "é\N{FIRE}", *(make_text(seed, seed**3) for seed in range(1, 22))]
    assert fingerprints_of(pa.array(texts)).to_pylist() == list(map(written_out, texts))


def test_similarity_decreases_with_edit_count():
    rng = random.Random(1)
    texts = [make_text(seed, 300) for seed in range(20)]
    means = [
        np.mean(
            [
                signature_similarity(t, apply_random_edits(t, num_edits, rng))
                for t in texts
            ]
        )
        for num_edits in (1, 10, 100)
    ]
    unrelated_mean = np.mean(
        [signature_similarity(*pair) for pair in zip(texts, texts[1:])]
    )
    assert (
        0.95 < means[0]
        and means[0] > means[1] > means[2] > unrelated_mean
        and unrelated_mean < 0.15
    )


def test_fingerprint_weights_start_and_end_of_long_text_equally(spark):
    text = make_text(1, 60_000)
    new_suffix = make_text(2, 15_000)
    texts = [text, None, "", "same"]
    comparison_texts = [text[: -len(new_suffix)] + new_suffix, "", "x", "same"]
    docs = make_documents_df(spark, texts, partner=comparison_texts)
    fingerprints_df = docs.select(
        "doc_id",
        edit_fingerprint("text").alias("a"),
        edit_fingerprint("partner").alias("b"),
    )
    rows_by_id = collect_by_doc_id(
        fingerprints_df.select(
            "doc_id",
            fingerprint_similarity("a", "b").alias("near"),
            F.length("a").alias("size"),
        )
    )
    assert [rows_by_id[n]["near"] for n in range(4)] == pytest.approx(
        [0.76, 1, 0, 1], abs=0.08
    )
    assert {row["size"] for row in rows_by_id.values()} == {256}


def test_edit_distance_matches_dynamic_programming_reference():
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab dé", k=rng.choice([0, 3, 40, 120]))) for _ in range(300)
    ]
    pairs = [
        (text, apply_random_edits(text, rng.choice([0, 1, 5, 60]), rng, "ab "))
        for text in texts
    ]
    distances = [reference_edit_distance(*pair) for pair in pairs]
    assert compute_edit_distances(pairs).tolist() == distances
    for delta in 0, 1, 20:
        limits = [max(0, distance - delta) for distance in distances]
        assert (within_distances(pairs, limits) == np.equal(limits, distances)).all()


def test_distance_check_is_exact_at_threshold_for_long_texts():
    rng = random.Random(5)
    texts = [make_text(seed, 200 + 3 * seed) for seed in range(60)]
    pairs = [
        (
            text,
            apply_random_edits(
                text[rng.choice([0, 150]) :], rng.choice([2, 90, 600]), rng
            )
            + "q" * suffix_length,
        )
        for text, suffix_length in zip(texts, [0, 1, 150] * 20)
    ]
    distances = compute_edit_distances(pairs)
    assert within_distances(pairs, distances.tolist()).all()
    assert not within_distances(pairs, (distances - 1).tolist()).any()


def test_clusters_near_duplicates_and_rejects_false_positives(spark):
    rng = random.Random(3)
    originals = [make_text(seed, 200) for seed in range(20)]
    rows = list(enumerate(originals))
    rows += [
        (100 + n, apply_random_edits(originals[n % 2], 3, rng)) for n in range(200)
    ]
    # The shared prefix passes the candidate filter, but editing 20% of the text exceeds the limit.
    rows.append((400, originals[5][:-300] + "q" * 300))
    rows += [
        (500, None),
        (501, ""),
        (502, originals[7]),
        (502, originals[7]),
        (None, originals[8]),
    ]
    expected = {doc_id: doc_id for doc_id in [*range(20), 400, 500]} | {
        501: 500,
        502: 7,
    }
    expected |= {100 + n: n % 2 for n in range(200)}
    assert (
        dict(
            collect_tuples(
                find_edit_duplicates(make_documents_df(spark, rows)),
                "doc_id",
                "class_id",
            )
        )
        == expected
    )


def test_matches_random_edits_up_to_threshold_across_text_lengths(spark):
    # Synthetic texts and deliberately corrupted copies of them.
    rng, pairs = random.Random(4), []
    for num_words in 5, 40, 400, 4000:
        for edit_ratio in 0.03, 0.06, 0.1, 0.11, 0.16:
            text = make_text(len(pairs), num_words)
            pairs.append(
                (text, apply_random_edits(text, int(edit_ratio * len(text)), rng))
            )
    pairs.append(("la " * 900, apply_random_edits("la " * 900, 260, rng)))
    is_near_duplicate = compute_edit_distances(pairs) <= [
        int(0.1 * max(map(len, pair))) for pair in pairs
    ]
    rows_by_id = collect_by_doc_id(
        find_edit_duplicates(
            make_documents_df(spark, [text for pair in pairs for text in pair])
        )
    )
    assert is_near_duplicate.any() and not is_near_duplicate.all()
    assert [
        rows_by_id[2 * n + 1]["class_id"] == 2 * n for n in range(len(pairs))
    ] == is_near_duplicate.tolist()


def test_matches_shifted_texts_across_tiles_and_length_buckets(spark):
    texts = [make_text(seed, 100 + 5 * seed) for seed in range(30)]
    docs = make_documents_df(spark, texts + [text[len(text) // 10 :] for text in texts])
    clusters = cluster_by_edit_distance(docs.select("doc_id", "text"), 0.1, tile_rows=4)
    assert collect_tuples(clusters, "doc_id", "class_id") == [
        (n, n % 30) for n in range(60)
    ]


def test_sketch_packing_prunes_most_comparisons_without_missing_pairs(monkeypatch):
    # Synthetic texts and deliberately corrupted copies of them, on both sides of the threshold.
    rng, texts = random.Random(6), [
        make_text(seed, 400)[: 1100 + seed % 300] for seed in range(600)
    ]
    texts = sorted(
        texts + [apply_random_edits(t, rng.randrange(400), rng) for t in texts[:101]],
        key=len,
    )
    lengths = np.array(list(map(len, texts)))
    row_indices = np.arange(len(texts))
    length_bucket = int(edit_sketches.get_length_buckets(1200))
    sketches = edit_sketches.compute_sketches(texts, length_bucket)
    comparisons = []

    def spy_equal_samples(*args, compare=edit_sketches._equal_samples):
        comparisons.append(compare(*args))
        return comparisons[-1]

    monkeypatch.setattr(edit_sketches, "_equal_samples", spy_equal_samples)
    monkeypatch.setattr(edit_sketches, "_PACKS_AT_ONCE", 16)
    candidate_batches = edit_sketches.find_candidate_pairs(
        sketches, lengths, row_indices, row_indices, length_bucket, 0.1
    )
    match_counts = np.triu([(sketches == sketch).sum(axis=1) for sketch in sketches], 1)
    is_candidate = match_counts >= edit_sketches.fewest_equal(length_bucket, 0.1)
    is_candidate &= (
        lengths <= edit_sketches.get_max_match_lengths(lengths, 0.1)[:, None]
    )
    is_candidate &= edit_sketches.get_length_buckets(lengths) == length_bucket
    expected = [
        (left, right, match_counts[left, right])
        for left, right in np.argwhere(is_candidate)
    ]
    assert (
        expected
        and sorted(pair for batch in candidate_batches for pair in zip(*batch))
        == expected
    )
    assert sum(counts.size for _, _, counts in comparisons) < len(texts) ** 2 / 20


def test_links_revision_chain_without_verifying_distant_pairs(monkeypatch):
    # A synthetic text, deliberately corrupted a little more in each revision.
    rng = random.Random(7)
    texts = [make_text(1, 400)]
    verified_pairs = []
    for _ in range(19):
        texts.append(apply_random_edits(texts[-1], len(texts[0]) // 40, rng))
    sketches = edit_sketches.compute_sketches(
        texts, int(edit_sketches.get_length_buckets(len(texts[0])))
    )
    cell_rows = [
        dict(cell=0, doc_id=n, text=text, others=[], equal=[])
        for n, text in enumerate(texts)
    ]
    for left, right in combinations(range(20), 2):
        cell_rows[left]["others"].append(right)
        cell_rows[left]["equal"].append((sketches[left] == sketches[right]).sum())

    def spy_within_distances(pairs, limits):
        verified_pairs.extend(pairs)
        return within_distances(pairs, limits)

    monkeypatch.setattr(edit_join, "within_distances", spy_within_distances)
    monkeypatch.setattr(edit_join, "_CHARACTERS_PER_VERIFICATION", 1)
    (links,) = edit_join._verify_cells(
        0.1, iter([pa.RecordBatch.from_pylist(cell_rows)])
    )
    assert links["root"].tolist() == [0] * 20 and len(verified_pairs) == 19


def test_repetitive_text_is_accepted_by_alignment_fast_path(monkeypatch):
    # A synthetic text and a deliberately corrupted copy of it.
    text = make_text(1, 20) * 80
    monkeypatch.setattr(
        edit_distance, "_within_band", lambda *_: pytest.fail("The slow way.")
    )
    assert within_distances(
        [(text, apply_random_edits(text, 20, random.Random(8)))], [len(text) // 10]
    ).all()


def test_each_pass_bounds_sketch_replication_in_shuffle(spark):
    docs = spark.range(30).selectExpr("id AS doc_id", "9L AS grade", "25L AS length")
    passes = [
        collect_tuples(cells, "doc_id", "other")
        for cells in edit_join._iter_passes(docs, 3)
    ]
    assert max(map(len, passes)) <= 4 * 30
    assert sorted(sum(passes, [])) == [
        (n, tile) for n in range(30) for tile in range(10)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert find_edit_duplicates(make_documents_df(spark, [])).collect() == []
