import random
from itertools import combinations

import numpy as np
import pytest

from footfall.llm.jaccard import (
    NUM_HASHES,
    compute_posterior_tail,
    compute_min_matches,
    jaccard_join,
    survives_pruning,
)
from footfall.llm.queries import near_duplicate_classes
from tests.llm.support import make_documents_df, make_text
from tests.support.tables import load, collect_tuples


def brute_force_clusters(texts_by_id):
    """Cluster texts by comparing all pairs and return (doc_id, class_id, n_links) tuples."""
    shingle_sets = {}
    for doc_id, text in texts_by_id.items():
        words = (text or "").lower().split()
        shingle_sets[doc_id] = {
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        }
    neighbors = {doc_id: [] for doc_id in texts_by_id}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if 5 * min(len(left_set), len(right_set)) >= 4 * max(
            len(left_set), len(right_set)
        ):
            intersection_size = len(left_set & right_set)
            if 5 * intersection_size >= 4 * (
                len(left_set) + len(right_set) - intersection_size
            ):
                neighbors[left_id].append(right_id)
                neighbors[right_id].append(left_id)
    cluster_ids = {}
    for root_id in sorted(texts_by_id):
        queue = [root_id]
        for doc_id in queue:
            if doc_id not in cluster_ids:
                cluster_ids[doc_id] = root_id
                queue += neighbors[doc_id]
    return [
        (doc_id, cluster_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in sorted(texts_by_id)
    ]


def test_posterior_tail_matches_beta_distribution():
    grid = (np.arange(200_000) + 0.5) / 200_000
    density = grid**11 * (1 - grid) ** 5
    assert compute_posterior_tail(0.8, 11, 16) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum()
    )


@pytest.mark.parametrize(
    ("similarity", "least", "most"), [(0.8, 1, 1), (0.4, 0, 0.001)]
)
def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs(
    similarity, least, most
):
    left_indices = np.arange(20_000)
    mismatch_mask = (
        np.random.default_rng(0).random((len(left_indices), NUM_HASHES)) >= similarity
    )
    signatures = (
        np.vstack([mismatch_mask, np.zeros(NUM_HASHES)])
        .astype(np.uint16)
        .view(np.uint8)
    )
    right_indices = np.full(len(left_indices), len(left_indices))
    is_retained = survives_pruning(
        compute_min_matches(0.8, 1e-8), signatures, left_indices, right_indices
    )
    assert least <= is_retained.mean() <= most


def test_tiled_join_on_skewed_groups_matches_brute_force(spark):
    rng = random.Random(5)

    def replace_random_words(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        return " ".join(words)

    # Near-duplicates on both sides of the threshold, a revision chain, and exact copies of both.
    texts = [
        replace_random_words(make_text(1, 120), rng.randint(1, 3)) for _ in range(150)
    ]
    texts.append(make_text(2, 100))
    for _ in range(30):
        texts.append(replace_random_words(texts[-1], 1))
    texts += (
        rng.choices(texts, k=60)
        + [make_text(3, 50)] * 100
        + [make_text(n, 30) for n in range(10, 40)]
    )
    rng.shuffle(texts)
    clusters = jaccard_join(make_documents_df(spark, texts), tile_rows=16)
    assert collect_tuples(
        clusters, "doc_id", "class_id", "n_links"
    ) == brute_force_clusters(dict(enumerate(texts)))


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    words = make_text(1, 14).split()
    long_text = make_text(2, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  WORDS"),
        (5, "two words"),
        (6, "two words more"),
        # These three documents have 10, 8 and 6 shingles, respectively.
        (7, " ".join(words)),
        (8, " ".join(words[:12])),
        (9, " ".join(words[:10])),
        (-10, long_text),
        (11, f"{long_text} end"),
        (12, "repeated row"),
        (12, "repeated row"),
        (None, "two words"),
    ]
    assert collect_tuples(jaccard_join(make_documents_df(spark, rows))) == [
        (-10, -10, 1, -10),
        (1, 1, 2, 1),
        (2, 1, 2, 1),
        (3, 1, 2, 1),
        (4, 4, 1, 4),
        (5, 4, 1, 4),
        (6, 6, 0, 6),
        (7, 7, 1, 7),
        (8, 7, 1, 8),
        (9, 9, 0, 9),
        (11, -10, 1, 11),
        (12, 12, 0, 12),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    texts_by_id = {row["doc_id"]: row["text"] for row in load(sample_dir, "documents")}
    assert collect_tuples(
        near_duplicate_classes(spark, sample_dir)
    ) == brute_force_clusters(texts_by_id)
