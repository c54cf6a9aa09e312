import math

import numpy as np
import pytest

from footfall.llm.decontamination import (
    LeakSettings,
    build_bm25_postings,
    decontaminate,
    find_leaks,
    flag_leaks,
    split_items,
)
from footfall.llm.queries import benchmark_leaks
from footfall.llm.wand import BlockMaxIndex
from footfall.session import create_local_df
from tests.llm.support import collect_by_doc_id, make_documents_df, make_text
from tests.support.tables import load, collect_tuples

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.25, 1.5, 3.0])
def test_index_returns_exactly_the_scores_at_or_above_threshold(threshold):
    rng = np.random.default_rng(0)
    term_probabilities = 0.8 / np.arange(1, 121) ** 0.7
    # Multiples of 1/16 sum exactly in floating point, so some scores equal the threshold.
    impacts = (
        (rng.random((500, 120)) < term_probabilities)
        * rng.integers(1, 17, (500, 120))
        / 16
    )
    query_term_mask = rng.random((200, 120)) < term_probabilities
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms * 7, entries, impacts[entries, terms])
    query_ids, query_terms = (
        np.tile(column, 2) for column in np.nonzero(query_term_mask)
    )
    hits = index.search(query_ids, index.term_numbers(query_terms * 7), threshold)
    scores = query_term_mask @ impacts.T
    expected = [
        (*indices, scores[indices]) for indices in zip(*np.nonzero(scores >= threshold))
    ]
    assert expected and sorted(zip(*hits)) == expected


def test_impacts_are_bm25_weights(spark):
    items = create_local_df(
        spark, [(1, [7, 7, 8]), (2, [8])], "item long, words array<long>"
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare_term_weight = math.log(1 + 1.5 / 1.5) * 2 * 2.2 / (2 + length_norm)
    common_term_weight = math.log(1 + 0.5 / 2.5) * 2.2 / (1 + length_norm)
    rare_term_impact = rare_term_weight / (rare_term_weight + common_term_weight)
    assert collect_tuples(build_bm25_postings(items, 32), "item", "term", "impact") == [
        (1, 7, pytest.approx(rare_term_impact)),
        (1, 8, pytest.approx(1 - rare_term_impact)),
        (2, 8, 1.0),
    ]


@pytest.mark.parametrize("index_words", [500_000, 300], ids=["one_index", "several"])
def test_detects_questions_and_answers_at_any_offset(spark, index_words):
    question = make_text(1, 20)
    answer = make_text(2, 20)
    essay = make_text(3, 400)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, essay, None),
        (3, "too short", ""),
    ]
    items += [
        (4, None, None),
        *((10 + n, make_text(10 + n, 20), make_text(40 + n, 9)) for n in range(12)),
    ]
    item_text = f"{question} {answer}"
    # Place the item at every offset relative to the passage boundaries.
    rows = [
        (100 + n, f"{make_text(100 + n, n)} {item_text} {make_text(300 + n, 70)}")
        for n in range(130)
    ]
    rows += [
        (1, f"{make_text(4, 150_000)} {item_text.upper().replace(' ', ',\n')}"),
        (2, f"{question} {make_text(5, 50)}"),
        (3, " ".join(reversed(item_text.split()))),
        (4, " ".join(essay.split()[:300])),
        (5, " ".join(essay.split()[:100])),
        (6, "too short"),
        (7, None),
        (8, ""),
        (9, answer),
    ]
    leaks = find_leaks(
        make_documents_df(spark, rows),
        create_local_df(spark, items, ITEMS_SCHEMA),
        LeakSettings(index_words=index_words),
    )
    expected = [
        (1, 1, 1.0, 1.0),
        (2, 1, 1.0, 0.0),
        (4, 2, 0.75, 0.0),
        (5, 2, 0.25, 0.0),
    ]
    expected += [(9, 1, 0.0, 1.0), *((100 + n, 1, 1.0, 1.0) for n in range(130))]
    assert collect_tuples(leaks.drop("bm25")) == expected


def test_detects_question_of_common_words_without_its_answer(spark):
    common_words = make_text(1, 12).split()
    items = [(1, " ".join(common_words), make_text(2, 18))]
    items += [
        (10 + n, " ".join(reversed(common_words)), make_text(10 + n, 18))
        for n in range(20)
    ]
    docs = make_documents_df(
        spark, [" ".join(common_words[:count]) for count in (12, 9, 7)]
    )
    leaks = find_leaks(docs, create_local_df(spark, items, ITEMS_SCHEMA))
    assert collect_tuples(leaks.drop("bm25")) == [(0, 1, 1.0, 0.0), (1, 1, 0.75, 0.0)]


def test_flags_long_excerpt_regardless_of_overlap_ratio(spark):
    words = make_text(3, 400).split()
    excerpts = [words[50:82], words[50:81], [*words[50:70], "and", *words[70:90]]]
    items = create_local_df(spark, [(1, " ".join(words), "")], ITEMS_SCHEMA)
    leaks = find_leaks(make_documents_df(spark, list(map(" ".join, excerpts))), items)
    assert collect_tuples(leaks.drop("bm25")) == [(0, 1, 0.08, 0.0)]


def test_handles_duplicate_rows_null_ids_and_empty_inputs(spark):
    items = create_local_df(spark, [(1, make_text(1, 20), "")], ITEMS_SCHEMA)
    docs = make_documents_df(
        spark,
        [
            (1, make_text(1, 20)),
            (1, make_text(1, 20)),
            (None, make_text(1, 20)),
            (2, None),
        ],
    )
    flags = collect_tuples(
        flag_leaks(docs, items), "doc_id", "contaminated", "item_ids"
    )
    assert flags == [(None, True, [1]), (1, True, [1]), (1, True, [1]), (2, False, [])]
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns and collect_tuples(
        clean_docs, "doc_id"
    ) == [(2,)]
    assert find_leaks(docs, items.limit(0)).collect() == []
    assert flag_leaks(make_documents_df(spark, []), items).collect() == []


def test_splits_items_at_question_mark_or_midpoint(spark):
    texts = [(1, "Who? Why?\nBecause."), (2, "a b c d e"), (3, "Is it?"), (4, None)]
    assert collect_tuples(
        split_items(create_local_df(spark, texts, "item_id long, text string"))
    ) == [
        (1, "Who? Why?", "Because."),
        (2, "a b c", "d e"),
        (3, "Is", "it?"),
        (4, "", ""),
    ]


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = load(sample_dir, "benchmark")
    rows_by_id = collect_by_doc_id(benchmark_leaks(spark, sample_dir))
    expected = {
        row["doc_id"]: [
            item["item_id"] for item in items if item["text"] in row["text"]
        ]
        for row in load(sample_dir, "documents")
    }
    assert any(expected.values())
    assert {doc_id: row["item_ids"] for doc_id, row in rows_by_id.items()} == expected
