"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

from tests.support.tables import collect_rows

# Extra input columns that collide with the operators' internal names and must not affect results.
CONFLICTING_COLUMNS = (
    "score",
    "count",
    "row",
    "spans",
    "start",
    "length",
    "class_id",
    "label",
    "_share",
    "a.b",
)

_SYLLABLES = "ka lo mi ne pu ra so ti vu we xa yo zi bé dü".split()


def make_text(seed, num_words):
    """Generate ``num_words`` synthetic words, with little overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_documents_df(spark, texts, partitions=3, **extra_columns):
    """Build a DataFrame from (id, text) pairs or plain texts, which use their index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
        **{
            name: pa.array(["other"] * len(pairs), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def collect_by_doc_id(df):
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = collect_rows(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
