"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import MEGABYTE
from footfall.session import create_local_df

MAX_CLASSES = 1000

# One fold is held out from training, so that even a small table has rows left for calibration.
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class SampleLimit:
    """Maximum row count and total text bytes of a training sample. Texts are never truncated."""

    rows: int = 8000
    text_bytes: int = 20 * MEGABYTE


def collect_training_sample(
    texts: DataFrame, labels: DataFrame, limit: SampleLimit, seed: int
) -> pa.Table:
    """Collect a roughly class-balanced random sample of ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns, and rows with a null in either are skipped. An
    id with several labels gets the maximum, and identical texts are deduplicated per label. The
    result is sorted by id and depends only on the data and seed, not on row order or partitioning.
    """
    spark = texts.sparkSession
    labels_by_id = _select_balanced_candidates(labels.dropna(), limit.rows, seed)
    ids_df = create_local_df(
        spark, [(doc_id,) for doc_id in labels_by_id], "doc_id long"
    )
    hashed_df = texts.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    size_and_digest = F.max(F.struct(F.octet_length("text"), "digest"))
    candidates_df = hashed_df.join(F.broadcast(ids_df), "doc_id")
    metadata_by_id = dict(
        candidates_df.groupBy("doc_id").agg(size_and_digest).collect()
    )

    selected, remaining_bytes = {}, limit.text_bytes
    for doc_id, label in labels_by_id.items():
        size, digest = metadata_by_id.get(doc_id, (None, None))
        if (
            size is not None
            and size <= remaining_bytes
            and (digest, label) not in selected
        ):
            selected[digest, label] = (doc_id, digest, label)
            remaining_bytes -= size
    label_type = labels.schema["label"].dataType.simpleString()
    selected_df = create_local_df(
        spark, list(selected.values()), f"doc_id long, digest long, label {label_type}"
    )
    sample_df = hashed_df.join(
        F.broadcast(selected_df), ["doc_id", "digest"]
    ).dropDuplicates(["doc_id"])
    return sample_df.drop("digest").toArrow().sort_by("doc_id")


def exclude_sampled(df: DataFrame, sampled_ids: list[int]) -> DataFrame:
    """Return the rows of ``df`` that are not in the training sample."""
    ids_df = create_local_df(
        df.sparkSession, [(doc_id,) for doc_id in sampled_ids], "doc_id long"
    )
    return df.join(F.broadcast(ids_df), "doc_id", "left_anti")


def _select_balanced_candidates(
    labels: DataFrame, max_rows: int, seed: int
) -> dict[int, object]:
    """Return labels by id in random order, sampling classes evenly until each is exhausted."""
    class_counts = labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"A classifier can tell at most {MAX_CLASSES} labels apart.")
    if not class_counts:
        return {}
    class_size = F.create_map(*[F.lit(value) for row in class_counts for value in row])[
        F.col("label")
    ]
    is_holdout = F.pmod(F.hash("doc_id", F.lit(seed)), F.lit(_CALIBRATION_FOLDS)) == 0
    # Estimate each row's random rank within its class, to filter out most rows before sorting.
    approx_rank = F.abs(F.xxhash64("doc_id", F.lit(seed)) / 2.0**63) * class_size
    return dict(
        labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .filter(~is_holdout | (class_size < _CALIBRATION_FOLDS))
        .filter(approx_rank <= 2 * max_rows + 100)
        .orderBy(approx_rank, "doc_id")
        .limit(max_rows)
        .collect()
    )
