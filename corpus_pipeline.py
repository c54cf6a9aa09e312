"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import decontaminate, split_items
from footfall.llm.frames import deduplicate_by_id, read_corpus, exclude_by_ids
from footfall.llm.jaccard import jaccard_join
from footfall.llm.packing import build_packing_plan
from footfall.llm.repeats import strip_repeats_from_text
from footfall.llm.toxicity import screen_toxicity
from footfall.tables.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a toxicity classifier trained on ``labels``.

    Null and empty texts are scored like any other. Rows with a null id are dropped because they
    cannot be joined to a prediction. Rows that share an id are all dropped if any is rejected.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    predictions = screen_toxicity(docs_with_id, read_corpus(spark, sf_dir, "labels"))
    return exclude_by_ids(docs_with_id, predictions.filter("rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and blank texts form one cluster. Rows are deduplicated by id, and null ids are dropped.
    """
    deduped = deduplicate_by_id(docs)
    return exclude_by_ids(
        deduped, jaccard_join(deduped).filter(F.col("doc_id") != F.col("class_id"))
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages of at least 51 words or 400 bytes, and recompute ``n_chars``.

    Documents left empty by the removal are dropped. Null and empty inputs pass through unchanged.
    """
    stripped = strip_repeats_from_text(docs, min_bytes=400, min_words=51)
    return stripped.withColumn("n_chars", F.length("text").cast("long"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, and rows with a null id.

    Null and empty texts are kept. If the benchmark is empty, all rows are kept.
    """
    return decontaminate(docs, split_items(read_corpus(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of 2,048 tokens.

    A null or empty text yields a single chunk containing only the end token.
    """
    return build_packing_plan(docs, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
