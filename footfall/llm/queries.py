"""Queries that run each operator on a directory of tables, given ``(spark, data_dir)``.

Queries that train a model hold out and flag a fixed subset of the documents, chosen by a checksum
of the id, so that their results also show how well the model performs on unseen text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import flag_leaks, split_items
from footfall.llm.frames import in_fold, read_corpus
from footfall.llm.jaccard import jaccard_join
from footfall.llm.language import identify_languages
from footfall.llm.licenses import scan_licenses
from footfall.llm.likelihood import score_documents
from footfall.llm.packing import build_packing_plan
from footfall.llm.repeats import remove_repeats
from footfall.llm.toxicity import DEFAULT_THRESHOLD, screen_toxicity


def lattice_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability over all segmentations, with a 10% holdout."""
    held_out = in_fold(10, 0)
    scores = score_documents(
        read_corpus(spark, data_dir, "documents"), training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents."""
    held_out = in_fold(4, 2)
    docs = read_corpus(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.withColumn("lang", F.when(~held_out, F.col("lang")))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; return per-document stats and a hash of what remains.

    Repeated passages of over 50 words are also counted, even if they are too short to be removed.
    """
    docs = read_corpus(spark, data_dir, "documents")
    passage_bytes = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_repeats(docs, min_bytes=400, min_words=51).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.size("passages").cast("long").alias("n_repeated_passages"),
        passage_bytes.alias("repeated_passage_bytes"),
    )


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels of 75% of the documents.

    ``predicted`` uses the default threshold, and ``rejected`` uses the per-language threshold.
    """
    held_out = in_fold(4, 2)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    return screen_toxicity(read_corpus(spark, data_dir, "documents"), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    items = split_items(read_corpus(spark, data_dir, "benchmark"))
    return flag_leaks(read_corpus(spark, data_dir, "documents"), items)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a word 5-gram Jaccard threshold of 0.8."""
    clusters = jaccard_join(read_corpus(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in 2,048-token sequences."""
    return build_packing_plan(read_corpus(spark, data_dir, "documents"), capacity=2048)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))
