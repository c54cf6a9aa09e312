"""Language identification for documents, with rejection of low-confidence predictions."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.frames import MEGABYTE, map_chunks, select_texts
from footfall.llm.samples import SampleLimit, exclude_sampled, collect_training_sample
from footfall.llm.subword_bag import BagSettings, SubwordBag, fit_subword_bag
from footfall.tables.scratch import materialize

UNDETERMINED = "und"
SAMPLE_BOUND = SampleLimit(rows=4000, text_bytes=4 * MEGABYTE)

# Thresholds are multiples of 0.001.
_NUM_SCORE_BINS = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A fixed-size classifier and the ids of its training documents."""

    classifier: SubwordBag
    sampled_ids: list[int]


def identify_languages(
    docs: DataFrame,
    precision: float = 0.99,
    coverage: float = 0.99,
    sample_limit: SampleLimit = SAMPLE_BOUND,
) -> DataFrame:
    """Train on the rows with a ``lang`` label, and predict the language of every row.

    Returns ``doc_id``, ``lang_pred``, its probability ``score``, and ``rejected``: whether the
    score is below the language's threshold; see :func:`compute_rejection_thresholds`. A text that
    is null or has no letters is predicted as ``und`` with a score of 0 and rejected, as is every
    text if there are no labels. Ties go to the language that sorts first. Duplicate rows and rows
    with a null id all get predictions.
    """
    model = fit_language_model(docs, sample_limit)
    predictions_df = materialize(predict_languages(docs, model), "languages")
    holdout_df = exclude_sampled(predictions_df, model.sampled_ids)
    # Safe to broadcast: one row per language, and a model has a bounded number of languages.
    thresholds_df = F.broadcast(
        compute_rejection_thresholds(holdout_df, precision, coverage)
    )
    is_rejected = F.col("score") < F.coalesce("threshold", F.lit(0.5))
    return predictions_df.join(thresholds_df, "lang_pred", "left").select(
        "doc_id", "lang_pred", "score", is_rejected.alias("rejected")
    )


def fit_language_model(
    docs: DataFrame,
    sample_limit: SampleLimit = SAMPLE_BOUND,
    settings: BagSettings = BagSettings(),
) -> LanguageModel:
    """Train on a sample of the documents with an id and a ``lang``, capped by ``sample_limit``."""
    labels_df = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string").alias("label")
    )
    sample = collect_training_sample(
        select_texts(docs), labels_df, sample_limit, settings.seed
    )
    return LanguageModel(
        fit_subword_bag(sample, settings), sample["doc_id"].to_pylist()
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row's text, without a shuffle.

    The ``lang`` column is passed through for comparison, or set to null if it is missing.
    """
    lang = (
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )
    texts = select_texts(docs, lang)
    if not model.classifier.classes:
        undetermined_cols = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        return texts.drop("text").withColumns(undetermined_cols)
    classifier = docs.sparkSession.sparkContext.broadcast(model.classifier)

    def predict_batch(batch):
        probabilities = classifier.value.probabilities(batch["text"])
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        labels = pa.array([UNDETERMINED, *classifier.value.classes])
        return {
            "doc_id": batch["doc_id"],
            "lang": batch["lang"],
            "lang_pred": labels.take((probabilities.argmax(axis=1) + 1) * has_letter),
            "score": probabilities.max(axis=1) * has_letter,
        }

    flagged_df = texts.withColumn("has_letter", F.col("text").rlike(r"\p{L}"))
    return map_chunks(
        flagged_df,
        predict_batch,
        "doc_id long, lang string, lang_pred string, score double",
    )


def compute_rejection_thresholds(
    predictions_df: DataFrame, precision: float, coverage: float
) -> DataFrame:
    """Compute the minimum accepted score per ``lang_pred`` from all rows with a ``lang`` label.

    The threshold is the higher of two cutoffs. One is the lowest score that achieves the target
    ``precision``, which rejects easily confused languages. The other is the score reached by a
    ``coverage`` fraction of the correct predictions, which rejects out-of-distribution text. If no
    cutoff achieves the target precision, the threshold is infinite.
    """
    is_correct = F.col("lang") == F.col("lang_pred")
    histogram_df = (
        predictions_df.filter(F.col("lang").isNotNull() & (F.col("score") > 0))
        .groupBy(
            "lang_pred",
            (F.floor(F.col("score") * _NUM_SCORE_BINS) / _NUM_SCORE_BINS).alias("cut"),
        )
        .agg(F.count("*").alias("answers"), F.count_if(is_correct).alias("right"))
    )
    language_window = Window.partitionBy("lang_pred")
    cumulative_window = language_window.orderBy(F.desc("cut"))
    cumulative_correct = F.sum("right").over(cumulative_window)
    cutoffs_df = histogram_df.withColumns(
        {
            "precise": cumulative_correct
            >= precision * F.sum("answers").over(cumulative_window),
            "covering": cumulative_correct
            >= coverage * F.sum("right").over(language_window),
        }
    )
    precision_cutoff = F.coalesce(
        F.min(F.when(F.col("precise"), F.col("cut"))), F.lit(float("inf"))
    )
    coverage_cutoff = F.max(F.when(F.col("covering"), F.col("cut")))
    return cutoffs_df.groupBy("lang_pred").agg(
        F.greatest(precision_cutoff, coverage_cutoff).alias("threshold")
    )
