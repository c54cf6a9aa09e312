"""Document toxicity scoring, with rejection thresholds calibrated per language."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.convolution import TextCNN, NetworkSettings, fit_network
from footfall.llm.frames import map_chunks, select_texts
from footfall.llm.samples import SampleLimit, exclude_sampled, collect_training_sample
from footfall.operators.keys import salted_join
from footfall.tables.scratch import materialize

DEFAULT_THRESHOLD = 0.3

# Candidate thresholds are multiples of 0.01.
_THRESHOLD_STEPS = 100
# Shrink thresholds towards the default when labels are scarce: a shift of 0.1 must reduce the
# misclassification cost by at least 0.5.
_SHRINKAGE_STRENGTH = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size network and the ids of the documents it was trained on."""

    network: TextCNN
    sampled_ids: list[int]


def screen_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    limit: SampleLimit = SampleLimit(),
) -> DataFrame:
    """Fit, score and calibrate, returning ``doc_id``, ``score``, ``threshold`` and ``rejected``.

    ``docs`` also needs a ``lang`` column, which selects the threshold but does not affect the
    score. Null is treated as a separate language, and unlabelled languages fall back to
    ``threshold``. Scores at or above the threshold are rejected. Null and empty texts are scored as
    texts with no words. Every row is scored, including duplicates and rows with a null id.
    """
    model = fit_toxicity(docs, labels, limit)
    scored_df = materialize(score_toxicity(docs, model), "toxicity")
    holdout_df = exclude_sampled(scored_df, model.sampled_ids)
    thresholds = materialize(
        calibrate_language_thresholds(holdout_df, labels, threshold), "thresholds"
    )
    lang_threshold = F.coalesce("threshold", F.lit(threshold))
    return salted_join(scored_df, thresholds, ["lang"], ["doc_id"], "left").select(
        "doc_id",
        "score",
        lang_threshold.alias("threshold"),
        (F.col("score") >= lang_threshold).alias("rejected"),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Train on a sample of labelled documents, capped by ``limit``, to predict ``toxic``.

    Null labels are ignored, and a document with conflicting labels counts as toxic. If either class
    has no examples, every text's score is the fraction of toxic labels, or near zero if none exist.
    """
    binary_labels = _normalize_labels(labels)
    sample = collect_training_sample(
        select_texts(docs), binary_labels, limit, settings.seed
    )
    toxic_rate = binary_labels.agg(F.avg("label")).first()[0] or 0.0
    return ToxicityModel(
        fit_network(sample, toxic_rate, settings), sample["doc_id"].to_pylist()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``lang`` and the probability ``score`` per row, without a shuffle."""
    broadcast_network = docs.sparkSession.sparkContext.broadcast(model.network)

    def score_batch(batch):
        scores = broadcast_network.value.probabilities(batch["text"])
        return {"doc_id": batch["doc_id"], "lang": batch["lang"], "score": scores}

    texts = select_texts(docs, F.col("lang").cast("string"))
    return map_chunks(texts, score_batch, "doc_id long, lang string, score double")


def calibrate_language_thresholds(
    scored_df: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that minimizes misclassification cost on labelled rows.

    A false positive costs ``default`` and a false negative ``1 - default``, so ``default`` is
    optimal for a language whose scores are perfectly calibrated. Ties go to the lower threshold.
    """
    histogram = (
        scored_df.join(_normalize_labels(labels), "doc_id")
        .groupBy(
            "lang", "label", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
        )
        .count()
    )
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    is_rejected = F.col("step") >= F.col("cut")
    is_toxic = F.col("label") == 1
    error_counts = candidates.groupBy("lang", "cut").agg(
        F.sum(F.when(is_rejected & ~is_toxic, F.col("count")).otherwise(0)).alias(
            "false_alarms"
        ),
        F.sum(F.when(is_toxic & ~is_rejected, F.col("count")).otherwise(0)).alias(
            "misses"
        ),
    )
    threshold = F.col("cut") / _THRESHOLD_STEPS
    cost = F.col("false_alarms") * default + F.col("misses") * (1 - default)
    best_threshold = F.min_by(
        threshold,
        F.struct(cost + _SHRINKAGE_STRENGTH * F.abs(threshold - default), "cut"),
    )
    return error_counts.groupBy("lang").agg(best_threshold.alias("threshold"))


def _normalize_labels(labels: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with a 0/1 ``label``."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
