"""Batch and streaming scoring of claims with a saved model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.fraud.explain import Baseline, explain
from footfall.fraud.features import (
    LABEL_COLUMN,
    POLICY_KEY,
    ROW_KEY,
    join_policyholders,
)
from footfall.fraud.metrics import DEFAULT_THRESHOLD
from footfall.fraud.model import TreeModel
from footfall.functions.columns import quoted
from footfall.operators.keys import prefilter_by_keys
from footfall.streaming.runner import DEFAULT_INTERVAL, start_foreach_batch
from footfall.tables.batches import BatchTable


class ClaimScorer:
    """Appends a ``score`` and predicted label to ``predictions`` for each claim-holder pair."""

    def __init__(self, model: TreeModel, holders: DataFrame, output: str):
        self._model = model
        self._holders = holders
        self.predictions = BatchTable(
            holders.sparkSession,
            f"{output}/predictions",
            "claim_id bigint, holder_id bigint, score double, predicted int",
        )

    def score(self, claims: DataFrame, batch_name: str) -> None:
        """Score ``claims`` and append the predictions. Idempotent per ``batch_name``."""
        holders = prefilter_by_keys(self._holders, claims.select(POLICY_KEY), claims)
        scored_df = self._model.predict(join_policyholders(claims, holders), ROW_KEY)
        predicted = (F.col("score") > DEFAULT_THRESHOLD).cast("int")
        self.predictions.append(
            scored_df.withColumn("predicted", predicted), batch_name
        )

    def start(
        self, claims: DataFrame, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start a streaming query that scores each claim exactly once."""
        return start_foreach_batch(
            claims,
            lambda df, batch: self.score(df, batch.name),
            "score",
            checkpoint_dir,
            interval,
        )


def preview_predictions(
    labelled_df: DataFrame, model: TreeModel, num_rows: int = 5
) -> DataFrame:
    """Return the ``prediction`` and ``label`` for the first ``num_rows`` claims, ordered by ID."""
    position = F.row_number().over(Window.orderBy(*ROW_KEY))
    preview_df = (
        labelled_df.orderBy(*ROW_KEY).limit(num_rows).withColumn("position", position)
    )
    return model.predict(preview_df, ["position", *ROW_KEY, LABEL_COLUMN]).select(
        "position",
        *ROW_KEY,
        F.col("score").alias("prediction"),
        F.col(LABEL_COLUMN).alias("label"),
    )


def build_review_queue(
    encoded_df: DataFrame,
    model: TreeModel,
    baseline: Baseline,
    threshold: float = DEFAULT_THRESHOLD,
    samples: int | None = None,
) -> DataFrame:
    """Return flagged rows with ``reasons``: the features with positive attribution, largest first.

    Scoring is much cheaper than explaining, so only rows above ``threshold`` are explained.
    """
    scored_df = model.score(encoded_df, list(map(quoted, encoded_df.columns)))
    attributions_df = explain(
        scored_df.filter(F.col("score") > threshold), model, baseline, ROW_KEY, samples
    )
    # Round off floating-point noise so that equal attributions tie and are sorted by name.
    sort_keys = F.zip_with(
        "attributions",
        F.lit(list(baseline)).cast("array<string>"),
        lambda value, name: F.struct(
            F.round(-value, 9).alias("negated"), name.alias("name")
        ),
    )
    positive_features = F.filter(
        F.sort_array(sort_keys), lambda feature: feature["negated"] < 0
    )
    return attributions_df.select(
        *ROW_KEY, "score", positive_features["name"].alias("reasons")
    )
