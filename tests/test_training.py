import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from footfall.fraud import training as fitting
from footfall.fraud.explain import explain, compute_feature_means
from footfall.fraud.features import FeatureEncoding, assemble_features
from footfall.fraud.matrices import TreeMatrices
from footfall.fraud.monitoring import FIRST_RUN_CHECK, DriftCheck, ModelRegistry
from footfall.fraud.release import compare_candidates, load_model, release_model
from footfall.fraud.splits import exact_split
from footfall.fraud.training import TrainingSettings
from footfall.plans import claims, training
from footfall.session import session_setting
from tests.support import brute_force
from tests.support.tables import collect_rows, collect_tuples

FAST_SETTINGS = TrainingSettings(max_rounds=2, max_depth=3)


@pytest.fixture(scope="module")
def sizes(sample_dir):
    return brute_force.split_sizes(len(brute_force.load_labelled_claims(sample_dir)))


@pytest.fixture
def toy(spark):
    """Build a toy dataset where fraud depends on a noisy ``a + b`` and on whether ``c`` is null."""
    df = spark.range(0, 2000, 1, 2).select(
        F.col("id").alias("claim_id"),
        F.round(F.rand(1), 1).alias("a"),
        F.rand(2).alias("b"),
        F.when(F.rand(3) < 0.8, F.randn(4)).alias("c"),
    )
    is_fraud = (F.col("a") + F.col("b") + F.randn(5) / 4 > 1.4) | F.col("c").isNull()
    return df.withColumn("fraud", is_fraud.cast("int"))


def test_converted_model_scores_match_mllib(toy):
    df = toy.withColumn(
        "features", array_to_vector(assemble_features("abc", fitting._MISSING_SENTINEL))
    )
    mllib_model = GBTClassifier(
        labelCol="fraud", maxIter=3, maxDepth=4, stepSize=0.5
    ).fit(df)
    df = mllib_model.transform(df).withColumn(
        "expected", vector_to_array("probability")[1]
    )
    for expected, score in collect_tuples(
        fitting.from_mllib(mllib_model, "abc").score(df, ["expected"])
    ):
        assert score == pytest.approx(expected, abs=1e-12)


def test_first_trees_are_independent_of_partitioning_and_max_rounds(toy):
    longer_model = fitting.fit(
        toy.repartition(5), list("abc"), replace(FAST_SETTINGS, max_rounds=4)
    )
    assert longer_model.first_trees(2) == fitting.fit(toy, list("abc"), FAST_SETTINGS)


def test_trees_are_independent_of_cluster_size(spark, monkeypatch):
    df = spark.range(0, 70_000, 1, 2).selectExpr(
        "rand(1) AS a", "int(a > rand(2)) AS fraud"
    )
    models = []
    for cores in 2, 5:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with session_setting(spark, "spark.sql.shuffle.partitions", str(cores)):
            models.append(
                fitting.fit(
                    df.repartition(cores), ["a"], replace(FAST_SETTINGS, max_rounds=1)
                )
            )
    assert models[0] == models[1]


def test_cross_validation_stops_early_after_patience_rounds(toy):
    settings = TrainingSettings(
        max_rounds=12, max_depth=4, learning_rate=1.0, patience=2
    )
    scores = fitting.cross_validate(toy, list("abc"), settings)
    assert len(scores) == fitting.find_best_round(scores) + 2 < 12


def test_single_class_or_empty_input_yields_constant_model(toy):
    for df in toy.where("fraud = 0"), toy.where("false"):
        model = fitting.fit_cross_validated(df, list("abc"), FAST_SETTINGS)
        assert (model.trees, model.features) == (1, [])


def test_duplicate_rows_count_as_separate_samples(spark):
    df = spark.range(40_000).selectExpr(
        "id % 2 AS a", "int(id % 20 = 0 OR id % 4 = 1) AS fraud"
    )
    assert (
        fitting._prepare_training_data(df, ["a"], FAST_SETTINGS)
        .select("lot")
        .distinct()
        .count()
        == 40_000
    )
    model = fitting.fit_cross_validated(df, ["a"], FAST_SETTINGS)
    [(_, low_risk_score), (_, high_risk_score)] = collect_tuples(
        model.score(df, ["a"]).distinct()
    )
    assert low_risk_score < 0.2 and high_risk_score == pytest.approx(0.5, abs=0.05)


def test_training_treats_infinity_as_large_value(toy):
    df = toy.withColumn("a", (F.col("fraud") - 0.5) * float("inf"))
    scored_df = fitting.fit(df, ["a"], FAST_SETTINGS).score(df, ["fraud"])
    assert brute_force.auc(*zip(*collect_tuples(scored_df))) == 1


def test_saves_best_candidate_and_prefers_first_on_tie(spark, toy, output):
    candidates = {
        "stump": TrainingSettings(max_rounds=1, max_depth=1),
        "deeper": FAST_SETTINGS,
        "same": FAST_SETTINGS,
    }
    split_df = exact_split(toy, ["claim_id"])
    results = compare_candidates(
        split_df, FeatureEncoding.learn(toy), output, candidates
    )
    assert [(result.train_rows, result.chosen) for result in results] == [
        (1620, False),
        (1620, True),
        (1620, False),
    ]
    scored_df = load_model(spark, output).score(
        split_df.where("split = 'test'"), ["fraud"]
    )
    assert brute_force.auc(*zip(*collect_tuples(scored_df))) == pytest.approx(
        results[1].test_auc
    )


def test_holdout_scores_meet_auc_threshold(spark, sample_dir, sizes):
    rows = collect_rows(training.fraud_holdout_scores(spark, sample_dir))
    unlabelled_count = len(brute_force.joined_claims(sample_dir)) - sum(sizes.values())
    assert Counter(row["split"] for row in rows) == {
        **sizes,
        "unlabelled": unlabelled_count,
    }
    assert all(0 <= row["score"] <= 1 for row in rows)
    test_predictions = [
        (row["fraud"], row["score"]) for row in rows if row["split"] == "test"
    ]
    assert brute_force.auc(*zip(*test_predictions)) >= 0.8


def test_training_job_reports_train_and_validation_metrics(spark, sample_dir, sizes):
    rows = collect_rows(training.fraud_train_job(spark, sample_dir))
    assert [row["split"] for row in rows] == ["train", "validation"]
    for row in rows:
        assert row["row_count"] == sizes[row["split"]]
        assert 1 <= row["rounds"] <= 5 and row["auc"] >= 0.8


def test_cross_validation_selects_earliest_best_round(spark, sample_dir, sizes):
    rows = collect_rows(training.fraud_cv_rounds(spark, sample_dir))
    assert [row["round_no"] for row in rows] == list(range(1, len(rows) + 1))
    [chosen_round] = [row for row in rows if row["chosen"]]
    assert chosen_round == max(rows, key=lambda row: row["auc_mean"])
    assert (
        chosen_round["auc_mean"] >= 0.8 and chosen_round["train_rows"] == sizes["train"]
    )


def test_both_challengers_meet_auc_threshold(spark, sample_dir):
    rows = collect_rows(training.fraud_challenger_compare(spark, sample_dir))
    assert [row["candidate"] for row in rows] == ["release", "default"]
    assert all(min(row["validation_auc"], row["test_auc"]) >= 0.8 for row in rows)
    assert [row for row in rows if row["chosen"]] == [
        max(rows, key=lambda r: r["validation_auc"])
    ]


def test_sampled_attributions_cover_every_train_row(spark, sample_dir, sizes):
    pdf = training.fraud_sampled_attributions(spark, sample_dir).toArrow().to_pandas()
    grouped = pdf.groupby(["claim_id", "holder_id"], dropna=False)
    assert len(grouped) == sizes["train"]
    assert set(grouped.size()) == {pdf.feature.nunique()}
    additivity_errors = grouped.attribution.sum() - (
        grouped.score.first() - grouped.base_score.first()
    )
    assert additivity_errors.abs().max() < 1e-6
    assert "claim_amount" in pdf.attribution.abs().groupby(pdf.feature).mean().nlargest(
        3
    )


def test_model_is_registered_only_if_auc_gate_and_drift_checks_pass(
    spark, sample_dir, output
):
    joined_df = claims.load_joined_claims(spark, sample_dir)
    registry = ModelRegistry(spark, f"{output}/registry")
    first_run_checks = {
        "bias_check": FIRST_RUN_CHECK,
        "importance_check": FIRST_RUN_CHECK,
    }

    with pytest.raises(LookupError, match="baseline"):
        release_model(joined_df, f"{output}/0", registry, FAST_SETTINGS)
    assert not Path(output, "0").exists()

    low_auc_result = release_model(
        joined_df,
        f"{output}/1",
        registry,
        FAST_SETTINGS,
        **first_run_checks,
        min_auc=0.99,
    )
    assert low_auc_result[4:] == (False, None, None)
    assert not Path(registry.path).exists()

    passing_result = release_model(
        joined_df, f"{output}/2", registry, FAST_SETTINGS, **first_run_checks
    )
    entry = registry.latest("model")
    assert (
        passing_result.released
        and entry["metrics"]["test_auc"]
        == passing_result.test_auc
        == low_auc_result.test_auc
    )
    assert all(Path(path).exists() for path in entry["baselines"].values())
    metrics = json.loads(Path(entry["model"], "metrics.json").read_text())
    assert (
        metrics["hyperparameters"]["rounds"] == load_model(spark, entry["model"]).trees
    )

    registry_paths = sorted(Path(registry.path).rglob("*"))
    rebaseline_check = DriftCheck(register_baseline=True)
    for run_id in "34":
        deeper_settings = replace(FAST_SETTINGS, max_depth=5)
        drifted_result = release_model(
            joined_df,
            f"{output}/{run_id}",
            registry,
            deeper_settings,
            rebaseline_check,
            rebaseline_check,
        )
        assert drifted_result.test_auc >= 0.7 and not drifted_result.released
        assert sorted(Path(registry.path).rglob("*")) == registry_paths


def test_sampled_attributions_approximate_reference_shapley_values(spark, sample_dir):
    labelled_df = claims.load_joined_claims(spark, sample_dir).where("fraud IN (0, 1)")
    encoding = FeatureEncoding.learn(labelled_df)
    encoded_df = encoding.encode(labelled_df, ["claim_id", "fraud"])
    model = fitting.fit(encoded_df, encoding.names)
    baseline = compute_feature_means(encoded_df, model.features)
    sample_df = (
        encoded_df.orderBy("claim_id")
        .limit(40)
        .withColumn("values", assemble_features(model.features))
    )
    explanations = collect_rows(
        explain(sample_df, model, baseline, ["values"], samples=100)
    )

    # Estimate Shapley values independently by scoring every coalition along 400 random permutations.
    num_features = len(baseline)
    trees = TreeMatrices(model, model.features)
    feature_ranks = np.random.default_rng(0).random((400, num_features)).argsort()
    coalition_mask = feature_ranks[:, None, :] < np.arange(num_features + 1)[:, None]
    expected = []
    for row in explanations:
        masked_inputs = np.where(
            coalition_mask, row["values"], list(baseline.values())
        ).reshape(-1, num_features)
        scores = 1 / (
            1 + np.exp(-trees.staged_margins(masked_inputs, model.trees)[:, -1])
        )
        expected.append(
            np.take_along_axis(np.diff(scores.reshape(400, -1)), feature_ranks, 1).mean(
                axis=0
            )
        )
    mean_abs_error = np.abs(
        np.array([row["attributions"] for row in explanations]) - expected
    ).mean()
    assert num_features > 12 and mean_abs_error < 0.35 * np.abs(expected).mean()
