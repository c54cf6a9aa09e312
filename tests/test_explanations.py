import json
import random
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.fraud.explain import explain
from footfall.fraud.metrics import DEFAULT_FACET, compute_bias_metrics, roc_auc
from footfall.fraud.model import SplitCondition, Leaf, TreeModel
from footfall.fraud.monitoring import FIRST_RUN_CHECK, DriftCheck, ModelRegistry
from footfall.fraud.reports import passes_quality_gate, run_drift_checks
from footfall.fraud.stability import compute_input_drift
from footfall.plans import saved_model
from footfall.session import create_local_df
from tests.support import brute_force
from tests.support.awkward import MODEL_LEAVES
from tests.support.brute_force import feature, mean
from tests.support.tables import assert_same_rows, collect_rows, collect_tuples

FEATURES = sorted(
    {condition["feature"] for leaf in MODEL_LEAVES for condition in leaf["tests"]}
)


def extract_features(row):
    return {name: feature(row, name) for name in FEATURES}


def compute_feature_means(rows):
    return {name: mean(feature(row, name) for row in rows) for name in FEATURES}


def compute_attributions(rows, baseline):
    @cache
    def compute_shapley_values(features):
        return brute_force.shapley(MODEL_LEAVES, dict(features), baseline)

    return [
        compute_shapley_values(tuple(extract_features(row).items())) for row in rows
    ]


def compute_feature_importance(attributions):
    return {
        name: mean(abs(values[name]) for values in attributions) for name in FEATURES
    }


def test_attributions_and_importance_match_brute_force_shapley(
    spark, awkward_dir, output
):
    rows = brute_force.joined_claims(awkward_dir)
    baseline = compute_feature_means(rows)
    attributions = compute_attributions(rows, baseline)
    expected = [
        {"claim_id": row["claim_id"], "holder_id": row["holder_id"]}
        | {"feature": name, "attribution": value}
        for row, values in zip(rows, attributions)
        for name, value in values.items()
    ]
    assert_same_rows(saved_model.fraud_row_attributions(spark, awkward_dir), expected)

    importance = compute_feature_importance(attributions)
    expected = [
        {"feature": name, "baseline": baseline[name], "importance": importance[name]}
        for name in FEATURES
    ]
    assert_same_rows(
        saved_model.fraud_explain_job(spark, awkward_dir, output), expected
    )
    assert ModelRegistry(spark, output).latest("importance")[
        "metrics"
    ] == pytest.approx(importance)


def test_review_queue_matches_brute_force(spark, awkward_dir):
    joined = brute_force.joined_claims(awkward_dir)
    expected = []
    unlabelled = [row for row in joined if row["fraud"] not in (0, 1)]
    for row, values in zip(
        unlabelled, compute_attributions(unlabelled, compute_feature_means(joined))
    ):
        score = brute_force.score(MODEL_LEAVES, extract_features(row))
        ranked = sorted((round(-value, 9), name) for name, value in values.items())
        if score > 0.5:
            reasons = [name for negated_value, name in ranked if negated_value < 0]
            key = {"claim_id": row["claim_id"], "holder_id": row["holder_id"]}
            expected.append(key | {"score": score, "reasons": reasons})
    assert expected
    assert_same_rows(saved_model.fraud_review_queue(spark, awkward_dir), expected)


def test_input_drift_flags_only_shifted_column(spark):
    is_new = F.col("claim_id") % 2 == 1
    df = spark.range(4000).toDF("claim_id").withColumn("steady", F.rand(1) * 100)
    df = df.withColumn("shifted", F.when(is_new, 2).otherwise(1) * F.col("steady"))
    drift = collect_tuples(compute_input_drift(df, is_new), "column_name", "drifted")
    assert drift == [("shifted", True), ("steady", False)]
    assert collect_tuples(compute_input_drift(df.filter(is_new), is_new), "psi") == [
        (None,),
        (None,),
    ]


def test_drift_matches_brute_force(spark, awkward_dir):
    def compute_metrics(rows):
        favourable_rates = [
            mean(
                brute_force.score(MODEL_LEAVES, extract_features(row)) <= 0.5
                for row in rows
                if feature(row, DEFAULT_FACET) == facet_value
            )
            for facet_value in (0, 1)
        ]
        return {
            "dppl": favourable_rates[0] - favourable_rates[1]
        } | compute_feature_importance(
            compute_attributions(rows, compute_feature_means(old_rows))
        )

    joined = brute_force.joined_claims(awkward_dir)
    old_rows = [row for row in joined if row["incident_month"] in range(1, 7)]
    new_rows = [row for row in joined if row["incident_month"] in range(7, 13)]
    old_metrics = compute_metrics(old_rows)
    new_metrics = compute_metrics(new_rows)
    expected = [
        {"metric": name, "old_value": old_metrics[name], "new_value": new_metrics[name]}
        | {"drifted": abs(new_metrics[name] - old_metrics[name]) > 0.005}
        for name in old_metrics
    ]
    assert_same_rows(saved_model.fraud_drift_check(spark, awkward_dir), expected)


def test_drift_checks_can_be_skipped_and_baselines_replaced(spark, output):
    model = TreeModel(
        (Leaf(1, 2.0, (SplitCondition(DEFAULT_FACET, 0.5, None, False),)),)
    )
    registry = ModelRegistry(spark, f"{output}/registry")

    def find_violations(run_name, facet_count, check, samples=None):
        df = create_local_df(
            spark, [(int(i < facet_count),) for i in range(10)], f"{DEFAULT_FACET} int"
        )
        run_drift_checks(
            df,
            model,
            model.features,
            registry,
            f"{output}/{run_name}",
            check,
            check,
            None,
            samples,
        )
        violations = json.loads(Path(output, run_name, "violations.json").read_text())
        return [violation["metric"] for violation in violations]

    with pytest.raises(LookupError):
        find_violations("without_baseline", 1, DriftCheck())
    assert find_violations("first", 1, FIRST_RUN_CHECK) == []
    assert find_violations("skipped", 4, DriftCheck(skip=True)) == []
    assert find_violations("drifted", 4, DriftCheck(register_baseline=True)) == [
        DEFAULT_FACET
    ]
    assert find_violations("accepted", 4, DriftCheck()) == []
    with pytest.raises(ValueError, match="exact"):
        find_violations("other_method", 4, DriftCheck(), samples=100)


def test_sampled_attributions_are_additive_and_approximate_exact_values(spark):
    rng = random.Random(4)
    feature_names = [f"x{i}" for i in range(12)]
    leaves = []
    for _ in range(40):
        conditions = [
            SplitCondition(name, rng.random(), None, False)
            for name in rng.sample(feature_names, 2)
        ]
        leaves.append(Leaf(1, rng.uniform(-0.5, 0.5), tuple(conditions)))
    model = TreeModel(tuple(leaves))
    baseline = dict.fromkeys([*feature_names, "unused"], 0.5)
    values = [[rng.random() for _ in baseline] for _ in range(200)]
    df = create_local_df(
        spark, values, ", ".join(f"{name} double" for name in baseline)
    )

    exact = collect_rows(explain(df, model, baseline))
    sampled = collect_rows(explain(df, model, baseline, samples=100))
    for row in sampled:
        score_delta = row["score"] - row["base_score"]
        assert sum(row["attributions"]) == pytest.approx(score_delta, abs=1e-12)
        assert row["attributions"][-1] == 0
    pairs = [
        pair
        for exact_row, sampled_row in zip(exact, sampled)
        for pair in zip(exact_row["attributions"], sampled_row["attributions"])
    ]
    assert mean(abs(expected - estimate) for expected, estimate in pairs) < 0.1 * mean(
        abs(p[0]) for p in pairs
    )


def test_auc_gives_ties_half_credit_within_and_across_buckets(spark):
    rng = random.Random(5)
    scores = [
        rng.choice([0.0, 1.0, rng.random(), rng.randrange(9) * 1e-9])
        for _ in range(600)
    ]
    labels = [int(rng.random() < 0.2 + score / 2) for score in scores]
    scored_df = create_local_df(
        spark, list(zip(labels, scores)), "fraud int, score double"
    )
    expected = (
        600,
        sum(labels),
        pytest.approx(brute_force.auc(labels, scores), abs=1e-15),
    )
    assert roc_auc(scored_df).first() == expected
    assert (
        roc_auc(scored_df.groupBy("fraud", "score").count(), weight="count").first()
        == expected
    )
    assert roc_auc(scored_df.filter("fraud = 1")).first().auc is None


def test_bias_is_difference_in_favourable_prediction_rates(spark):
    rows = [(0, 0.1), (0, 0.2), (0, 0.5), (0, 0.9), (1, 0.5), (1, 0.51)]
    scored_df = create_local_df(spark, rows, f"{DEFAULT_FACET} int, score double")
    assert compute_bias_metrics(scored_df).first() == (2, 4, 0.5, 0.75, 0.25)
    assert compute_bias_metrics(scored_df.filter(f"{DEFAULT_FACET} = 0")).first() == (
        0,
        4,
        None,
        0.75,
        None,
    )


@pytest.mark.parametrize("auc, passes", [(0.7, True), (0.699, False), (None, False)])
def test_quality_gate_enforces_minimum_auc(auc, passes):
    assert (
        passes_quality_gate({"classification_metrics": {"roc_auc": {"value": auc}}})
        is passes
    )
