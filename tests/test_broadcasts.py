"""Tables above the broadcast threshold must not be broadcast, even if a job reads only a subset."""

import pytest
from pyspark.sql import functions as F

from footfall.fraud.features import ROW_KEY, join_policyholders
from footfall.fraud.model import Leaf, TreeModel
from footfall.fraud.scoring import ClaimScorer
from footfall.session import session_setting
from footfall.sources.feeds import read_table, read_table_stream
from footfall.streaming.runner import BACKLOG, await_queries
from footfall.streaming.sending import make_simulated_sender
from footfall.tables.files import FileSystemClient
from tests.support.tables import collect_tuples, write_tables

POLICIES = range(300)


@pytest.fixture
def large_dir(spark, tmp_path):
    """Write one claim and holder per policy, in tables at least twice the broadcast threshold."""
    tables = {
        "claims": [
            {"claim_id": -policy_id, "policy_id": policy_id} for policy_id in POLICIES
        ],
        "policyholders": [
            {"holder_id": policy_id, "policy_id": policy_id} for policy_id in POLICIES
        ],
    }
    tables_dir = write_tables(tmp_path / "tables", tables)
    min_size = min(
        FileSystemClient(spark).size(f"{tables_dir}/{table}.parquet")
        for table in tables
    )
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", str(min_size // 2)
    ):
        yield tables_dir


def test_large_policyholders_table_is_not_broadcast_after_column_pruning(
    spark, large_dir, capsys
):
    claims_df, holders_df = (
        read_table(spark, large_dir, name) for name in ("claims", "policyholders")
    )
    joined_df = join_policyholders(claims_df, holders_df).select(*ROW_KEY)
    joined_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert sorted(collect_tuples(joined_df)) == sorted(
        (-policy_id, policy_id) for policy_id in POLICIES
    )


@pytest.fixture
def scorer(spark, large_dir, output, monkeypatch):
    """Return a scorer that scores every claim 0.5 and prints each output batch's query plan."""
    holders_df = read_table(spark, large_dir, "policyholders")
    job = ClaimScorer(TreeModel((Leaf(1, 0.0, ()),)), holders_df, output)
    original_append = job.predictions.append

    def explain_and_append(df, batch):
        df.explain()
        return original_append(df, batch)

    monkeypatch.setattr(job.predictions, "append", explain_and_append)
    return job


def assert_scored_without_a_broadcast(scorer, plan):
    assert "Join" in plan and "BroadcastExchange" not in plan
    expected = [(-policy_id, policy_id, 0.5, 0) for policy_id in POLICIES]
    assert sorted(collect_tuples(scorer.predictions.read())) == sorted(expected)


def test_large_batch_policy_ids_are_not_broadcast(spark, large_dir, scorer, capsys):
    scorer.score(read_table(spark, large_dir, "claims"), "all")
    assert_scored_without_a_broadcast(scorer, capsys.readouterr().out)


def test_streaming_backlog_policy_ids_are_not_broadcast(
    spark, large_dir, scorer, restart, capsys
):
    await_queries(
        scorer.start(read_table_stream(spark, large_dir, "claims"), restart, BACKLOG)
    )
    assert_scored_without_a_broadcast(scorer, capsys.readouterr().out)


def test_send_outcomes_are_joined_without_broadcast(spark, tmp_path, capsys):
    # Synthetic send outcomes; every other message has none.
    outcomes = [
        {"seq_no": seq_no, "attempt_no": attempt_no, "outcome": outcome}
        for seq_no in (0, 2)
        for attempt_no, outcome in ((1, "timeout"), (2, "ok"))
    ]
    tables_dir = write_tables(tmp_path, {"send_outcomes": outcomes})
    attempts_df = spark.range(4).select(
        F.col("id").alias("seq_no"), F.lit(2).alias("attempt_no")
    )
    result_df = make_simulated_sender(read_table(spark, tables_dir, "send_outcomes"))(
        attempts_df
    )
    assert collect_tuples(result_df) == [
        (0, 2, "ok"),
        (1, 2, None),
        (2, 2, "ok"),
        (3, 2, None),
    ]
    result_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
