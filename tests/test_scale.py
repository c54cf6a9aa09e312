"""Test query plan properties that matter on a cluster, such as pushdown, shuffles and skew."""

import gzip
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.operators.alerts import classify_deliveries
from footfall.operators.events import abnormal_events, parse_events
from footfall.operators.keys import (
    null_safe_join,
    prefilter_by_keys,
    salted_join,
    with_group_totals,
)
from footfall.operators.salting import salted_left_join, repartition_with_salt
from footfall.plans import (
    alerts,
    bursts,
    claims,
    claims_sql,
    events,
    reports,
    saved_model,
    ticks,
)
from footfall.session import session_setting
from footfall.sources import raw_files
from footfall.sources.feeds import read_table
from tests.support.tables import assert_same_rows, run_sql, collect_tuples


@pytest.fixture
def without_broadcasts(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def make_skewed_df(spark, num_rows, id_column, hot_key):
    """Build a DataFrame keyed by row ID, with every third row assigned ``hot_key`` instead."""
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    return spark.range(0, num_rows, 1, 8).select(
        key.alias("key"), F.col("id").alias(id_column)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    abnormal_plan = get_query_plan(alerts.abnormal_events(spark, sample_dir), capsys)
    assert (
        "StringContains(error_msg,[PANIC])" in abnormal_plan
        and "Exchange" not in abnormal_plan
    )
    errors_plan = get_query_plan(reports.errors_by_action(spark, sample_dir), capsys)
    assert "EqualTo(error_msg,[error])" in errors_plan
    assert "ReadSchema: struct<action:string,error_msg:string>" in errors_plan


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (events.event_time_parse, 0),
        (events.ingest_outcome_report, 1),
        (alerts.delivery_decode, 0),
        (bursts.burst_event_details, 1),
        (reports.action_health_hourly, 2),
        (reports.user_sessions, 2),
        (reports.alert_lead_up, 3),
        (reports.action_funnel, 4),
        (reports.top_error_users, 2),
        (reports.approx_affected_users, 2),
        (reports.payload_field_profile, 1),
        (reports.user_retention, 4),
        (reports.error_rate_spikes, 2),
        (claims.claims_split, 0),
        (saved_model.fraud_prediction_preview, 0),
        (saved_model.fraud_auc_by_segment, 3),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(
    spark, awkward_dir, capsys, query, shuffles
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_query_plan(query(spark, awkward_dir), capsys), re.M
    )
    assert not [
        name
        for name in operators
        if re.search("Python|Arrow|Cartesian|NestedLoop", name)
    ]
    assert operators.count("Exchange") == shuffles


def test_filter_does_not_reparse_payload(spark, sample_dir, capsys):
    parsed_df = parse_events(read_table(spark, sample_dir, "event_records"))
    assert get_query_plan(abnormal_events(parsed_df), capsys).count("from_json") == 1


def test_join_with_aggregate_uses_aqe_skew_handling(spark, without_broadcasts, capsys):
    df = make_skewed_df(spark, 90_000, "number", -1).withColumn(
        "noise", F.md5(F.hex("number"))
    )
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.max("noise"), F.max("count")
    )
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize("hot_left, hot_right", [(1, 2), (None, -1), (-1, None)])
def test_salting_preserves_rows_and_balances_partitions(
    spark, without_broadcasts, hot_left, hot_right
):
    left_df = make_skewed_df(spark, 9000, "a", hot_left)
    right_df = make_skewed_df(spark, 6000, "b", hot_right)
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        salted_df = salted_left_join(left_df, right_df, "key", "a", "b")
        partition_sizes = [
            size
            for _, size in collect_tuples(
                salted_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)
    assert collect_tuples(salted_df) == collect_tuples(
        null_safe_join(left_df, right_df, ["key"], "left")
    )


def test_salting_handles_small_hot_key_among_64_bit_keys(spark, without_broadcasts):
    key = F.when(F.col("id") % 3 == 0, F.col("id") + 2**40).otherwise(101).alias("key")
    left_df = spark.range(90).select(key, F.col("id").alias("a"))
    right_df = spark.range(30).select(key, F.col("id").alias("b"))
    salted_df = salted_left_join(left_df, right_df, "key", "a", "b")
    assert collect_tuples(salted_df) == collect_tuples(
        null_safe_join(left_df, right_df, ["key"], "left")
    )
    assert collect_tuples(repartition_with_salt(left_df, "key")) == collect_tuples(
        left_df
    )


@pytest.mark.parametrize("hot", [-1, None])
def test_partitions_hold_under_ten_percent_of_rows_despite_hot_key(
    spark, without_broadcasts, hot
):
    df = make_skewed_df(spark, 9000, "number", hot).repartition(40, "number")
    key_counts_df = df.groupBy("key").count()
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        joined_df = salted_join(df, key_counts_df, ["key"], ["number"], "left")
        totals_df = with_group_totals(
            df, ["key"], [F.count("*").alias("count")], ["number"]
        )
        for salted_df in (
            joined_df,
            totals_df,
            repartition_with_salt(df.drop("number"), "key"),
        ):
            partition_sizes = Counter(
                collect_tuples(
                    salted_df.select("*", F.spark_partition_id().alias("task")), "task"
                )
            )
            assert (
                max(partition_sizes.values()) < 900 and partition_sizes.total() == 9000
            )
    assert (
        collect_tuples(joined_df)
        == collect_tuples(totals_df)
        == collect_tuples(null_safe_join(df, key_counts_df, ["key"]))
    )


@pytest.mark.parametrize(
    "query", [alerts.alert_groups, alerts.delivery_batch_abort, ticks.late_tick_audit]
)
def test_salted_joins_match_broadcast_joins(spark, awkward_dir, query):
    expected = collect_tuples(query(spark, awkward_dir))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert collect_tuples(query(spark, awkward_dir)) == expected


def test_claims_join_matches_sql_without_broadcast(
    spark, awkward_dir, without_broadcasts
):
    with session_setting(spark, "spark.sql.shuffle.partitions", "64"):
        joined_df = claims.claims_customer_join(spark, awkward_dir)
    assert_same_rows(joined_df, run_sql(awkward_dir, claims_sql.CLAIMS_WITH_HOLDERS))


def test_small_batch_prefilters_large_table_without_shuffle(spark, capsys):
    table_df = make_skewed_df(spark, 9000, "number", None)
    keys_df = make_skewed_df(spark, 3, "number", None)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        filtered_df = prefilter_by_keys(table_df, keys_df.select("key"))
        assert "hashpartitioning" not in get_query_plan(filtered_df, capsys)
        assert prefilter_by_keys(table_df, table_df.select("key")) is table_df
    assert collect_tuples(filtered_df.groupBy("key").count()) == [
        (None, 3000),
        (1, 1),
        (2, 1),
    ]


def test_large_delivery_batch_keys_are_not_broadcast(spark, tmp_path, capsys):
    # Synthetic deliveries; every second one matches an inspected alert.
    keys_df = spark.range(0, 8000, 1, 1).selectExpr(
        "id", "md5(hex(id)) event_id", "'t' created_at"
    )
    payload_expr = "binary(to_json(named_struct('eventId', event_id, 'createdAt', created_at))) payload"
    keys_df.filter("id < 1000").selectExpr("id seq_no", payload_expr).write.parquet(
        f"{tmp_path}/batch"
    )
    keys_df.filter("id % 2 = 0").drop("id").write.parquet(f"{tmp_path}/inspected")
    batch_bytes = sum(file.stat().st_size for file in tmp_path.glob("batch/*.parquet"))
    batch_df, inspected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("batch", "inspected")
    )
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", str(batch_bytes // 2)
    ):
        classified_df = classify_deliveries(batch_df, inspected_df)
        assert "BroadcastExchange" not in get_query_plan(classified_df, capsys)
        assert collect_tuples(classified_df.groupBy("reason").count()) == [
            ("inspected", 500),
            ("stored", 500),
        ]


def test_only_large_gzip_files_are_repartitioned(spark, tmp_path, monkeypatch):
    for name, line_count in ("large", 4000), ("small", 20):
        content = "\n".join(f"{name} {i}" for i in range(line_count))
        (tmp_path / f"{name}.gz").write_bytes(gzip.compress(content.encode()))
    monkeypatch.setattr(raw_files, "_TASK_BYTES", 1000)
    lines_df = raw_files.read_file_lines(spark, str(tmp_path), "*.gz").select(
        F.col("content").cast("string").substr(1, 5).alias("file"),
        F.spark_partition_id().alias("task"),
    )
    file_stats_df = (
        lines_df.filter("file <> ''")
        .groupBy("file")
        .agg(F.count("*"), F.count_distinct("task"))
    )
    assert collect_tuples(file_stats_df) == [("large", 4000, 8), ("small", 20, 1)]
