import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall.session import get_shared_dir, create_local_df
from footfall.tables.alert_store import AlertStore
from footfall.tables.batches import BatchTable, KeyedTable
from footfall.tables.history import BatchHistory
from tests.support.events import event
from tests.support.tables import make_df, collect_tuples


def test_batch_append_is_idempotent(spark, output):
    table = BatchTable(spark, output, "id bigint, note string")
    assert collect_tuples(table.read()) == []
    assert table.append(spark.range(2), "first")
    assert not table.append(spark.range(5), "first")
    assert collect_tuples(table.read()) == [(0, None), (1, None)]
    assert spark.read.parquet(output).count() == 2


def test_failed_batch_leaves_table_unchanged(spark, output):
    table = BatchTable(spark, output, "id bigint")
    table.append(spark.range(1), "first")
    failing_expr = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.append(spark.range(100).select(failing_expr.alias("id")), "second")
    assert collect_tuples(table.read()) == [(0,)]
    assert table.append(spark.range(1, 2), "second")
    assert collect_tuples(table.read()) == [(0,), (1,)]


def test_partially_moved_batch_is_invisible_until_retry_completes(
    spark, output, monkeypatch
):
    def copy_one_file_then_fail(source, target):
        if target != table.folder("first"):
            return original_move(source, target)
        Path(target).mkdir()
        shutil.copy(next(Path(source).glob("part-*")), target)
        raise OSError("made-up crash")

    table = BatchTable(spark, output, "id bigint")
    original_move = table._files.move
    monkeypatch.setattr(table._files, "move", copy_one_file_then_fail)
    with pytest.raises(OSError, match="made-up crash"):
        table.append(spark.range(0, 4, 1, 4), "first")
    table = BatchTable(spark, output, "id bigint")
    assert not table.has("first") and collect_tuples(table.read()) == []
    table.append(spark.range(0, 4, 1, 4), "first")
    assert collect_tuples(table.read()) == [(0,), (1,), (2,), (3,)]


def test_compacting_small_batches_does_not_rewrite_large_base(spark, output):
    table = KeyedTable(
        spark, output, "id bigint", lambda df: df.distinct(), compact_after=3
    )
    table.apply(spark.range(200_000), "base")
    for batch_id in range(12):
        table.apply(spark.range(-batch_id - 1, 0, 1, 1), str(batch_id))
        assert (
            "generation=0/batch=base" in table.folders() and len(table.folders()) <= 4
        )
    assert table.read().count() == 200_012


def test_far_future_timestamp_does_not_force_full_history_scan(
    spark, output, monkeypatch
):
    history = BatchHistory(spark, output, "time timestamp", "time")
    scanned_batches = set()
    for batch_id, timestamp_us in enumerate([10**9, *range(1, 7)]):
        history.append(
            spark.range(1).select(
                F.timestamp_micros(F.lit(timestamp_us)).alias("time")
            ),
            batch_id,
            "s",
        )
    original_span = history.span
    monkeypatch.setattr(
        history,
        "span",
        lambda batch_id: scanned_batches.add(batch_id) or original_span(batch_id),
    )
    assert history.between(6, 10**9, through=6).count() == 2
    assert scanned_batches == {0, 5, 6}


def test_rejects_path_traversal_in_batch_names(spark, output):
    with pytest.raises(ValueError):
        BatchTable(spark, output, "id bigint").append(spark.range(1), "../elsewhere")


def test_compaction_preserves_rows_reader_snapshots_and_idempotency(spark, output):
    def open_table():
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("total").alias("total"))

        return KeyedTable(
            spark, output, "key string, total bigint", sum_by_key, compact_after=2
        )

    increment_df = create_local_df(spark, [("a", 1)], "key string, total bigint")
    writer, reader = open_table(), open_table()
    writer.apply(increment_df, "0")
    snapshot_df = writer.read()
    for batch_id in "1234":
        writer.apply(increment_df, batch_id)
    assert not open_table().apply(increment_df, "0")
    assert reader.changes().count() == 1
    assert collect_tuples(reader.read()) == [("a", 5)]
    assert collect_tuples(snapshot_df) == [("a", 1)]


def test_history_reads_only_batches_overlapping_time_range(spark, output):
    history = BatchHistory(spark, output, "time timestamp", "time")
    for batch_id, (start, end) in enumerate(
        [(0, 10), (10, 20), (0, 0), (3, 5), (20, 30)]
    ):
        batch_df = spark.range(start, end, 1, 1).select(
            F.timestamp_micros("id").alias("time")
        )
        history.append(batch_df, batch_id, "stream")
    assert history.last_number() == 4
    assert history.span(3).high_mark == 19
    recent_df = history.between(18, 21, through=4)
    assert (recent_df.count(), len(recent_df.inputFiles())) == (4, 2)
    assert history.between(4, 4, through=4).count() == 2
    assert history.between(4, 4, through=2).count() == 1
    with pytest.raises(ValueError, match="belongs to stream"):
        history.append(batch_df, 0, "another")


def test_inspected_alert_ignores_later_writes(spark, output):
    def upsert_events(batch_id, *events):
        store.upsert(make_df(spark, "behavior_events", list(events)), batch_id)

    store = AlertStore(spark, output)
    upsert_events("1", event(5, "first", event_id="a"), event(6, "first", event_id="b"))
    upsert_events("2", event(1, "stale", event_id="a"))
    keys_df = create_local_df(
        spark, [("a", "noon"), ("z", "noon")], "event_id string, created_at string"
    )
    store.mark_inspected(keys_df, "monday", "3")
    store.mark_inspected(keys_df, "tuesday", "4")
    upsert_events(
        "5", event(7, "second", event_id="a"), event(8, "second", event_id="b")
    )
    expected = [("a", "first", "monday"), ("b", "second", None)]
    assert (
        collect_tuples(store.read(), "event_id", "error_msg", "inspected_at")
        == expected
    )
    store.compact()
    assert (
        collect_tuples(store.read(), "event_id", "error_msg", "inspected_at")
        == expected
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///scratch"
