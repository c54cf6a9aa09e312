import gzip
import os
from codecs import BOM_UTF8
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.plans import warehouse
from footfall.schemas import EXT_FIELD, UNCHECKED_EVENT_FIELDS, Field
from footfall.sources.raw_files import stream_whole_files
from footfall.streaming.runner import BACKLOG, await_queries
from footfall.warehouse.jobs import load_and_report, open_warehouse
from footfall.warehouse.keyed import KeyedEventTable
from footfall.warehouse.loads import load_parquet
from footfall.warehouse.repair import QuarantineRepair
from footfall.warehouse.table import EventTable
from tests.support import brute_force
from tests.support.awkward import COLUMNS
from tests.support.events import crash_once, event, payload, assert_queries_crash
from tests.support.tables import assert_same_rows, make_df, load, collect_tuples


@pytest.fixture
def name():
    return warehouse.new_table_name()


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def make_events_df(spark, *rows):
    return make_df(spark, "behavior_events", list(rows))


def test_strict_load_matches_brute_force(spark, data_dir):
    expected = []
    for file in brute_force.raw_files(data_dir, ".json"):
        rows, faults = brute_force.strict_load(file["content"])
        outcome = {"status": "failed" if faults else "loaded", "rows_loaded": len(rows)}
        expected.append({"file_path": file["file_path"], **outcome, "faults": faults})
    assert_same_rows(warehouse.warehouse_json_load(spark, data_dir), expected)


def test_incremental_ledger_matches_brute_force(spark, data_dir):
    expected = []
    for file in brute_force.raw_files(data_dir, ".gz"):
        rows, rejected, bad_lines = brute_force.cleaning_load(file["content"])
        counts = {
            "rows_loaded": len(rows),
            "rows_rejected": rejected,
            "bad_lines": bad_lines,
        }
        expected.append({"file_path": file["file_path"], **counts})
    assert_same_rows(
        warehouse.archive_to_warehouse_incremental(spark, data_dir), expected
    )


def test_load_and_report_end_to_end(spark, data_dir, tmp_path, name, output):
    files, expected = load(data_dir, "raw_files"), []
    for file in files:
        path = tmp_path / "source" / file["file_path"]
        write_file(path, file["content"])
        load_fn = (
            brute_force.cleaning_load
            if path.suffix == ".gz"
            else brute_force.strict_load
        )
        expected += load_fn(file["content"])[0]
    report = load_and_report(spark, str(tmp_path / "source"), name, output, "all")

    error_counts = Counter(
        row["action"] for row in expected if row["error_msg"] == "[error]"
    )
    assert collect_tuples(report) == sorted(error_counts.items())
    loader = open_warehouse(spark, name, output)
    assert_same_rows(loader.table.read(), expected)
    ledger = collect_tuples(
        loader.ledger.read(), "rows_loaded", "rows_rejected", "bad_lines"
    )
    loaded, rejected, bad_lines = map(sum, zip(*ledger))
    assert (len(ledger), loaded) == (len(files), len(expected))
    assert loader.quarantine.read().count() == rejected + bad_lines


def test_strict_load_quarantines_invalid_records_with_reason(spark, name, output):
    valid = payload(event(1)).encode()
    # Synthetic invalid records, one per file.
    faults = {
        "bad_line": b"{cut",
        "invalid_utf8": valid.replace(b"pay", b"p\xffy"),
        "missing: user_id": payload(event(1, user_id=None)).encode(),
        "too_long: created_at": payload(event(1, created_at="é" * 17)).encode(),
    }
    files = [
        {"file_path": reason, "content": valid + b"\n" + raw}
        for reason, raw in faults.items()
    ]
    loader = open_warehouse(spark, name, output)
    loader.load_strictly(make_df(spark, "raw_files", files), "all")
    assert collect_tuples(loader.quarantine.read()) == [
        (reason, reason, raw) for reason, raw in faults.items()
    ]
    assert loader.table.read().isEmpty()


def test_ledger_records_loaded_failed_and_skipped_files(spark, tmp_path, name, output):
    valid = payload(event(1)).encode()
    for stem, content in (
        ("mark", BOM_UTF8 + valid + b"\n" + valid),
        ("ok", valid),
        ("_hidden", valid),
    ):
        for suffix in "json", "gz":
            write_file(tmp_path / "source" / "day" / f"{stem}.{suffix}", content)
    load_and_report(spark, str(tmp_path / "source"), name, output, "all")
    ledger = collect_tuples(open_warehouse(spark, name, output).ledger.read())
    assert [(Path(path).name, *rest) for path, *rest in ledger] == [
        ("_hidden.gz", "skipped", 0, 0, 0),
        ("_hidden.json", "skipped", 0, 0, 0),
        ("mark.gz", "loaded", 1, 0, 1),
        ("mark.json", "failed", 0, 0, 1),
        ("ok.gz", "loaded", 1, 0, 0),
        ("ok.json", "loaded", 1, 0, 0),
    ]


def test_repair_matches_brute_force(spark, data_dir):
    expected = []
    for file in brute_force.raw_files(data_dir, ".gz"):
        for raw in brute_force.split_file(file["content"])[0]:
            fields = brute_force.parse_object(
                brute_force.decode_with_replacement(raw)
            ).any_case
            values = {
                column: fields.get(key.lower())
                for column, key in brute_force.COLUMN_TO_JSON_NAME.items()
            }
            if all(values[column] is not None for column in COLUMNS):
                continue
            if values["created_at"] is None:
                values["created_at"] = fields.get("createdtime")
            for column, width in brute_force.COLUMN_WIDTHS.items():
                if (text := brute_force.as_text(values[column])) is not None:
                    values[column] = (
                        text.encode()[:width].decode(errors="ignore").rstrip(" ")
                    )
            outcome = "incomplete" if None in map(values.get, COLUMNS) else "recovered"
            expected.append(
                {"file_path": file["file_path"], "outcome": outcome, **values}
            )
    assert_same_rows(warehouse.warehouse_reject_repair_job(spark, data_dir), expected)


def test_repair_is_idempotent_across_crashes_and_reruns(
    spark, name, output, monkeypatch
):
    def load_batch(batch_id):
        repairable = payload(event(batch_id)).replace("createdAt", "CREATEDtime")
        content = (
            f"{repairable}{repairable}{payload(event(0, user_id=None))}\n{{cut".encode()
        )
        loader.load_cleaning(
            make_df(spark, "raw_files", [{"file_path": "f", "content": content}]),
            str(batch_id),
        )

    loader = open_warehouse(spark, name, output)
    load_batch(1)
    crash_once(monkeypatch, loader.quarantine)
    with pytest.raises(OSError, match="made-up crash"):
        QuarantineRepair(loader).repair()
    load_batch(2)
    assert QuarantineRepair(loader).repair().count() == 6
    load_batch(1)
    assert QuarantineRepair(loader).repair().count() == 0
    assert (
        collect_tuples(loader.table.read(), "event_id", "created_at")
        == [("e1", "noon")] * 2 + [("e2", "noon")] * 2
    )
    assert (
        collect_tuples(loader.quarantine.read(), "reason")
        == [("bad_line",)] * 2 + [("missing: user_id",)] * 2
    )


def test_merge_days_reprocesses_day_with_new_rows(spark, output):
    table = KeyedEventTable(spark, output)
    rows = [
        event(1),
        event(2),
        event(3, "new", event_id="e1"),
    ]
    for snapshot in rows[:1], [*rows, event(4, None)], [*rows, event(4, None)]:
        table.merge_days(make_events_df(spark, *snapshot))
    assert collect_tuples(table.events.read(), "event_id", "error_msg") == [
        ("e1", "new"),
        ("e2", ""),
    ]
    assert collect_tuples(table.quarantine.read(), "seq_no") == [(4,)]


def test_stream_loads_each_file_exactly_once(
    spark, tmp_path, name, output, restart, monkeypatch
):
    def start_stream(checkpoint):
        return loader.start(
            stream_whole_files(spark, str(source), "*.gz"), checkpoint, BACKLOG
        )

    source = tmp_path / "source"
    loader = open_warehouse(spark, name, output)
    content = payload(event(1)).encode() * 2
    write_file(source / "a" / "1.gz", content)
    crash_once(monkeypatch, loader.ledger)
    assert_queries_crash(start_stream(restart))
    write_file(source / "b" / "2.gz", content)
    write_file(source / "b" / "empty.gz", b"")
    # Simulate a file restored from a backup with its original modification time.
    os.utime(source / "b" / "2.gz", (1e9, 1e9))
    await_queries(start_stream(restart))
    await_queries(start_stream(f"{restart}-after-losing-the-first"))
    assert collect_tuples(loader.ledger.read(), "rows_loaded") == [(0,), (2,), (2,)]
    assert loader.table.read().count() == 4


def test_add_column_does_not_rewrite_data_files(spark, name, output):
    table = EventTable(spark, name, output)
    table.append(make_events_df(spark, event(1)), "first")
    mtimes = {path: path.stat().st_mtime for path in Path(output).rglob("*.parquet")}
    for _ in range(2):
        table.add_column(EXT_FIELD)
    assert mtimes == {
        path: path.stat().st_mtime for path in Path(output).rglob("*.parquet")
    }
    assert table.fields()[-1] == EXT_FIELD
    assert collect_tuples(spark.sql(f"SELECT event_id, ext FROM {name}")) == [
        ("e1", None)
    ]
    with pytest.raises(ValueError):
        table.add_column(Field("more", "more", 1, required=True))


@pytest.mark.parametrize("action, rule", [(None, "missing"), ("x" * 257, "too_long")])
def test_append_rejects_batch_with_constraint_violation(
    spark, name, output, action, rule
):
    table = EventTable(spark, name, output)
    with pytest.raises(Exception, match=f"{rule}: action"):
        table.append(make_events_df(spark, event(1), event(2, action=action)), "first")
    assert table.read().isEmpty()


def test_stored_rows_are_sorted_and_readable_under_new_table_name(spark, name, output):
    rows = [event(i, created_at=f"{i * 37 % 100:02}") for i in range(100)]
    EventTable(spark, name, output).append(make_events_df(spark, *rows), "first")
    for path in Path(output).rglob("*.parquet"):
        timestamps = pq.ParquetFile(path).read()["created_at"].to_pylist()
        assert timestamps == sorted(timestamps)
    assert EventTable(spark, f"{name}_again", output).read().count() == 100


def test_catalog_table_includes_batches_from_all_locations(spark, name, output):
    for i, location in enumerate([os.path.relpath(output), f"{output} elsewhere"]):
        EventTable(spark, name, location).append(
            make_events_df(spark, event(i)), str(i)
        )
    assert collect_tuples(spark.table(name), "event_id") == [("e0",), ("e1",)]


def test_load_parquet_maps_columns_by_position_per_file(spark, tmp_path, name, output):
    source = tmp_path / "the source"
    source.mkdir()
    for file_idx, column_names in enumerate([COLUMNS, COLUMNS[::-1], list("abcdefg")]):
        columns = [[f"{file_idx}.{col_idx}"] for col_idx in range(7)]
        pq.write_table(
            pa.table(columns, column_names), source / f"part [{file_idx}].parquet"
        )
    table = EventTable(spark, name, output, UNCHECKED_EVENT_FIELDS)
    load_parquet(table, str(source), "all")
    expected = [
        tuple(f"{file_idx}.{col_idx}" for col_idx in range(7)) for file_idx in range(3)
    ]
    assert collect_tuples(table.read()) == expected


@pytest.mark.parametrize("misfit", [[["x"]] * 6, [["x"]] * 8, [["x"]] * 6 + [[1]]])
def test_load_parquet_rejects_schema_mismatch(spark, tmp_path, name, output, misfit):
    (tmp_path / "source").mkdir()
    for stem, columns in ("a", [["x"]] * 7), ("b", misfit):
        column_names = [f"c{col_idx}" for col_idx in range(len(columns))]
        pq.write_table(
            pa.table(columns, column_names), tmp_path / "source" / f"{stem}.parquet"
        )
    table = EventTable(spark, name, output, UNCHECKED_EVENT_FIELDS)
    with pytest.raises(ValueError, match="b.parquet"):
        load_parquet(table, str(tmp_path / "source"), "all")
    assert table.read().isEmpty()


def test_keyed_merge_handles_replayed_out_of_order_and_failed_batches(
    spark, output, monkeypatch
):
    table = KeyedEventTable(spark, output)
    monday_df = make_events_df(
        spark, event(1, "old", event_id=""), event(2, "only"), event(3, None)
    )
    tuesday_df = make_events_df(
        spark, event(4, "new", event_id=""), event(5, "x" * 1025, event_id="")
    )
    crash_once(monkeypatch, table.events, "apply")
    with pytest.raises(OSError):
        table.merge(tuesday_df, "tuesday")
    for events_df, batch_id in (
        (tuesday_df, "tuesday"),
        (monday_df, "monday"),
        (monday_df, "monday"),
    ):
        table.merge(events_df, batch_id)
    assert collect_tuples(table.events.read(), "event_id", "error_msg") == [
        ("", "new"),
        ("e2", "only"),
    ]
    reasons = collect_tuples(table.quarantine.read(), "seq_no", "reason")
    assert reasons == [(3, "missing: error_msg"), (5, "too_long: error_msg")]
