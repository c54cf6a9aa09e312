import bz2
import gzip
from collections import Counter
from pathlib import Path

from footfall.plans import events
from footfall.sources.feeds import read_table
from footfall.sources.raw_files import read_whole_files
from footfall.streaming.archive import Archiver, ArchiveReplay, BufferingArchiver
from footfall.streaming.runner import BACKLOG, await_queries
from footfall.tables.archive import CompactedArchive
from tests.support import brute_force
from tests.support.events import crash_once, record, assert_queries_crash
from tests.support.tables import (
    assert_same_rows,
    at,
    make_df,
    load,
    collect_rows,
    collect_tuples,
)


def test_archiver_writes_hourly_partitions_across_restarts(
    spark, feed, output, restart
):
    source = feed("event_records")
    for rows in [record(1, payload=" a ")], [record(2, seconds=-1, payload="b\nc")]:
        job = Archiver(spark, output)
        await_queries(job.start(source.deliver(rows), restart, BACKLOG))
    contents_by_partition = {
        str(path.parent.relative_to(output)): gzip.decompress(path.read_bytes())
        for path in Path(output).rglob("*.gz")
    }
    assert contents_by_partition == {
        "raw/year=2024/month=02/day=29/hour=00": b" a \n",
        "raw/year=2024/month=02/day=28/hour=23": b"b\nc\n",
    }
    assert collect_tuples(job.lines()) == [
        (at(-3600), "b"),
        (at(-3600), "c"),
        (at(0), " a "),
    ]


def test_archiver_uses_configured_codec(spark, feed, output, restart):
    stream = feed("event_records").deliver([record(1, payload="a")])
    await_queries(
        Archiver(spark, output, codec="bzip2").start(stream, restart, BACKLOG)
    )
    assert [
        bz2.decompress(path.read_bytes()) for path in Path(output).rglob("*.bz2")
    ] == [b"a\n"]


def test_unbuffered_archiver_rolls_files_by_size(spark, feed, output, restart):
    rows = [
        record(seq_no, payload="x" * size)
        for seq_no, size in enumerate([1, 1, 5, 3, 7, 1])
    ]
    job = Archiver(spark, output, max_bytes=10)
    await_queries(job.start(feed("event_records").deliver(rows), restart, BACKLOG))
    contents = sorted(
        gzip.decompress(path.read_bytes()) for path in Path(output).rglob("*.gz")
    )
    assert contents == [b"x\n", b"x\nx\nxxxxx\n", b"xxx\nxxxxxxx\n"]


def test_uncommitted_batch_is_not_read_and_is_retried(
    spark, feed, output, restart, monkeypatch
):
    def move_or_fail(source, target):
        if "hour=02" in target:
            raise OSError("made-up crash")
        original_move(source, target)

    source = feed("event_records")
    job = Archiver(spark, output)
    rows = [record(hour, seconds=3600 * hour, payload=str(hour)) for hour in range(3)]
    await_queries(job.start(source.deliver(rows[:1]), restart, BACKLOG))
    [committed_file] = Path(output).rglob("*.gz")
    original_mtime = committed_file.stat().st_mtime_ns
    original_move = job._files.move
    monkeypatch.setattr(job._files, "move", move_or_fail)
    assert_queries_crash(job.start(source.deliver(rows[1:]), restart, BACKLOG))
    assert len(list(Path(job.path).glob("year=*/*/*/*/*.gz"))) == 2
    assert collect_tuples(job.lines(), "line") == [("0",)]

    await_queries(Archiver(spark, output).start(source.stream(), restart, BACKLOG))
    assert collect_tuples(job.lines(), "line") == [("0",), ("1",), ("2",)]
    assert (
        spark.read.text(job.path).count() == 3
        and committed_file.stat().st_mtime_ns == original_mtime
    )


def test_files_roll_by_size_or_age_whichever_comes_first(spark, feed, output, restart):
    offsets = [0, 1, 2, 3, 59.999, 60]
    rows = [
        record(seq_no, seconds=offset, payload=f"{seq_no:03}")
        for seq_no, offset in enumerate(offsets)
    ]
    job = BufferingArchiver(spark, output, max_bytes=12)
    await_queries(
        job.start(feed("event_records").deliver(rows[::-1]), restart, BACKLOG)
    )
    contents = sorted(
        gzip.decompress(path.read_bytes()) for path in Path(output).rglob("*.gz")
    )
    assert contents == [b"000\n001\n002\n", b"003\n004\n", b"005\n"]


def test_traffic_spike_is_archived_exactly_once_after_crash(
    spark, feed, output, restart, monkeypatch
):
    source = feed("event_records")
    job = BufferingArchiver(spark, output, max_bytes=40)
    rows = [record(seq_no, payload=f"{seq_no:03}") for seq_no in range(400)]
    crash_once(monkeypatch, job._files, "matching")
    assert_queries_crash(job.start(source.deliver(rows[:300]), restart, BACKLOG))
    await_queries(job.start(source.deliver(rows[300:]), restart, BACKLOG))
    assert collect_tuples(job.lines(), "line") == [(row["payload"],) for row in rows]
    sizes = [file["raw_bytes"] for file in collect_rows(job.files())]
    assert max(sizes) == 40 and sizes.count(40) >= 34


def test_low_traffic_produces_one_file_per_minute(spark, awkward_dir):
    bytes_by_minute = Counter()
    for row in load(awkward_dir, "event_records"):
        minute = row["arrival_ts"].replace(second=0, microsecond=0)
        bytes_by_minute[minute] += len(row["payload"].encode()) + 1
    files_df = events.archive_flush_policy(spark, awkward_dir)
    expected = sorted(
        (minute.replace(minute=0), size) for minute, size in bytes_by_minute.items()
    )
    assert collect_tuples(files_df, "archive_hour", "raw_bytes") == expected


def test_compaction_preserves_lines_byte_for_byte(spark, data_dir, output):
    def count_lines(contents):
        return Counter(
            line for content in contents for line in content.split(b"\n") if line
        )

    for _ in range(2):
        CompactedArchive(spark, output).add(
            read_table(spark, data_dir, "raw_files"), "all"
        )
    compacted_paths = list(Path(output).rglob("*.gz"))
    assert len(compacted_paths) == len({path.parent for path in compacted_paths})
    expected = count_lines(file["content"] for file in load(data_dir, "raw_files"))
    assert (
        count_lines(gzip.decompress(path.read_bytes()) for path in compacted_paths)
        == expected
    )


def test_compaction_parses_hour_from_path_with_mtime_fallback(spark, output):
    paths = [
        "raw/2024/02/29/01/a.gz",
        "raw/year=2024/month=02/day=29/hour=01/b.gz",
        "c.gz",
    ]
    files = [
        {"file_path": path, "modified_ts": at(7300), "content": b"{}\n"}
        for path in paths
    ]
    archive = CompactedArchive(spark, output)
    archive.add(make_df(spark, "raw_files", files), "all")
    assert collect_tuples(archive.files(), "archive_hour", "lines") == [
        (at(3600), 2),
        (at(7200), 1),
    ]


def test_replay_matches_brute_force(spark, data_dir):
    expected = [
        {
            "file_path": file["file_path"],
            "record_no": record_no,
            "payload": brute_force.decode_with_replacement(raw),
        }
        for file in brute_force.raw_files(data_dir, ".gz")
        for record_no, raw in enumerate(
            brute_force.split_file(file["content"])[0], start=1
        )
    ]
    assert_same_rows(events.archive_replay(spark, data_dir), expected)


def test_replay_handles_long_lines_and_quarantines_malformed_lines(spark, output):
    nested_json = '{"a":' * 200 + '"}{"' + "}" * 200
    long_json = '{"a":"' + '\\"' * 200_000 + '"}'
    content = f"{nested_json}{long_json}{'{}' * 20_000}\n{{}} cut\n".encode()
    job = ArchiveReplay(spark, output)
    job.replay(
        make_df(spark, "raw_files", [{"file_path": "f", "content": content}]), "all"
    )
    records = collect_tuples(job.records.read(), "record_no", "payload")
    assert records == list(
        enumerate([nested_json, long_json] + ["{}"] * 20_000, start=1)
    )
    assert collect_tuples(job.quarantine.read()) == [("f", b"{} cut")]


def test_archived_records_replay_unchanged(spark, feed, output, restart):
    rows = [record(seq_no, "é }{", seconds=seq_no * 1000) for seq_no in range(10)]
    archive = Archiver(spark, output)
    replay = ArchiveReplay(spark, output)
    await_queries(archive.start(feed("event_records").deliver(rows), restart, BACKLOG))
    replay.replay(read_whole_files(spark, archive.path, "*.gz"), "all")
    assert collect_tuples(replay.records.read(), "payload") == [
        (row["payload"],) for row in rows
    ]
