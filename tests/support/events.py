"""Builders for individual test rows. All IDs and messages in the tests are synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from footfall.streaming.runner import await_queries
from tests.support.awkward import COLUMNS, JSON_NAMES
from tests.support.tables import at

WARNING = "disk WARNNING full"
ERROR = "[error]"


def event(seq_no, error_msg="", seconds=0, **fields):
    """Build a ``behavior_events`` row with equal ``arrival_ts`` and ``row_ts``."""
    return {
        "seq_no": seq_no,
        "event_id": f"e{seq_no}",
        "action": "pay",
        "user_id": "u",
        "object_id": "o",
        "biz_id": "b",
        "error_msg": error_msg,
        "created_at": "noon",
        "arrival_ts": at(seconds),
        "row_ts": at(seconds),
        **fields,
    }


def payload(row):
    return json.dumps({name: row[column] for name, column in zip(JSON_NAMES, COLUMNS)})


def record(*args, **fields):
    """Build an ``event_records`` row from the same arguments as :func:`event`."""
    row = event(*args, **fields)
    return {"record_key": row["event_id"], "payload": payload(row), **row}


def delivery(*args, **fields):
    """Build an ``alert_deliveries`` row from the same arguments as :func:`event`."""
    row = event(*args, **fields)
    envelope = {
        "batch_id": 0,
        "record_id": f"r{row['seq_no']}",
        "delivered_ts": row["arrival_ts"],
    }
    return {**envelope, "payload": payload(row).encode(), **row}


def request(*args, **fields):
    """Build an ``http_requests`` row from the same arguments as :func:`event`."""
    row = event(*args, **fields)
    envelope = {
        "request_id": row["seq_no"],
        "request_ts": row["arrival_ts"],
        "body": payload(row),
    }
    return {"http_method": "POST", "path": "/event", **envelope, **row}


def crash_once(monkeypatch, target, method="append"):
    """Make the next call to ``method`` on ``target`` fail, simulating a crash just before it."""

    def fail(*_):
        monkeypatch.undo()
        raise OSError("made-up crash")

    monkeypatch.setattr(target, method, fail)


def assert_queries_crash(*queries):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        await_queries(*queries)
