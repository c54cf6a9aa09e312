"""DuckDB SQL equivalents of the queries in :mod:`footfall.plans.warehouse`."""

from footfall.plans.sql_fragments import (
    EVENT_COLUMNS_SQL,
    FIELD_WIDTHS,
    LOG_EVENTS,
    get_json_member,
)

WIDENED_TABLE = f"""
    SELECT {EVENT_COLUMNS_SQL},
           CASE WHEN arrival_ts >= TIMESTAMPTZ '2024-02-29 00:00:00Z'
                THEN left({get_json_member("ext")}, 100) END AS ext
    FROM {LOG_EVENTS}
    WHERE {" AND ".join(f"{column} IS NOT NULL" for column, _, _ in FIELD_WIDTHS)}"""

KEYED_TABLE = f"""
    SELECT {EVENT_COLUMNS_SQL}, seq_no FROM behavior_events
    WHERE {" AND ".join(f"strlen({column}) <= {width}" for column, _, width in FIELD_WIDTHS)}
    QUALIFY seq_no = max(seq_no) OVER (PARTITION BY event_id)"""
