"""DuckDB SQL equivalents of the queries in :mod:`footfall.plans.events`."""

from footfall.plans.sql_fragments import (
    CLIENT_TIME,
    EVENT_COLUMNS_SQL,
    HAS_KEY,
    LOG_EVENTS,
    REQUEST_EVENTS,
    truncate_timestamp,
)

PUBLISHED_EVENTS = f"""
    SELECT event_id AS record_key, {EVENT_COLUMNS_SQL} FROM {REQUEST_EVENTS} WHERE outcome = 'published'"""

REQUEST_OUTCOMES = f"""
    SELECT {truncate_timestamp("request_ts", "HOUR")} AS request_hour, outcome, count(*) AS requests,
           sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes
    FROM {REQUEST_EVENTS} GROUP BY ALL"""

MERGED_HITS = """
    SELECT path, coalesce(hits, 0) + coalesce(requests, 0) AS hits, coalesce(requests, 0) AS added
    FROM path_hits
    FULL JOIN (SELECT path, count(*) AS requests FROM http_requests GROUP BY path) USING (path)"""

RUNNING_HITS = """
    SELECT path, count(*) AS hits, max(request_ts) AS last_hit FROM http_requests GROUP BY path"""

PARSED_RECORDS = f"SELECT seq_no, readable, {EVENT_COLUMNS_SQL} FROM {LOG_EVENTS}"

FIRST_OCCURRENCES = f"""
    SELECT seq_no, {EVENT_COLUMNS_SQL} FROM behavior_events
    QUALIFY NOT {HAS_KEY} OR seq_no = min(seq_no) OVER (PARTITION BY event_id, created_at)"""

CLIENT_TIMES = f"""
    SELECT seq_no, created_ts, {truncate_timestamp("created_ts", "MINUTE")} AS created_minute,
           strftime(created_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS created_iso,
           epoch_us(arrival_ts) - epoch_us(created_ts) AS lag_us
    FROM (SELECT *, {CLIENT_TIME} AS created_ts FROM behavior_events)"""

ARCHIVED_LINES = rf"""
    SELECT * FROM (
        SELECT {truncate_timestamp("arrival_ts", "HOUR")} AS archive_hour,
               unnest(regexp_split_to_array(payload, '[\r\n]')) AS line
        FROM event_records)
    WHERE line <> ''"""
