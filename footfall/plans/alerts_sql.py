"""DuckDB SQL reference queries for :mod:`footfall.plans.alerts`."""

from footfall.plans.sql_fragments import (
    EVENT_COLUMNS_SQL,
    FIELD_WIDTHS,
    HAS_KEY,
    IS_ALERT,
    LOG_EVENTS,
    REQUEST_EVENTS,
    truncate_timestamp,
)

_IS_INSPECTED = """EXISTS (
    FROM stored_alerts s
    WHERE s.event_id = e.event_id AND s.created_at = e.created_at AND s.inspected_at IS NOT NULL)"""
_IS_ACCEPTED = f"{HAS_KEY} AND NOT {_IS_INSPECTED}"
_COALESCED_AND_TRUNCATED = ", ".join(
    f"left(coalesce({column}, ''), {width}) AS {column}"
    for column, _, width in FIELD_WIDTHS
)

ABNORMAL_EVENTS = (
    f"SELECT seq_no, {EVENT_COLUMNS_SQL} FROM behavior_events WHERE {IS_ALERT}"
)

ALERTS_SINCE_START = f"""
    SELECT seq_no, {EVENT_COLUMNS_SQL} FROM {LOG_EVENTS}
    WHERE {IS_ALERT} AND arrival_ts >= TIMESTAMPTZ '2024-02-29 00:00:00Z'"""

STORE_AFTER_DETECTION = f"""
    WITH written AS (
        SELECT {_COALESCED_AND_TRUNCATED}, NULL::VARCHAR AS inspected_at,
               count(*) OVER same_key AS notifications
        FROM {LOG_EVENTS} e WHERE {IS_ALERT} AND {_IS_ACCEPTED}
        WINDOW same_key AS (PARTITION BY e.event_id, e.created_at)
        QUALIFY seq_no = max(seq_no) OVER same_key)
    SELECT * FROM written
    UNION ALL
    SELECT *, 0 FROM stored_alerts ANTI JOIN written USING (event_id, created_at)"""

HOURLY_RECONCILIATION = rf"""
    SELECT {truncate_timestamp("arrival_ts", "HOUR")} AS arrival_hour,
           sum(len(regexp_extract_all(payload, '[^\r\n]+')))::BIGINT AS archived_lines,
           count(*) FILTER (alert AND accepted) AS notified,
           count(*) FILTER (alert AND NOT accepted) AS refused
    FROM (SELECT *, {IS_ALERT} AS alert, {_IS_ACCEPTED} AS accepted FROM {LOG_EVENTS} e)
    GROUP BY ALL"""

ALERTS_FROM_REQUESTS = f"""
    WITH events AS (
        SELECT request_id, {_COALESCED_AND_TRUNCATED} FROM {REQUEST_EVENTS} WHERE outcome = 'published')
    SELECT {EVENT_COLUMNS_SQL},
           NOT EXISTS (FROM stored_alerts s
                       WHERE s.event_id = e.event_id AND s.created_at = e.created_at) AS is_new
    FROM events e WHERE {IS_ALERT} AND {_IS_ACCEPTED}
    QUALIFY request_id = max(request_id) OVER (PARTITION BY event_id, created_at)"""

NEWEST_FIRST = """
    SELECT row_number() OVER (ORDER BY created_at DESC, event_id) AS position, *
    FROM stored_alerts"""

INSPECTION_BACKLOG = """
    SELECT biz_id, action, count(*) AS alerts,
           count(*) FILTER (inspected_at IS NULL) AS open_alerts,
           count(DISTINCT nullif(user_id, '')) FILTER (inspected_at IS NULL) AS open_users,
           first(event_id ORDER BY created_at DESC, event_id) FILTER (inspected_at IS NULL)
               AS newest_open_id
    FROM stored_alerts GROUP BY biz_id, action"""

RECONCILED_STORE = f"""
    WITH expected AS (
        SELECT * FROM behavior_events WHERE {IS_ALERT} AND {HAS_KEY}
        QUALIFY seq_no = max(seq_no) OVER (PARTITION BY event_id, created_at))
    SELECT event_id, created_at,
           CASE WHEN s.event_id IS NULL THEN 'missing'
                WHEN e.event_id IS NULL THEN 'store_only'
                WHEN e.error_msg = s.error_msg THEN 'same'
                ELSE 'stale' END AS status,
           seq_no, inspected_at IS NOT NULL AS inspected
    FROM expected e FULL JOIN stored_alerts s USING (event_id, created_at)"""
