"""DuckDB SQL equivalents of the queries in :mod:`footfall.plans.reports`."""

from footfall.plans.sql_fragments import (
    FIELD_WIDTHS,
    IS_ALERT,
    IS_WARNING,
    truncate_timestamp,
    with_json_members,
)

_USER_EVENTS = (
    f"(SELECT *, {IS_ALERT} AS alert FROM behavior_events WHERE user_id <> '')"
)
_USER_WINDOW = "(PARTITION BY user_id ORDER BY arrival_ts, seq_no)"

ERRORS_BY_ACTION = """
    SELECT action, count(*) AS error_count
    FROM behavior_events WHERE error_msg = '[error]' GROUP BY action"""

HOURLY_HEALTH = f"""
    SELECT {truncate_timestamp("arrival_ts", "HOUR")} AS arrival_hour, action, count(*) AS event_count,
           count(DISTINCT nullif(user_id, '')) AS users, count(*) FILTER ({IS_ALERT}) AS alerts,
           count(*) FILTER ({IS_WARNING}) AS warnings, alerts / event_count AS alert_rate
    FROM behavior_events GROUP BY 1, 2"""

TOP_ERROR_USERS = f"""
    SELECT biz_id,
           row_number() OVER (PARTITION BY biz_id ORDER BY count(*) DESC, user_id)::INT AS position,
           user_id, count(*) AS alerts, max(arrival_ts) AS last_alert
    FROM {_USER_EVENTS} WHERE alert GROUP BY biz_id, user_id QUALIFY position <= 10"""

SESSIONS = f"""
    SELECT user_id, min(arrival_ts) AS started, max(arrival_ts) AS ended, count(*) AS event_count,
           count(*) FILTER (alert) AS alerts,
           last(alert ORDER BY arrival_ts, seq_no) AS ended_in_alert
    FROM (
        SELECT *, count(*) FILTER (arrival_ts >= previous + INTERVAL 30 MINUTE) OVER {_USER_WINDOW}
                  AS visit
        FROM (SELECT *, lag(arrival_ts) OVER {_USER_WINDOW} AS previous FROM {_USER_EVENTS}))
    GROUP BY user_id, visit"""

ACTIONS_BEFORE_ALERTS = f"""
    SELECT seq_no, user_id, action, lag(action, 1) OVER w AS action_1,
           lag(action, 2) OVER w AS action_2, lag(action, 3) OVER w AS action_3,
           (epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w)) // 1000 AS gap_ms
    FROM {_USER_EVENTS} WINDOW w AS {_USER_WINDOW} QUALIFY alert"""

FUNNEL = f"""
    WITH RECURSIVE steps(step, action) AS (
        VALUES (1, 'view_item'), (2, 'add_to_cart'), (3, 'checkout'), (4, 'pay')),
    reached AS (
        SELECT DISTINCT 0 AS step, user_id, '-infinity'::TIMESTAMPTZ AS since FROM {_USER_EVENTS}
        UNION ALL
        SELECT s.step, r.user_id, min(e.arrival_ts)
        FROM reached r JOIN steps s ON s.step = r.step + 1
        JOIN behavior_events e
          ON e.user_id = r.user_id AND e.action = s.action AND e.arrival_ts > r.since
        GROUP BY ALL)
    SELECT step, action, count(user_id) AS users, count(*) FILTER (stopped) AS stopped_with_alert
    FROM steps LEFT JOIN (
        SELECT *, step < 4
                  AND step = max(step) OVER (PARTITION BY user_id)
                  AND EXISTS (FROM {_USER_EVENTS} e
                              WHERE e.user_id = r.user_id AND alert AND arrival_ts >= since)
                  AS stopped
        FROM reached r) USING (step)
    GROUP BY step, action"""

CONSTRAINT_AUDIT = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {width} AS width,
           count(*) FILTER ({column} IS NULL) AS null_rows,
           count(*) FILTER ({column} = '') AS empty_rows,
           count(*) FILTER (ends_with({column}, ' ')) AS padded_rows,
           count(*) FILTER (strlen({column}) > {width}) AS too_long_rows,
           max(strlen({column})) AS max_bytes
    FROM behavior_events""" for column, _, width in FIELD_WIDTHS)

FIELD_PROFILE = f"""
    SELECT field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS records, min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen,
           field_name IN {tuple(name for _, name, _ in FIELD_WIDTHS)} AS in_schema
    FROM (
        SELECT *, list_reverse(types)[list_position(list_reverse(names), field_name)] AS kind
        FROM (SELECT *, unnest(list_distinct(names)) AS field_name
              FROM {with_json_members("event_records", "payload")}))
    GROUP BY 1, 2"""

DUPLICATE_EVENT_IDS = """
    SELECT event_id, count(*) AS copies,
           count(DISTINCT [action, user_id, object_id, biz_id, error_msg, created_at]) AS versions,
           count(DISTINCT nullif(created_at, '')) AS alert_keys,
           min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
    FROM behavior_events WHERE event_id <> '' GROUP BY event_id HAVING count(*) > 1"""

MARKER_COVERAGE = f"""
    SELECT action, count(*) FILTER (error_msg = '[error]') AS exact_errors,
           count(*) FILTER (alert) AS alerts,
           count(*) FILTER (NOT alert AND (folded LIKE '%[error]%' OR folded LIKE '%[panic]%'))
               AS missed_alerts,
           count(*) FILTER (warning) AS warnings,
           count(*) FILTER (NOT warning AND (folded LIKE '%warning%' OR folded LIKE '%warnning%'))
               AS missed_warnings
    FROM (SELECT *, {IS_ALERT} AS alert, {IS_WARNING} AS warning,
                 translate(error_msg, 'ACEGINOPRW', 'aceginoprw') AS folded
          FROM behavior_events)
    GROUP BY action"""

ERROR_SIGNATURES = rf"""
    SELECT regexp_replace(
               trim(regexp_replace(error_msg, '[ \t\r\n]+', ' ', 'g'), ' '),
               '[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}|[0-9]+', '#', 'g') AS signature,
           count(*) AS alerts, count(DISTINCT nullif(user_id, '')) AS users,
           min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen, min(seq_no) AS example_seq
    FROM behavior_events WHERE {IS_ALERT} GROUP BY 1"""

ERROR_RATE_SPIKES = f"""
    WITH hours AS (
        SELECT action, {truncate_timestamp("arrival_ts", "HOUR")} AS arrival_hour, count(*) AS event_count,
               count(*) FILTER ({IS_ALERT}) AS alerts
        FROM behavior_events GROUP BY 1, 2)
    SELECT * EXCLUDE rate, event_count * rate AS expected_alerts,
           (alerts - expected_alerts) / sqrt(event_count * rate * (1 - rate)) AS z_score,
           coalesce(z_score >= 3 AND alerts >= 5, false) AS spike
    FROM (
        SELECT *, (SELECT (sum(b.alerts) + 1) / (sum(b.event_count) + 2) FROM hours b
                   WHERE b.action IS NOT DISTINCT FROM h.action AND b.arrival_hour < h.arrival_hour
                     AND b.arrival_hour >= h.arrival_hour - INTERVAL 24 HOUR) AS rate
        FROM hours h)"""

CONSUMER_STALLS = f"""
    SELECT min(minute) AS first_minute, max(minute) AS last_minute, count(*) AS delayed_events,
           count(*) FILTER ({IS_ALERT}) AS delayed_alerts, max(lag) // 1000 AS max_lag_ms
    FROM (
        SELECT *, epoch_us(minute) // 60000000 - dense_rank() OVER (ORDER BY minute) AS stall
        FROM (SELECT error_msg, {truncate_timestamp("arrival_ts", "MINUTE")} AS minute,
                     epoch_us(row_ts) - epoch_us(arrival_ts) AS lag
              FROM behavior_events WHERE lag >= 60000000))
    GROUP BY stall"""

TRANSITIONS = f"""
    SELECT from_action, action AS to_action, count(*) AS transitions,
           count(*) FILTER (alert) AS alerts,
           count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS share
    FROM (SELECT *, lag(action) OVER w AS from_action FROM {_USER_EVENTS} WINDOW w AS {_USER_WINDOW}
          QUALIFY arrival_ts < lag(arrival_ts) OVER w + INTERVAL 30 MINUTE)
    GROUP BY 1, 2"""

RETENTION = f"""
    WITH dated AS (SELECT *, (arrival_ts AT TIME ZONE 'UTC')::DATE AS day FROM {_USER_EVENTS}),
    cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_day, met_alert) AS size
        FROM (SELECT user_id, min(day) AS cohort_day,
                     min(day) IS NOT DISTINCT FROM min(day) FILTER (alert) AS met_alert
              FROM dated GROUP BY user_id))
    SELECT cohort_day, met_alert, (day - cohort_day)::INT AS days_later,
           count(DISTINCT user_id) AS users, users / any_value(size) AS retention
    FROM dated JOIN cohorts USING (user_id) GROUP BY 1, 2, 3"""

DUPLICATE_FILES = """
    SELECT file_path,
           first(file_path) OVER (PARTITION BY content ORDER BY modified_ts, file_path)
               AS original_path,
           octet_length(content) AS content_bytes, count(*) OVER (PARTITION BY content) AS copies
    FROM raw_files WHERE content_bytes > 0 QUALIFY file_path <> original_path"""
