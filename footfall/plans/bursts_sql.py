"""DuckDB SQL equivalents of the queries in :mod:`footfall.plans.bursts`."""

from footfall.plans.sql_fragments import (
    CLIENT_TIME,
    EVENT_COLUMNS_SQL,
    IS_ALERT,
    IS_WARNING,
    LOG_EVENTS,
    truncate_timestamp,
)

_MINUTES = f"""
    {truncate_timestamp("row_ts", "MINUTE")} AS row_minute,
    {truncate_timestamp("arrival_ts", "MINUTE")} AS arrival_minute"""
_WARNINGS = f"(SELECT * FROM behavior_events WHERE {IS_WARNING})"

WARNING_EVENTS = f"SELECT seq_no, {EVENT_COLUMNS_SQL} FROM {_WARNINGS}"

TWO_TIMESTAMP_BURSTS = f"""
    SELECT action, {_MINUTES}, count(*) AS action_warn_count
    FROM {LOG_EVENTS} WHERE {IS_WARNING} GROUP BY ALL HAVING count(*) >= 10"""

CLOSED_BURSTS = f"""
    SELECT action, {_MINUTES}, count(*) AS action_warn_count
    FROM {_WARNINGS}
    WHERE row_minute + INTERVAL 65 SECOND <= (SELECT max(row_ts) FROM behavior_events)
    GROUP BY ALL HAVING count(*) >= 10"""

THREE_TIMESTAMP_BURSTS = f"""
    SELECT action, {_MINUTES}, {truncate_timestamp("created_ts", "MINUTE")} AS event_minute,
           count(*) AS action_warn_count
    FROM (SELECT *, {CLIENT_TIME} AS created_ts FROM {_WARNINGS})
    WHERE created_ts IS NOT NULL GROUP BY ALL HAVING count(*) >= 10"""

SLIDING_BURSTS = f"""
    SELECT seq_no, action, row_ts,
           count(*) OVER (PARTITION BY action ORDER BY epoch_us(row_ts)
                          RANGE 60000000 PRECEDING) AS action_warn_count
    FROM {_WARNINGS} QUALIFY action_warn_count >= 10"""

STAGGER_BURSTS = f"""
    WITH RECURSIVE warnings AS MATERIALIZED (SELECT action, row_ts FROM {_WARNINGS}),
    windows AS (
        SELECT action, min(row_ts) AS window_start FROM warnings GROUP BY action
        UNION ALL
        SELECT o.action, min(w.row_ts)
        FROM windows o JOIN warnings w
          ON w.action IS NOT DISTINCT FROM o.action
         AND w.row_ts >= o.window_start + INTERVAL 60 SECOND
        GROUP BY o.action)
    SELECT o.action, window_start, count(*) AS action_warn_count, max(row_ts) AS last_warning
    FROM windows o JOIN warnings w
      ON w.action IS NOT DISTINCT FROM o.action
     AND w.row_ts >= window_start AND w.row_ts < window_start + INTERVAL 60 SECOND
    GROUP BY ALL HAVING count(*) >= 10"""

ESCALATIONS = f"""
    SELECT w.seq_no AS warning_seq, a.seq_no AS alert_seq, user_id, action,
           (epoch_us(a.arrival_ts) - epoch_us(w.arrival_ts)) // 1000 AS gap_ms
    FROM {_WARNINGS} w JOIN (FROM behavior_events WHERE {IS_ALERT}) a USING (user_id, action)
    WHERE user_id <> '' AND action <> ''
      AND epoch_us(a.arrival_ts) - epoch_us(w.arrival_ts) BETWEEN 1 AND 60000000"""

BURST_DETAILS = f"""
    SELECT *, count(*) OVER (PARTITION BY action, row_minute, arrival_minute) AS action_warn_count
    FROM (SELECT seq_no, {EVENT_COLUMNS_SQL}, {_MINUTES} FROM {_WARNINGS})
    QUALIFY action_warn_count >= 10"""

INCIDENTS = f"""
    WITH hot AS (
        SELECT action, {truncate_timestamp("row_ts", "MINUTE")} AS minute
        FROM {_WARNINGS} GROUP BY ALL HAVING count(*) >= 10),
    runs AS (
        SELECT action, min(minute) AS started, max(minute) + INTERVAL 1 MINUTE AS ended
        FROM (SELECT *, epoch_us(minute) // 60000000
                        - row_number() OVER (PARTITION BY action ORDER BY minute) AS run
              FROM hot)
        GROUP BY action, run)
    SELECT r.action, started, ended,
           count(*) FILTER ({IS_WARNING}) AS warnings, count(*) FILTER ({IS_ALERT}) AS alerts,
           count(DISTINCT nullif(user_id, '')) FILTER ({IS_WARNING} OR {IS_ALERT}) AS users
    FROM runs r JOIN behavior_events e
      ON e.action IS NOT DISTINCT FROM r.action AND row_ts >= started AND row_ts < ended
    GROUP BY ALL"""
