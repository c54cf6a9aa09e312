"""DuckDB SQL equivalents of the queries in :mod:`footfall.plans.ticks`."""

from footfall.plans.sql_fragments import (
    truncate_timestamp,
    get_json_member,
    with_json_members,
)

_WINDOW_END = f"{truncate_timestamp('event_time', 'MINUTE')} + INTERVAL 1 MINUTE"

PARSED_TICKS = rf"""
    SELECT seq_no, status,
           CASE WHEN status = 'ok' THEN {get_json_member("ticker")} END AS ticker,
           CASE WHEN status = 'ok' THEN TRY_CAST({get_json_member("price")} AS DOUBLE) END AS price,
           CASE WHEN status = 'ok' THEN instant END AS event_time
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match({get_json_member("event_time")},
                        '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
               THEN TRY_CAST(left({get_json_member("event_time")}, 23) || 'Z' AS TIMESTAMPTZ) END AS instant,
               CASE WHEN NOT readable THEN 'malformed'
                    WHEN instant IS NULL THEN 'bad_time'
                    WHEN {get_json_member("price", "types")} IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')
                        THEN 'bad_price'
                    ELSE 'ok' END AS status
        FROM {with_json_members("tick_records", "payload")})"""

CLOSED_AVERAGES = f"""
    WITH good AS (SELECT * FROM ({PARSED_TICKS}) WHERE status = 'ok')
    SELECT ticker, price, window_end AS event_time
    FROM (SELECT nullif(ticker, '') AS ticker, avg(price) AS price, {_WINDOW_END} AS window_end
          FROM good GROUP BY 1, 3)
    WHERE window_end <= (SELECT max(event_time) FROM good) - INTERVAL 5 SECOND"""

ALL_AVERAGES = f"""
    SELECT nullif(ticker, '') AS ticker, {_WINDOW_END} AS event_time, avg(price) AS price,
           count(*) AS tick_count
    FROM ticks WHERE ticks.event_time IS NOT NULL GROUP BY 1, 2"""

LATENESS = f"""
    SELECT ticker, count(*) AS tick_count,
           count(*) FILTER (high_mark > event_time + INTERVAL 5 SECOND) AS behind,
           count(*) FILTER (high_mark >= {_WINDOW_END} + INTERVAL 5 SECOND) AS dropped,
           max(greatest(epoch_us(high_mark) - epoch_us(event_time), 0)) // 1000 AS max_delay_ms
    FROM (
        SELECT *, max(event_time) OVER (ORDER BY epoch_us(arrival_ts)
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS high_mark
        FROM ticks WHERE event_time IS NOT NULL)
    GROUP BY ticker"""
