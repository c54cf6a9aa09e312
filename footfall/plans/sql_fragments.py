"""Shared DuckDB SQL fragments.

Business rules are deliberately duplicated here rather than imported, so tests catch rule changes.
"""

EVENT_COLUMNS_SQL = (
    "event_id, action, user_id, object_id, biz_id, error_msg, created_at"
)
IS_ALERT = (
    r"coalesce(regexp_matches(error_msg, '\[(PANIC|panic|ERROR|error)\]'), false)"
)
IS_WARNING = "coalesce(regexp_matches(error_msg, ' (WARNNING|warnning) '), false)"
HAS_KEY = "coalesce(event_id <> '' AND created_at <> '', false)"

CLIENT_TIME = r"""
    CASE WHEN regexp_full_match(
            created_at,
            '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
         AND created_at NOT LIKE '0000%'
    THEN TRY_CAST(
        created_at || if(regexp_matches(created_at, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)
    END"""

FIELD_WIDTHS = (
    ("event_id", "eventId", 64),
    ("action", "action", 256),
    ("user_id", "userId", 64),
    ("object_id", "objectId", 64),
    ("biz_id", "bizId", 64),
    ("error_msg", "errorMsg", 1024),
    ("created_at", "createdAt", 32),
)


def truncate_timestamp(timestamp: str, unit: str) -> str:
    """Return SQL that truncates ``timestamp`` to ``unit``, such as MINUTE or HOUR."""
    return f"time_bucket(INTERVAL 1 {unit}, {timestamp})"


def with_json_members(table: str, json_column: str) -> str:
    """Return a subquery over ``table`` that parses the JSON object in ``json_column``.

    Adds a ``readable`` flag and the ``names``, ``texts`` and ``types`` of the object's members.
    """
    return rf"""(
        SELECT *, object IS NOT NULL AS readable, json_keys(object) AS names,
               json_extract_string(object, '$.*') AS texts, json_type(object, '$.*') AS types
        FROM (
            SELECT *,
                   CASE WHEN json_valid({json_column})
                         AND regexp_matches({json_column}, '^\s*\{{')
                         AND NOT regexp_matches(
                             regexp_replace({json_column}, '"([^"\\]|\\.)*"', '""', 'g'),
                             '(?i),\s*[\]}}]|nan|inf')
                   THEN {json_column} END AS object
            FROM {table}))"""


def get_json_member(name: str, list_column: str = "texts") -> str:
    """Return SQL for the text or type of member ``name`` in :func:`with_json_members` output.

    If the key is duplicated, the last occurrence is used.
    """
    return f"list_reverse({list_column})[list_position(list_reverse(names), '{name}')]"


LOG_EVENTS = f"""(
    SELECT *, {", ".join(
        f"left({get_json_member(name)}, {width}) AS {column}" for column, name, width in FIELD_WIDTHS)}
    FROM {with_json_members("event_records", "payload")})"""

REQUEST_EVENTS = f"""(
    SELECT *, CASE WHEN http_method <> 'POST' OR path <> '/event' THEN 'not_routed'
                   WHEN NOT readable THEN 'bad_body'
                   WHEN event_id = '' THEN 'no_id'
                   ELSE 'published' END AS outcome
    FROM (
        SELECT *, strftime(request_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS created_at,
               {", ".join(
                   f'''CASE WHEN {get_json_member(name, "types")} <> 'VARCHAR'
                             AND ({get_json_member(name)} = 'false'
                                  OR TRY_CAST({get_json_member(name)} AS DOUBLE) = 0)
                       THEN '' ELSE coalesce({get_json_member(name)}, '') END AS {column}'''
                   for column, name, _ in FIELD_WIDTHS[:6])}
        FROM {with_json_members("http_requests", "body")}))"""

JOINED_CLAIMS = """(
    SELECT c.* RENAME (channel AS channel_x),
           h.* EXCLUDE (policy_id) RENAME (channel AS channel_y)
    FROM claims c LEFT JOIN policyholders h ON c.policy_id IS NOT DISTINCT FROM h.policy_id)"""

ORDINAL_CODES = """
    (list_position(['No', 'Yes'], police_report_available) - 1)::DOUBLE AS police_report_available,
    (list_position(['15/30', '25/50', '30/60', '100/200'], policy_liability) - 1)::DOUBLE
        AS policy_liability,
    (list_position(['Below High School', 'High School', 'Associate', 'Bachelor', 'Advanced Degree'],
                   customer_education) - 1)::DOUBLE AS customer_education"""


def indicator_names(*columns: str) -> str:
    """Return a SQL list naming the active one-hot indicator for each of the nominal ``columns``."""
    names = (
        f"lower('{column}_' || coalesce(nullif({column}, ''), 'na'))"
        for column in columns
    )
    return f"[{', '.join(names)}]"


JOINED_INDICATORS = indicator_names(
    "incident_type",
    "collision_type",
    "incident_severity",
    "channel_x",
    "customer_gender",
    "policy_region",
    "channel_y",
)
