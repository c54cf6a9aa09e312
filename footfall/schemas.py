"""Event field definitions and input table schemas."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A string field of an event, with its column name, JSON key and maximum width."""

    column: str
    json_name: str
    width: int | None
    required: bool = True


# Behaviour event fields shared by producers and the warehouse.
EVENT_FIELDS = (
    Field("event_id", "eventId", 64),
    Field("action", "action", 256),
    Field("user_id", "userId", 64),
    Field("object_id", "objectId", 64),
    Field("biz_id", "bizId", 64),
    Field("error_msg", "errorMsg", 1024),
    Field("created_at", "createdAt", 32),
)
# The same fields as nullable strings with no length limit.
UNCHECKED_EVENT_FIELDS = tuple(
    replace(field, width=None, required=False) for field in EVENT_FIELDS
)
# Optional column added by the warehouse.
EXT_FIELD = Field("ext", "ext", 100, required=False)
# Legacy creation time field written by older gateways.
CREATED_TIME_FIELD = Field("created_time", "createdTime", 32, required=False)

EVENT_COLUMNS = tuple(field.column for field in EVENT_FIELDS)
EVENT_DDL = ", ".join(f"{column} string" for column in EVENT_COLUMNS)
ALERT_KEY = ("event_id", "created_at")

TABLE_SCHEMAS = {
    "behavior_events": f"seq_no bigint, {EVENT_DDL}, arrival_ts timestamp, row_ts timestamp",
    "event_records": (
        "seq_no bigint, record_key string, payload string, arrival_ts timestamp, row_ts timestamp"
    ),
    "http_requests": (
        "request_id bigint, http_method string, path string, body string, request_ts timestamp"
    ),
    "path_hits": "path string, hits bigint",
    "raw_files": "file_path string, modified_ts timestamp, content binary",
    "alert_deliveries": (
        "seq_no bigint, batch_id bigint, record_id string, payload binary, delivered_ts timestamp"
    ),
    "stored_alerts": f"{EVENT_DDL}, inspected_at string",
    "alert_inspections": (
        "inspection_id bigint, after_seq_no bigint, event_id string, created_at string, "
        "inspected_at string"
    ),
    "send_outcomes": "seq_no bigint, attempt_no int, outcome string",
    "tick_records": "seq_no bigint, payload string, arrival_ts timestamp",
    "ticks": "ticker string, price double, event_time timestamp, arrival_ts timestamp",
    "claims": (
        "claim_id bigint, policy_id bigint, incident_month int, incident_hour int, "
        "num_vehicles int, num_witnesses int, claim_amount double, "
        "police_report_available string, incident_type string, collision_type string, "
        "incident_severity string, channel string, fraud int"
    ),
    "policyholders": (
        "holder_id bigint, policy_id bigint, customer_age int, months_as_customer int, "
        "num_prior_claims int, annual_premium double, customer_zip int, policy_liability string, "
        "customer_education string, customer_gender string, policy_region string, channel string"
    ),
    "model_leaves": (
        "leaf_id bigint, tree_no int, leaf_value double, "
        "tests array<struct<feature: string, low: double, high: double, if_missing: boolean>>"
    ),
}
