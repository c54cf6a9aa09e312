"""Row-by-row Python reference implementations for queries that are hard to express in SQL."""

import codecs
import json
import math
from itertools import permutations

from tests.support.awkward import COLUMNS, JSON_NAMES
from tests.support.tables import load

COLUMN_WIDTHS = dict(zip((*COLUMNS, "ext"), (64, 256, 64, 64, 64, 1024, 32, 100)))
COLUMN_TO_JSON_NAME = dict(zip((*COLUMNS, "ext"), (*JSON_NAMES, "ext")))
ORDINALS = {
    "police_report_available": ["No", "Yes"],
    "policy_liability": ["15/30", "25/50", "30/60", "100/200"],
    "customer_education": [
        "Below High School",
        "High School",
        "Associate",
        "Bachelor",
        "Advanced Degree",
    ],
}
NOMINALS = ["incident_type", "collision_type", "incident_severity", "channel_x"]
NOMINALS += ["customer_gender", "policy_region", "channel_y"]
NUMERICS = [
    "incident_month",
    "incident_hour",
    "num_vehicles",
    "num_witnesses",
    "claim_amount",
]
NUMERICS += ["customer_age", "months_as_customer", "num_prior_claims", "annual_premium"]

codecs.register_error(
    "question_marks", lambda error: ("?" * (error.end - error.start), error.end)
)


class _JsonObject(dict):
    def __init__(self, pairs):
        super().__init__(pairs)
        self.any_case = {name.lower(): value for name, value in pairs}


def _reject_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    object_pairs_hook=_JsonObject, parse_constant=_reject_constant
)


def is_alert(message):
    return any(
        marker in (message or "")
        for marker in ("[PANIC]", "[panic]", "[ERROR]", "[error]")
    )


def get_event_key(event):
    return event["event_id"], event["created_at"]


def parse_object(text):
    try:
        value = _DECODER.decode(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def decode_with_replacement(data):
    return data.decode("utf-8", "question_marks")


def split_file(content):
    """Return the raw bytes of each record on a valid line, and the count of malformed lines."""
    records, malformed_count = [], 0
    for line in content.decode("utf-8", "surrogateescape").split("\n"):
        line_records, remaining = [], line.strip(" \t\r")
        try:
            while remaining:
                value, end = _DECODER.raw_decode(remaining)
                if not isinstance(value, dict):
                    raise ValueError(remaining)
                line_records.append(remaining[:end].encode("utf-8", "surrogateescape"))
                remaining = remaining[end:].lstrip(" \t\r")
            records += line_records
        except ValueError:
            malformed_count += 1
    return records, malformed_count


def warehouse_row(record):
    fields = parse_object(decode_with_replacement(record)).any_case
    return {
        column: as_text(fields.get(name.lower()))
        for column, name in COLUMN_TO_JSON_NAME.items()
    }


def is_complete(row):
    return all(row[column] is not None for column in COLUMNS)


def strict_load(content):
    """Return an uncompressed file's loaded rows and error count. Any error rejects all rows."""
    records, error_count = split_file(content)
    rows = [warehouse_row(record) for record in records]
    for record, row in zip(records, rows):
        fits = all(
            len((row[column] or "").encode()) <= width
            for column, width in COLUMN_WIDTHS.items()
        )
        error_count += not (
            fits
            and is_complete(row)
            and decode_with_replacement(record).encode() == record
        )
    return ([] if error_count else rows), error_count


def cleaning_load(content):
    """Return an archive file's cleaned rows, rejected record count and malformed line count."""
    records, malformed_count = split_file(content)
    rows = [
        {
            column: value
            and value.encode()[: COLUMN_WIDTHS[column]]
            .decode("utf-8", "ignore")
            .rstrip(" ")
            for column, value in row.items()
        }
        for row in map(warehouse_row, records)
        if is_complete(row)
    ]
    return rows, len(records) - len(rows), malformed_count


def raw_files(data_dir, suffix):
    return [
        file
        for file in load(data_dir, "raw_files")
        if file["file_path"].endswith(suffix)
    ]


def load_decoded_deliveries(data_dir):
    """Return deliveries ordered by ``seq_no``, with ``message``, ``status`` and ``event`` added."""
    deliveries = sorted(
        load(data_dir, "alert_deliveries"), key=lambda row: row["seq_no"]
    )
    for delivery in deliveries:
        message = delivery["payload"].decode("utf-8", "replace")
        fields, status, event = (
            parse_object(message),
            "malformed",
            dict.fromkeys(COLUMNS),
        )
        if fields is not None:
            values = [fields.any_case.get(name.lower()) for name in JSON_NAMES]
            status = "wrong_type"
            if all(isinstance(value, str | None) for value in values):
                status = "decoded"
                event = dict(zip(COLUMNS, (value or "" for value in values)))
        delivery.update(message=message, status=status, event=event)
    return deliveries


def joined_claims(data_dir):
    holders_by_policy = {}
    for holder in load(data_dir, "policyholders"):
        holder["channel_y"] = holder.pop("channel")
        holders_by_policy.setdefault(holder["policy_id"], []).append(holder)
    return [
        {"holder_id": None, **holder, **claim, "channel_x": claim["channel"]}
        for claim in load(data_dir, "claims")
        for holder in holders_by_policy.get(claim["policy_id"], [{}])
    ]


def load_labelled_claims(data_dir):
    return [row for row in joined_claims(data_dir) if row["fraud"] in (0, 1)]


def split_sizes(row_count):
    test_size = -(-row_count // 10)
    validation_size = -(-(row_count - test_size) // 10)
    return {
        "train": row_count - test_size - validation_size,
        "validation": validation_size,
        "test": test_size,
    }


def indicators(row):
    names = {f"{column}_{row.get(column) or 'na'}".lower() for column in NOMINALS}
    return names - {"customer_gender_unkown"}


def feature(row, name):
    value = row.get(name)
    if name in NUMERICS:
        return None if value is None or math.isnan(value) else value
    if name in ORDINALS:
        return ORDINALS[name].index(value) if value in ORDINALS[name] else None
    return int(name in indicators(row))


def mean(values):
    non_null = [value for value in values if value is not None]
    return math.fsum(non_null) / len(non_null) if non_null else None


def score(leaves, features):
    def is_satisfied(condition):
        value = features[condition["feature"]]
        if value is None:
            return condition["if_missing"]
        low, high = condition["low"], condition["high"]
        return (low is None or low <= value) and (high is None or value < high)

    margin = sum(
        leaf["leaf_value"] for leaf in leaves if all(map(is_satisfied, leaf["tests"]))
    )
    return 1 / (1 + math.exp(-margin))


def shapley(leaves, features, baseline):
    """Compute exact Shapley values by averaging marginal contributions over all permutations."""
    score_cache = {}

    def score_coalition(coalition):
        if coalition not in score_cache:
            score_cache[coalition] = score(
                leaves, baseline | {name: features[name] for name in coalition}
            )
        return score_cache[coalition]

    contributions = {name: [] for name in baseline}
    for permutation in permutations(baseline):
        for index, name in enumerate(permutation):
            preceding = frozenset(permutation[:index])
            contributions[name].append(
                score_coalition(preceding | {name}) - score_coalition(preceding)
            )
    return {name: mean(values) for name, values in contributions.items()}


def auc(labels, scores):
    positive_scores = [value for label, value in zip(labels, scores) if label == 1]
    negative_scores = [value for label, value in zip(labels, scores) if label == 0]
    return mean(
        [
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        ]
    )
