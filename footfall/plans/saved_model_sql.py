"""DuckDB SQL equivalents of the queries in :mod:`footfall.plans.saved_model`."""

from footfall.plans.sql_fragments import (
    JOINED_CLAIMS,
    JOINED_INDICATORS,
    ORDINAL_CODES,
    indicator_names,
)

_NUMERIC_COLUMNS = [
    "incident_month",
    "incident_hour",
    "num_vehicles",
    "num_witnesses",
    "claim_amount",
    "police_report_available",
    "customer_age",
    "months_as_customer",
    "num_prior_claims",
    "annual_premium",
    "policy_liability",
    "customer_education",
]
_NOMINAL_COLUMNS = [
    "incident_type",
    "collision_type",
    "incident_severity",
    "channel_x",
    "customer_gender",
    "policy_region",
    "channel_y",
]
_STRING_COLUMNS = [
    "police_report_available",
    "policy_liability",
    "customer_education",
    *_NOMINAL_COLUMNS,
]

_SCORED = f"""
    coded AS MATERIALIZED (
        SELECT * REPLACE ({ORDINAL_CODES}), {JOINED_INDICATORS} AS indicators,
               row_number() OVER () AS row_id
        FROM {JOINED_CLAIMS}),
    tests AS (SELECT leaf_id, unnest(tests, recursive := true) FROM model_leaves),
    inputs AS (
        SELECT row_id, feature,
               if(list_contains({_NUMERIC_COLUMNS}, feature),
                  nullif([{", ".join(_NUMERIC_COLUMNS)}][list_position({_NUMERIC_COLUMNS}, feature)], 'nan'),
                  list_contains(indicators, feature)::INT) AS value
        FROM coded, (SELECT DISTINCT feature FROM tests)),
    failed AS (
        SELECT DISTINCT row_id, leaf_id FROM inputs JOIN tests USING (feature)
        WHERE if(value IS NULL, NOT if_missing, value < low OR value >= high)),
    scored AS (
        SELECT coded.*, coalesce(lower(customer_gender) = 'female', false) AS in_facet,
               1 / (1 + exp(coalesce(lost, 0) - (SELECT coalesce(sum(leaf_value), 0)
                                                 FROM model_leaves))) AS score
        FROM coded LEFT JOIN (
            SELECT row_id, sum(leaf_value) AS lost
            FROM failed JOIN model_leaves USING (leaf_id) GROUP BY row_id) USING (row_id)),
    labelled AS (SELECT * FROM scored WHERE fraud IN (0, 1))"""


def _auc_sql(partition_by: str) -> str:
    """Build a SQL fragment that computes AUC with the rank-sum (Mann-Whitney U) formula."""
    return f"""
        count(*) AS row_count, count(*) FILTER (fraud = 1) AS positives,
        (sum(mid_rank) FILTER (fraud = 1) - positives * (positives + 1) / 2)
            / nullif(positives * (row_count - positives), 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS mid_rank
              FROM labelled)"""


SCORES = f"WITH {_SCORED} SELECT claim_id, holder_id, score FROM scored"

PREDICTIONS = f"SELECT *, (score > 0.5)::INT AS predicted FROM ({SCORES})"

PREVIEW = f"""
    WITH {_SCORED}
    SELECT row_number() OVER (ORDER BY claim_id, holder_id)::INT AS position, claim_id, holder_id,
           score AS prediction, fraud AS label
    FROM labelled QUALIFY position <= 5"""

EVALUATION = f"""
    WITH {_SCORED}
    SELECT *, coalesce(auc >= 0.7, false) AS passed FROM (SELECT {_auc_sql("fraud IS NULL")})"""

AUC_BY_SEGMENT = f"""
    WITH {_SCORED}
    SELECT policy_region, incident_type, {_auc_sql("policy_region, incident_type")}
    GROUP BY policy_region, incident_type"""

BIAS = f"""
    WITH {_SCORED}
    SELECT count(*) FILTER (in_facet) AS facet_rows, count(*) FILTER (NOT in_facet) AS other_rows,
           avg((score <= 0.5)::INT) FILTER (in_facet) AS facet_share,
           avg((score <= 0.5)::INT) FILTER (NOT in_facet) AS other_share,
           other_share - facet_share AS dppl
    FROM scored"""

THRESHOLD_COUNTS = f"""
    WITH {_SCORED}
    SELECT threshold_pct,
           count(*) FILTER (flagged AND fraud = 1) AS true_pos,
           count(*) FILTER (flagged AND fraud = 0) AS false_pos,
           count(*) FILTER (NOT flagged AND fraud = 1) AS false_neg,
           count(*) FILTER (NOT flagged AND fraud = 0) AS true_neg,
           avg((NOT flagged)::INT) FILTER (NOT in_facet)
               - avg((NOT flagged)::INT) FILTER (in_facet) AS dppl
    FROM (SELECT range::INT AS threshold_pct, score > range / 100 AS flagged, fraud, in_facet
          FROM range(5, 100, 5) LEFT JOIN labelled ON true)
    GROUP BY threshold_pct"""

CALIBRATION = f"""
    WITH {_SCORED}
    SELECT least(floor(score * 10), 9)::INT AS score_band, count(*) AS row_count,
           avg(score) AS mean_score, avg(fraud) AS fraud_rate, avg(pow(score - fraud, 2)) AS brier
    FROM labelled GROUP BY 1"""

FAIRNESS = f"""
    WITH {_SCORED},
    members AS (
        SELECT fraud, (score > 0.5)::INT AS flagged,
               {indicator_names("customer_gender", "policy_region")} AS facets
        FROM labelled)
    SELECT facet, count(*) FILTER (inside) AS row_count, avg(fraud) FILTER (inside) AS fraud_rate,
           avg(flagged) FILTER (inside AND fraud = 1) AS recall,
           avg(flagged) FILTER (inside AND fraud = 0) AS false_alarm_rate,
           avg(flagged) FILTER (inside) - avg(flagged) FILTER (NOT inside) AS dppl,
           avg(1 - flagged) FILTER (inside) / nullif(avg(1 - flagged) FILTER (NOT inside), 0)
               AS disparate_impact
    FROM (SELECT *, list_contains(facets, facet) AS inside
          FROM members, (SELECT DISTINCT unnest(m.facets) AS facet FROM members m))
    GROUP BY facet"""

_BUCKETS = _STRING_COLUMNS + [
    f"floor(sign({name}) * ln(1 + abs(nullif({name}::DOUBLE, 'nan'))) * 5)::VARCHAR AS {name}"
    for name in _NUMERIC_COLUMNS
    if name not in _STRING_COLUMNS
]

INPUT_DRIFT = f"""
    WITH counts AS (
        SELECT column_name, count(*) FILTER (NOT late) AS earlier, count(*) FILTER (late) AS later
        FROM (SELECT incident_month > 6 AS late, {", ".join(_BUCKETS)}
              FROM {JOINED_CLAIMS} WHERE incident_month BETWEEN 1 AND 12)
        UNPIVOT INCLUDE NULLS (bucket FOR column_name IN ({", ".join(_NUMERIC_COLUMNS + _NOMINAL_COLUMNS)}))
        GROUP BY column_name, bucket),
    shares AS (
        SELECT *, (earlier + 0.5e0) / sum(earlier + 0.5e0) OVER (PARTITION BY column_name) AS p,
               (later + 0.5e0) / sum(later + 0.5e0) OVER (PARTITION BY column_name) AS q
        FROM counts)
    SELECT column_name, count(*) AS buckets,
           if(sum(earlier) * sum(later) > 0, sum((q - p) * ln(q / p)), NULL) AS psi,
           psi > 0.1 AS drifted
    FROM shares GROUP BY column_name"""
