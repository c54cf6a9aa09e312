"""DuckDB SQL equivalents of the queries in :mod:`footfall.plans.claims`."""

from footfall.plans.sql_fragments import (
    JOINED_CLAIMS,
    JOINED_INDICATORS,
    ORDINAL_CODES,
    indicator_names,
)

CLAIMS_WITH_HOLDERS = f"SELECT * FROM {JOINED_CLAIMS}"

ORDINALS = f"SELECT claim_id, holder_id, {ORDINAL_CODES} FROM {JOINED_CLAIMS}"

ACTIVE_INDICATORS = f"""
    SELECT * FROM (
        SELECT claim_id, holder_id, unnest({JOINED_INDICATORS}) AS indicator FROM {JOINED_CLAIMS})
    WHERE indicator <> 'customer_gender_unkown'"""

SAVED_LEVEL_INDICATORS = f"""
    WITH named AS (
        SELECT claim_id, coalesce(incident_month BETWEEN 1 AND 6, false) AS old,
               unnest({indicator_names(
                   "incident_type", "collision_type", "incident_severity", "channel")}) AS name
        FROM claims),
    levels AS (SELECT DISTINCT name AS level FROM named WHERE old)
    SELECT claim_id,
           coalesce(list(level ORDER BY level) FILTER (level IS NOT NULL), []) AS indicators,
           count(*) FILTER (level IS NULL)::INT AS unseen,
           (SELECT count(*) FROM levels)::INT AS width
    FROM named LEFT JOIN levels ON name = level WHERE NOT old GROUP BY claim_id"""
