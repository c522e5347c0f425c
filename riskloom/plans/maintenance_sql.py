"""DuckDB SQL queries for the store's contents after each maintenance job."""

from riskloom.plans.shared_sql import (
    FIELD_LIST,
    MESSAGES,
    STORE,
    count,
    with_decisions_sql,
    json_value,
    scored,
)

BUILD_STORE_LAYOUT = f"""
    SELECT processed_day, risk_level, count(*) AS transactions,
        {count("rule_engine_flag")} AS rule_hits, min(amount) AS min_amount,
        max(amount) AS max_amount, min(processed_at) AS first_processed_at,
        max(processed_at) AS last_processed_at
    FROM {STORE} GROUP BY ALL"""

EXPIRE_OLD_TRANSACTIONS = f"""
    SELECT processed_day, {count("kept")} AS kept_rows, {count("NOT kept")} AS expired_rows,
        min(processed_at) FILTER (kept) AS oldest_kept
    FROM (SELECT *, processed_at >= max(processed_at) OVER () - INTERVAL 30 DAY AS kept
          FROM {STORE})
    GROUP BY ALL"""

_LAST_WEEK = f"""(
    SELECT doc_id, {FIELD_LIST}, risk_level AS previous_risk_level
    FROM {STORE} WHERE weeks_ago = 0)"""

RESCORE_STORE_MERGE = f"""
    SELECT doc_id, model_version, fraud_probability, risk_level, previous_risk_level
    FROM {with_decisions_sql(scored(_LAST_WEEK))}
    UNION ALL
    SELECT doc_id, NULL, fraud_probability, risk_level, risk_level
    FROM {STORE} WHERE weeks_ago > 0"""

_NUMBER = json_value("step", "DOUBLE")
_TEXT = json_value("step", "VARCHAR")
_REPAIRED_DEAD_LETTERS = f"""(
    SELECT partition_no, msg_offset, {FIELD_LIST} FROM (
        SELECT * REPLACE (CASE WHEN {_NUMBER} = floor({_NUMBER}) THEN TRY_CAST({_NUMBER} AS INT)
            WHEN regexp_full_match({_TEXT}, '-?[0-9]+') THEN TRY_CAST({_TEXT} AS INT) END AS step)
        FROM {MESSAGES} WHERE step IS NULL))"""

REDRIVE_DEAD_LETTERS = f"""
    SELECT partition_no, msg_offset, step IS NOT NULL AS repaired, step, fraud_probability
    FROM {scored(_REPAIRED_DEAD_LETTERS)}"""

DEDUPE_STORE = f"""
    SELECT doc_id, processed_at, count(*) OVER same AS copies,
        max(processed_at) OVER same AS last_written_at
    FROM {STORE} WINDOW same AS (PARTITION BY {FIELD_LIST})
    QUALIFY row_number() OVER (same ORDER BY processed_at, doc_id) = 1"""
