"""DuckDB SQL queries for reading and auditing the ledger and the topic."""

from riskloom.plans.shared_sql import (
    CHECKED_LEDGER,
    FIELD_LIST,
    FIELDS,
    LABELS,
    LEDGER_RECORDS,
    MESSAGES,
    MONEY_FIELDS,
    TEXT_FIELDS,
    TOPIC,
    VALID_MESSAGES,
    count,
    csv_field,
    json_field,
)


def _lenient_field(name: str) -> str:
    value = f"nullif({csv_field(name)}, '')" if name in TEXT_FIELDS else csv_field(name)
    return f"{value} AS {name}"


def _field_violations_sql(name: str) -> str:
    value = json_field(name)
    valid_types = "'PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN'"
    missing_violation = "NULL" if name in LABELS else "'missing'"
    is_non_finite = f"NOT isfinite({value})" if name in MONEY_FIELDS else "false"
    is_unknown_type = f"{value} NOT IN ({valid_types})" if name == "type" else "false"
    return f"""
        SELECT arrived_at, '{name}', CASE
            WHEN coalesce(json_type(j_{name}), 'NULL') = 'NULL' THEN {missing_violation}
            WHEN {value} IS NULL THEN 'wrong_type'
            WHEN {is_non_finite} THEN 'not_finite' WHEN {is_unknown_type} THEN 'unknown_symbol' END
        FROM parsed WHERE is_object"""


LOAD_LEDGER_CSV = (
    f"SELECT line_id, {', '.join(map(_lenient_field, FIELDS))} FROM {LEDGER_RECORDS}"
)

LEDGER_REJECTS = f"""
    SELECT line_id, file_name, line_text, reason FROM {CHECKED_LEDGER} WHERE reason IS NOT NULL"""

PARSE_TOPIC_MESSAGES = (
    f"SELECT partition_no, msg_offset, {FIELD_LIST} FROM {VALID_MESSAGES}"
)

MESSAGE_SCHEMA_VIOLATIONS = f"""
    WITH parsed AS MATERIALIZED {MESSAGES}
    SELECT field, problem, count(*) AS messages, min(arrived_at) AS first_arrived_at,
        max(arrived_at) AS last_arrived_at
    FROM (SELECT arrived_at, '*' AS field, 'not_object' AS problem FROM parsed WHERE NOT is_object
          UNION ALL {" UNION ALL ".join(map(_field_violations_sql, FIELDS))})
    WHERE problem IS NOT NULL GROUP BY ALL"""

TOPIC_OFFSET_GAPS = f"""
    SELECT partition_no, lag(msg_offset) OVER log + 1 AS first_missing,
        msg_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing,
        lag(arrived_at) OVER log AS arrived_before, arrived_at AS arrived_after
    FROM {TOPIC} WINDOW log AS (PARTITION BY partition_no ORDER BY msg_offset)
    QUALIFY missing > 0"""

LATE_ARRIVAL_REPORT = f"""
    SELECT partition_no, arrived_at::DATE AS arrival_day, count(*) AS messages,
        {count("sent_at IS NULL")} AS no_event_time, {count("sent_at > arrived_at")} AS clock_ahead,
        {count("sent_at < newest - INTERVAL 10 MINUTE")} AS late,
        avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s
    FROM (
        SELECT *, (epoch_us(arrived_at) - epoch_us(sent_at)) / 1e6 AS lag_s,
            max(sent_at) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS newest
        FROM {TOPIC})
    GROUP BY ALL"""
