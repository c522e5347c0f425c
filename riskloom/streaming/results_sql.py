"""DuckDB SQL for the expected output of each streaming job after it has processed all input."""

from riskloom.plans.monitoring_sql import LOG_LINES
from riskloom.plans.shared_sql import (
    FIELD_LIST,
    HISTORY,
    LATEST_VERSION,
    MESSAGES,
    PREVIOUS_VERSION,
    REPLAYED_LEDGER,
    FRAUD_RULE,
    STORE,
    TOPIC,
    VALID_MESSAGES,
    count,
    with_decisions_sql,
    with_derived_features_sql,
    scored,
    score_by_variant_sql,
)

_DECIDED_MESSAGES = with_decisions_sql(scored(VALID_MESSAGES))

# The rows the scoring stream writes to the store, excluding the processing timestamp.
SCORED_MESSAGES = f"""
    SELECT partition_no, msg_offset, {FIELD_LIST}, balance_drained::BOOL AS balance_drained,
        dest_balance_unchanged::BOOL AS dest_balance_unchanged, amount_to_balance_ratio,
        hour_of_day, is_transfer_or_cashout::BOOL AS is_transfer_or_cashout, type_encoded,
        fraud_probability, model_flag, rule_engine_flag, rule_triggered, fraud_flag, risk_level
    FROM {_DECIDED_MESSAGES}"""

# Closed event-time windows when no late data is dropped, e.g. when all input is in one batch.
CLOSED_WINDOWS_WITHOUT_DROPS = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, sent_at) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end, type, count(*) AS total_transactions,
        {count("fraud_flag")} AS fraud_count
    FROM {_DECIDED_MESSAGES}
    WHERE window_end <= (SELECT max(sent_at) FROM {VALID_MESSAGES}) - INTERVAL 10 MINUTE
    GROUP BY window_start, type"""

# Messages the watermark must not drop: within ten minutes of the max event time seen on arrival.
PUNCTUAL_MESSAGES_PER_WINDOW = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, sent_at) AS window_start, type,
        count(*) AS total_transactions
    FROM (SELECT *, max(sent_at) OVER (ORDER BY arrived_at) AS latest FROM {VALID_MESSAGES})
    WHERE sent_at >= latest - INTERVAL 10 MINUTE GROUP BY ALL"""

STREAM_DEAD_LETTERS = f"""
    SELECT partition_no, msg_offset, hex(payload) AS payload_hex,
        if(is_object, 'bad_step', 'not_object') AS reason
    FROM {MESSAGES} WHERE step IS NULL"""

_FIRST_HALF = """2 * epoch_us(arrived_at)
    < (SELECT epoch_us(min(arrived_at)) + epoch_us(max(arrived_at)) FROM tx_messages)"""

STREAM_RESTART_WITH_NEW_MODEL = f"""
    SELECT partition_no, msg_offset, model_version, fraud_probability
    FROM {scored(VALID_MESSAGES, f"if({_FIRST_HALF}, {PREVIOUS_VERSION}, {LATEST_VERSION})")}"""

STREAM_PUBLISH_PREDICTIONS = f"""
    SELECT partition_no, msg_offset, nameOrig AS msg_key, variant, model_version, fraud_probability
    FROM {score_by_variant_sql(VALID_MESSAGES)}"""

STREAM_FRAUD_RATE_WINDOWS = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end, type, count(*) AS total_transactions,
        {count("fraud_flag")} AS fraud_count, avg(fraud_probability) AS avg_fraud_score,
        sum(amount) AS total_amount
    FROM {_DECIDED_MESSAGES} GROUP BY ALL"""

STREAM_SCORE_ALL_SINKS = f"""
    SELECT unnest(['windows', 'store']) AS sink, window_start, type, total_transactions AS messages,
        fraud_count, avg_fraud_score, total_amount
    FROM ({STREAM_FRAUD_RATE_WINDOWS})
    UNION ALL BY NAME
    SELECT 'dead_letters' AS sink, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start,
        count(*) AS messages
    FROM {MESSAGES} WHERE step IS NULL GROUP BY window_start
    UNION ALL BY NAME
    SELECT 'progress' AS sink, count(*) AS messages FROM tx_messages"""

STREAM_INGEST_COUNTERS = f"""
    SELECT partition_no, date_trunc('hour', arrived_at) AS hour_start, count(step) AS accepted,
        {count("is_object AND step IS NULL")} AS bad_step, {count("NOT is_object")} AS not_object,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
    FROM {MESSAGES} GROUP BY ALL"""

STREAM_LIVE_KPIS = f"""
    SELECT type, risk_level, count(*) AS transactions,
        coalesce(sum(amount) FILTER (risk_level != 'LOW'), 0) AS capital_at_risk,
        avg(fraud_probability) AS avg_fraud_score, max(processed_at) AS last_sync
    FROM {STORE} GROUP BY ALL"""

STREAM_SENDER_EXPOSURE = f"""
    SELECT nameOrig, count(*) AS transactions, coalesce(sum(amount), 0) AS total_amount,
        {count(FRAUD_RULE)} AS rule_hits, max(step) AS last_step,
        last(newbalanceOrig ORDER BY step, arrived_at, partition_no, msg_offset) AS last_balance
    FROM {VALID_MESSAGES} WHERE nameOrig IS NOT NULL GROUP BY nameOrig"""

STREAM_DEDUP_MESSAGES = f"""
    SELECT partition_no, msg_offset, message_id, msg_key, sent_at, arrived_at FROM {TOPIC}
    QUALIFY message_id IS NULL OR row_number() OVER (
        PARTITION BY message_id ORDER BY arrived_at, partition_no, msg_offset) = 1"""

_WATCHED = [
    "type",
    "balance_drained",
    "dest_balance_unchanged",
    "is_transfer_or_cashout",
]
_CATEGORIES = f"""unnest({_WATCHED}) AS feature,
    unnest([{", ".join(f"{name}::VARCHAR" for name in _WATCHED)}]) AS word"""

STREAM_DRIFT_MONITOR = f"""
    WITH live AS (
        SELECT arrived_at::DATE AS arrival_day, {_CATEGORIES} FROM {with_derived_features_sql(VALID_MESSAGES)}),
    counts AS (
        SELECT arrival_day, feature, word, count(word) FILTER (known) AS a,
            count(word) FILTER (NOT known) AS b
        FROM (SELECT *, false AS known FROM live
              UNION ALL
              SELECT arrival_day, {_CATEGORIES}, true
              FROM {with_derived_features_sql(HISTORY)}, (SELECT DISTINCT arrival_day FROM live))
        GROUP BY ALL),
    shares AS (
        SELECT *, a / nullif(sum(a) OVER whole, 0) AS p, b / nullif(sum(b) OVER whole, 0) AS q
        FROM counts WINDOW whole AS (PARTITION BY arrival_day, feature))
    SELECT arrival_day, feature, sum(b)::BIGINT AS current_n,
        sqrt(abs(sum(if(p = 0, 0, p * ln(2 * p / (p + q))) + if(q = 0, 0, q * ln(2 * q / (p + q)))))
            / 2) AS distance,
        coalesce(distance >= 0.1, false) AS drifted
    FROM shares GROUP BY arrival_day, feature"""

ROUTE_CONTAINER_LOGS = f"""
    SELECT event_id, logged_at, container_name, service,
        strftime(logged_at, '%Y.%m.%d') AS log_day, message
    FROM {LOG_LINES}"""

REPLAY_LEDGER_TO_TOPIC = (
    f"SELECT line_id, nameOrig AS msg_key, {FIELD_LIST} FROM {REPLAYED_LEDGER}"
)

_LEVEL_SUMMARY = f"""
    SELECT risk_level, count(*) AS transactions, {count("rule_engine_flag")} AS rule_hits,
        {count("isFraud = 1")} AS labelled_frauds, sum(amount) AS total_amount,
        avg(fraud_probability) AS avg_fraud_score"""

LEDGER_TO_STORE_END_TO_END = f"""{_LEVEL_SUMMARY}
    FROM {with_decisions_sql(scored(REPLAYED_LEDGER))} GROUP BY risk_level"""

ARCHIVE_SCORED_STREAM = f"{_LEVEL_SUMMARY} FROM {_DECIDED_MESSAGES} GROUP BY risk_level"
