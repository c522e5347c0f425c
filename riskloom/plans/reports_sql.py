"""DuckDB reference queries for the reports over all stored transactions."""

from riskloom.plans.shared_sql import STORE, count, ratio


def kpis_sql(relation: str) -> str:
    return f"""
        SELECT count(*) AS throughput, {count("fraud_flag")} AS threats,
            {ratio("threats", "throughput")} AS threat_rate,
            coalesce(sum(amount) FILTER (fraud_flag), 0) AS capital_at_risk,
            avg(fraud_probability) AS risk_index,
            CASE WHEN risk_index < 0.3 THEN 'LOW RISK' WHEN risk_index < 0.7 THEN 'MODERATE RISK'
                WHEN risk_index >= 0.7 THEN 'HIGH RISK' ELSE 'NO DATA' END AS risk_band
        FROM {relation}"""


def fraud_rate_by_type_sql(relation: str) -> str:
    return f"""
        SELECT type, count(amount) AS txs, {count("fraud_flag")} AS frauds,
            100 * frauds / nullif(txs, 0) AS rate
        FROM {relation} WHERE type IS NOT NULL GROUP BY type"""


def exposure_by_type_sql(relation: str) -> str:
    return f"""
        SELECT type, count(*) AS flagged, avg(amount) AS avg_amount
        FROM {relation} WHERE fraud_flag AND type IS NOT NULL GROUP BY type"""


def overlap(relation: str) -> str:
    return f"""
        SELECT CASE WHEN model_flag AND rule_engine_flag THEN 'Both'
                WHEN model_flag THEN 'Model Only' ELSE 'Rule Only' END AS category,
            count(*) AS transactions,
            row_number() OVER (ORDER BY transactions DESC, category)::INT AS position
        FROM {relation} WHERE fraud_flag GROUP BY category"""


def score_histogram_sql(relation: str) -> str:
    return f"""
        SELECT bin::INT AS bin, bin / 50 AS bin_low, (bin + 1) / 50 AS bin_high,
            count(doc_id) AS transactions
        FROM range(50) bins(bin) LEFT JOIN (FROM {relation} WHERE fraud_probability BETWEEN 0 AND 1)
            ON bin = least(floor(fraud_probability * 50), 49)
        GROUP BY bins.bin"""


STORE_KPIS = kpis_sql(STORE)
TYPE_FRAUD_RATE = fraud_rate_by_type_sql(STORE)
TYPE_FLAGGED_AMOUNT = exposure_by_type_sql(STORE)
DETECTOR_OVERLAP = overlap(STORE)
SCORE_HISTOGRAM = score_histogram_sql(STORE)

RISK_DECISIONS = f"""
    SELECT doc_id, model_flag, rule_engine_flag, fraud_flag, rule_triggered, risk_level
    FROM {STORE}"""

FILTERED_TRANSACTIONS = f"""
    SELECT doc_id, processed_at, type, nameOrig, nameDest, amount, fraud_probability, risk_level
    FROM {STORE} WHERE type IN ('TRANSFER', 'PAYMENT') AND risk_level IN ('HIGH', 'MEDIUM')"""

STEP_VOLUME = f"""
    SELECT step, count(amount) AS total, {count("fraud_flag")} AS fraud
    FROM {STORE} GROUP BY step ORDER BY step"""

RISK_LEVEL_COUNTS = f"""
    SELECT risk_level, count(*) AS transactions,
        row_number() OVER (ORDER BY transactions DESC, risk_level)::INT AS position
    FROM {STORE} GROUP BY risk_level"""

STORE_STATUS = f"""
    SELECT type, count(*) AS transactions, sum(count(*)) OVER ()::BIGINT AS total_docs,
        max(max(processed_at)) OVER () AS last_sync
    FROM {STORE} GROUP BY type"""
