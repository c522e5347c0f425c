"""DuckDB reference queries for the dashboard pages."""

from riskloom.plans import reports_sql
from riskloom.plans.shared_sql import FIELD_LIST, STORE

_POSITION = "row_number() OVER (ORDER BY processed_at DESC, doc_id)::INT AS position"
_RECENT = (
    f"WITH recent AS (FROM {STORE} ORDER BY processed_at DESC, doc_id LIMIT 10000)"
)
_AMOUNT_TEXT = "format('${:,.2f}', amount) AS amount_text"

RECENT_TRANSACTIONS = f"""{_RECENT}
    SELECT {_POSITION}, doc_id, {FIELD_LIST}, fraud_probability, processed_at FROM recent"""

DASHBOARD_OVERVIEW = f"""{_RECENT}
    SELECT *, (SELECT max(processed_at) FROM recent) AS last_sync,
        (SELECT count(*) FROM scored_transactions) AS total_docs
    FROM ({reports_sql.kpis_sql("recent")})"""

DASHBOARD_ANALYTICS = f"""{_RECENT}
    SELECT 'type_rate' AS panel, type AS item, rate AS value
    FROM ({reports_sql.fraud_rate_by_type_sql("recent")})
    UNION ALL
    SELECT 'type_amount', type, avg_amount FROM ({reports_sql.exposure_by_type_sql("recent")})
    UNION ALL
    SELECT 'overlap', category, transactions FROM ({reports_sql.overlap("recent")})
    UNION ALL
    SELECT 'score_bin', bin::VARCHAR, transactions
    FROM ({reports_sql.score_histogram_sql("recent")})"""

DASHBOARD_EXPLORER = f"""{_RECENT}
    SELECT {_POSITION}, doc_id, processed_at, type, nameOrig, nameDest, risk_level, {_AMOUNT_TEXT},
        printf('%.4f', fraud_probability) AS probability_text
    FROM recent WHERE type IN ('TRANSFER', 'CASH_OUT') AND risk_level IN ('HIGH', 'MEDIUM')
    ORDER BY position LIMIT 100"""

DASHBOARD_ALERTS = f"""{_RECENT}
    SELECT {_POSITION}, doc_id, nameOrig, type, nameDest,
        CASE WHEN fraud_probability >= 0.7 THEN 'HIGH' WHEN fraud_probability >= 0.3 THEN 'MED'
            ELSE 'LOW' END AS badge,
        printf('%.1f%%', fraud_probability * 100) AS probability_text, {_AMOUNT_TEXT},
        strftime(processed_at, '%H:%M:%S') AS time_text
    FROM recent WHERE fraud_flag ORDER BY position LIMIT 30"""
