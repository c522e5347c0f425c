"""DuckDB SQL queries for the account investigation reports."""

from riskloom.plans.shared_sql import STORE, count

ACCOUNT_RISK_PROFILE = f"""
    SELECT account, {count("sends")} AS sent, {count("NOT sends")} AS received,
        coalesce(sum(amount) FILTER (sends), 0) AS sent_amount,
        coalesce(sum(amount) FILTER (NOT sends), 0) AS received_amount,
        {count("sends AND fraud_flag")} AS flagged_sent,
        {count("NOT sends AND fraud_flag")} AS flagged_received,
        count(DISTINCT nameDest) FILTER (sends) AS recipients,
        max(fraud_probability) AS max_probability, max(processed_at) AS last_seen
    FROM (SELECT *, unnest([nameOrig, nameDest]) AS account, unnest([true, false]) AS sends
          FROM {STORE})
    WHERE account IS NOT NULL GROUP BY account"""

TOP_FLAGGED_RECIPIENTS = f"""
    SELECT processed_day, row_number() OVER (
            PARTITION BY processed_day ORDER BY flagged DESC, senders DESC, nameDest
        )::INT AS position,
        nameDest, flagged, senders, flagged_amount
    FROM (SELECT processed_day, nameDest, count(*) AS flagged, count(DISTINCT nameOrig) AS senders,
              coalesce(sum(amount), 0) AS flagged_amount
          FROM {STORE} WHERE fraud_flag AND nameDest IS NOT NULL GROUP BY ALL)
    QUALIFY position <= 10"""

TRANSFER_CASHOUT_PAIRS = f"""
    SELECT t.doc_id AS transfer_doc_id, first(c.doc_id ORDER BY c.step, c.doc_id) AS cashout_doc_id,
        t.nameDest AS account, t.amount, min(c.step - t.step) AS steps_between, count(*) AS matches
    FROM {STORE} t JOIN {STORE} c ON c.nameOrig = t.nameDest AND c.amount = t.amount
    WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND t.amount > 0
        AND c.step::BIGINT - t.step BETWEEN 0 AND 24
    GROUP BY ALL"""

FLAGGED_ACCOUNT_RINGS = f"""
    WITH RECURSIVE links AS (
        SELECT nameOrig AS a, nameDest AS b FROM {STORE}
        WHERE fraud_flag AND type = 'TRANSFER' AND a IS NOT NULL AND b IS NOT NULL),
    neighbours AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
    labels(account, label) AS (
        SELECT a, a FROM neighbours
        UNION
        SELECT b, label FROM labels JOIN neighbours ON a = account WHERE label < b),
    members AS (SELECT account, min(label) AS ring_id FROM labels GROUP BY account),
    traffic AS (
        SELECT ring_id, count(*) AS ring_transfers
        FROM links JOIN members ON a = account GROUP BY ring_id)
    SELECT account, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_accounts, ring_transfers
    FROM members JOIN traffic USING (ring_id)"""

FLAGGED_FUNDS_TRACE = f"""
    WITH RECURSIVE moves AS (
        FROM {STORE} WHERE type IN ('TRANSFER', 'CASH_OUT') AND nameDest IS NOT NULL),
    reached(account, step, hops) USING KEY (account, step) AS (
        SELECT DISTINCT nameDest, step, 1 FROM moves WHERE rule_engine_flag
        UNION ALL
        SELECT DISTINCT m.nameDest, m.step, r.hops + 1
        FROM reached r JOIN moves m ON m.nameOrig = r.account
        ANTI JOIN recurring.reached seen ON seen.account = m.nameDest AND seen.step = m.step
        WHERE m.step::BIGINT - r.step BETWEEN 0 AND 24)
    SELECT account, min(hops) AS hops, min(step) AS first_step FROM reached GROUP BY account"""
