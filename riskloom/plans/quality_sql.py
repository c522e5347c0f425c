"""DuckDB reference queries for the score quality metrics."""

from riskloom.plans.shared_sql import (
    PRECISION_RECALL,
    PRECISION_RECALL_F1,
    STORE,
    auc,
    count,
    confusion_counts_sql,
    ratio,
)

_LABELLED_SCORES_CTE = f"WITH judged AS (FROM {STORE} WHERE isFraud IN (0, 1) AND fraud_probability IS NOT NULL)"

CONFUSION_METRICS = f"""
    SELECT tn, fp, fn, tp, skipped, {PRECISION_RECALL_F1}
    FROM (SELECT {confusion_counts_sql()},
              {count("fraud_probability IS NULL OR coalesce(isFraud, 2) NOT IN (0, 1)")} AS skipped
          FROM {STORE})"""

AUC_ROC = f"""{_LABELLED_SCORES_CTE}
    SELECT {count("isFraud = 1")} AS positives, {count("isFraud = 0")} AS negatives,
        (SELECT auc_roc FROM {auc("judged")}) AS auc_roc
    FROM judged"""

DAILY_MODEL_QUALITY = f"""{_LABELLED_SCORES_CTE}
    SELECT processed_day, labelled, tp + fn AS frauds, auc_roc, {PRECISION_RECALL}
    FROM (SELECT processed_day, count(*) AS labelled, {confusion_counts_sql()} FROM judged GROUP BY ALL)
    JOIN {auc("judged", "processed_day")} ON grp = processed_day"""

THRESHOLD_SWEEP = f"""{_LABELLED_SCORES_CTE}
    SELECT k::INT AS percent, tp, fp, fn, tn, {PRECISION_RECALL},
        {ratio("fp", "fp + tn")} AS false_positive_rate, alerts
    FROM (SELECT k, {confusion_counts_sql("fraud_probability > k / 100")},
              {count("fraud_probability > k / 100 OR rule_engine_flag")} AS alerts
          FROM range(101) percents(k) LEFT JOIN judged ON true GROUP BY k)"""

DETECTOR_QUALITY = f"""
    WITH verdicts AS (
        SELECT detector, isFraud, amount, CASE detector WHEN 'model' THEN model_flag
            WHEN 'rule' THEN rule_engine_flag WHEN 'combined' THEN fraud_flag
            ELSE coalesce(isFlaggedFraud = 1, false) END AS flag
        FROM unnest(['model', 'rule', 'combined', 'legacy']) detectors(detector)
        LEFT JOIN {STORE} ON true)
    SELECT detector, tp, fp, fn, tn, {PRECISION_RECALL_F1}, caught_amount, missed_amount
    FROM (SELECT detector, {confusion_counts_sql("flag")},
              coalesce(sum(amount) FILTER (isFraud = 1 AND flag), 0) AS caught_amount,
              coalesce(sum(amount) FILTER (isFraud = 1 AND NOT flag), 0) AS missed_amount
          FROM verdicts GROUP BY detector)"""

SCORE_CALIBRATION = f"""{_LABELLED_SCORES_CTE}
    SELECT k::INT AS bin, count(doc_id) AS transactions, {count("isFraud = 1")} AS frauds,
        avg(fraud_probability) AS mean_probability, frauds / nullif(transactions, 0) AS fraud_rate,
        avg((fraud_probability - isFraud) ** 2) AS brier
    FROM range(10) bins(k) LEFT JOIN (FROM judged WHERE fraud_probability BETWEEN 0 AND 1)
        ON k = least(floor(fraud_probability * 10), 9)
    GROUP BY k"""
