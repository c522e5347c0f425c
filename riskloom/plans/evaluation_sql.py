"""DuckDB SQL queries for evaluating registered models."""

from riskloom.plans.shared_sql import (
    FEATURE_LIST,
    FEATURES,
    HISTORY,
    LATEST_VERSION,
    PRECISION_RECALL_F1,
    SPLIT_HISTORY,
    auc,
    count,
    with_model_features_sql,
    confusion_counts_sql,
    predicted,
    scored,
)

_TEST_SPLIT = f"(FROM {SPLIT_HISTORY} WHERE split = 'test')"
_SCORED_TEST_CTE = f"WITH tested AS MATERIALIZED {scored(_TEST_SPLIT)}"

EVALUATE_LATEST_MODEL = f"""{_SCORED_TEST_CTE}
    SELECT {LATEST_VERSION} AS model_version, test_rows, unscored, tn, fp, fn, tp, {PRECISION_RECALL_F1},
        (SELECT auc_roc FROM {auc("tested")}) AS auc_roc
    FROM (SELECT count(*) AS test_rows, {count("fraud_probability IS NULL")} AS unscored,
              {confusion_counts_sql()}
          FROM tested)"""

BOOSTING_ROUND_CURVE = f"""{_SCORED_TEST_CTE}
    SELECT tree_no, avg(ln(1 + exp(if(isFraud = 1, -margin, margin)))) AS log_loss,
        {count("isFraud = 0 AND margin > 0")} AS fp, {count("isFraud = 1 AND margin <= 0")} AS fn
    FROM (SELECT tree_no, isFraud, base_margin + list_sum(leaves[1:tree_no]) AS margin
          FROM (SELECT tree_no FROM model_trees WHERE model_version = {LATEST_VERSION})
          LEFT JOIN tested ON true)
    GROUP BY tree_no"""

_ROWS_PER_VERSION = f"""(
    SELECT *, unnest((SELECT list(model_version) FROM model_registry)) AS wanted
    FROM {HISTORY} WHERE isFraud IN (0, 1))"""

COMPARE_MODEL_VERSIONS = f"""
    WITH judged AS MATERIALIZED (
        SELECT model_version, isFraud, fraud_probability,
            arg_max(fraud_probability, model_version) OVER (PARTITION BY tx_id) AS latest
        FROM {scored(_ROWS_PER_VERSION, "wanted")})
    SELECT model_version, scored, auc_roc, {PRECISION_RECALL_F1}, disagreements
    FROM (SELECT model_version, count(fraud_probability) AS scored, {confusion_counts_sql()},
              {count("(fraud_probability > 0.5) != (latest > 0.5)")} AS disagreements
          FROM model_registry LEFT JOIN judged USING (model_version) GROUP BY model_version)
    LEFT JOIN {auc("judged", "model_version")} ON grp = model_version"""

_BOTH_ENCODINGS = f"""(
    SELECT * REPLACE (if(served, serving_idx, type_encoded) AS type_encoded)
    FROM (SELECT *, unnest([false, true]) AS served, type_encoded AS trained_idx,
              coalesce(list_position(['PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN'], type),
                  0) - 1 AS serving_idx
          FROM {with_model_features_sql(HISTORY)}))"""

TYPE_MAPPING_SKEW = f"""
    SELECT type, trained_idx, serving_idx, count(*) AS transactions,
        {count("low <= 0.5 AND high > 0.5")} AS flipped,
        avg(high - low) AS mean_abs_change, max(high - low) AS max_abs_change
    FROM (SELECT tx_id, type, trained_idx, serving_idx,
              min(fraud_probability) AS low, max(fraud_probability) AS high
          FROM {predicted(_BOTH_ENCODINGS)} WHERE fraud_probability IS NOT NULL GROUP BY ALL)
    GROUP BY ALL"""

_ABLATED_FEATURES = ", ".join(
    f"if(feature = '{name}', median, {name}) AS {name}" for name in FEATURES
)

FEATURE_IMPORTANCE = f"""
    WITH complete AS MATERIALIZED (
        FROM {with_model_features_sql(HISTORY)} WHERE isFraud IN (0, 1) AND list_count([{FEATURE_LIST}]) = 11),
    medians AS (
        SELECT feature, list(value ORDER BY value)[(count(*) + 1) // 2] AS median
        FROM (SELECT unnest({FEATURES}) AS feature, unnest([{FEATURE_LIST}]) AS value FROM complete)
        GROUP BY feature),
    frozen AS (SELECT * REPLACE ({_ABLATED_FEATURES}) FROM complete, medians),
    tested AS (
        SELECT unnest([feature_cols[n.feature_idx + 1] FOR n IN nodes]) AS name
        FROM model_trees JOIN model_registry USING (model_version) WHERE model_version = {LATEST_VERSION})
    SELECT feature, (SELECT count(*) FROM tested WHERE name = feature) AS splits, median,
        auc_roc AS auc_without, (SELECT auc_roc FROM {auc(predicted("complete"))}) AS auc_full
    FROM unnest({FEATURES}) features(feature)
    LEFT JOIN medians USING (feature)
    LEFT JOIN {auc(predicted("frozen"), "feature")} ON grp = feature"""
