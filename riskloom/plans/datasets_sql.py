"""DuckDB reference queries for training data preparation."""

from riskloom.plans.shared_sql import (
    FEATURE_LIST,
    HISTORY,
    SPLIT_HISTORY,
    count,
    with_model_features_sql,
)

FEATURE_MATRIX = f"SELECT tx_id, {FEATURE_LIST} FROM {with_model_features_sql(HISTORY)}"

FIT_TYPE_MAPPING = """
    SELECT type AS code, (row_number() OVER (ORDER BY min(tx_id)) - 1)::INT AS idx,
        min(tx_id) AS first_tx_id
    FROM tx_history WHERE type IS NOT NULL GROUP BY type"""

STRATIFIED_SPLIT = f"SELECT tx_id, isFraud, split FROM {SPLIT_HISTORY}"

CLASS_WEIGHT = f"""
    SELECT {count("split = 'train' AND isFraud = 0")} AS train_negatives,
        {count("split = 'train' AND isFraud = 1")} AS train_positives,
        (SELECT count(*) FROM tx_history) - count(*) AS ignored_rows,
        train_negatives / nullif(train_positives, 0) AS scale_pos_weight
    FROM {SPLIT_HISTORY}"""
