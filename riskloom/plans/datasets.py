"""Standalone jobs that prepare training data from the labelled transaction history."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.features import FEATURES, with_features
from riskloom.functions.sql import aliased_columns
from riskloom.models.registry import load_latest_model
from riskloom.models.training import build_type_dictionary
from riskloom.operators.splitting import TEST_PERCENT, with_split
from riskloom.sources.tables import read_table, write_table
from riskloom.sources.workspace import new_run_dir


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 11 features per historical transaction, using the latest model's type mapping."""
    history = read_table(spark, data_dir, "tx_history")
    type_mapping = load_latest_model(spark, data_dir).type_mapping
    return with_features(history, type_mapping).select("tx_id", *FEATURES)


def fit_type_mapping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an ordinal encoding of transaction types, in order of first appearance."""
    type_mapping = build_type_dictionary(
        read_table(spark, data_dir, "tx_history"), "tx_id"
    )
    return write_table(
        type_mapping.selectExpr("code", "idx", "first_seen AS first_tx_id"),
        output or new_run_dir(spark, "type-mapping"),
    )


def stratified_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a train/test split of the labelled history, stratified by fraud label."""
    split = with_split(read_table(spark, data_dir, "tx_history"), "tx_id")
    saved = write_table(
        split, output or new_run_dir(spark, "split"), partition_by=["split"]
    )
    return saved.select("tx_id", "isFraud", "split")


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive class weight (``scale_pos_weight``) that balances the training set.

    Split sizes are derived from the class counts, so the split itself is never computed.
    """

    def build_train_size_expr(count_col: str) -> str:
        return f"{count_col} - ({count_col} * {TEST_PERCENT} + 50) div 100"

    counts = read_table(spark, data_dir, "tx_history").select(
        *aliased_columns(
            negatives="count_if(isFraud = 0)",
            positives="count_if(isFraud = 1)",
            n="count(*)",
        )
    )
    return counts.select(
        *aliased_columns(
            train_negatives=build_train_size_expr("negatives"),
            train_positives=build_train_size_expr("positives"),
            ignored_rows="n - negatives - positives",
        )
    ).selectExpr(
        "*", "try_divide(train_negatives, train_positives) AS scale_pos_weight"
    )
