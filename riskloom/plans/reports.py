"""Reports over the whole store of scored transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.decisions import MODEL_THRESHOLD, with_decisions
from riskloom.functions.features import nullify_non_finite
from riskloom.functions.sql import aliased_columns, struct
from riskloom.operators import panels
from riskloom.operators.panels import View
from riskloom.sources.tables import read_table

RISKY_TRANSFERS_AND_PAYMENTS = View(("TRANSFER", "PAYMENT"), ("HIGH", "MEDIUM"))


def _read_with_decisions(
    spark: SparkSession, data_dir: str, threshold: float = MODEL_THRESHOLD
) -> DataFrame:
    """Read stored transactions, add flags and risk levels, and set non-finite values to null."""
    scored_df = read_table(spark, data_dir, "scored_transactions")
    return nullify_non_finite(with_decisions(scored_df, threshold))


def risk_decisions(
    spark: SparkSession, data_dir: str, threshold: float = MODEL_THRESHOLD
) -> DataFrame:
    """Return the model and rule decisions for each transaction at the given model threshold."""
    return _read_with_decisions(spark, data_dir, threshold).select(
        "doc_id",
        "model_flag",
        "rule_engine_flag",
        "fraud_flag",
        "rule_triggered",
        "risk_level",
    )


def filtered_transactions(
    spark: SparkSession,
    data_dir: str,
    dashboard_filter: View = RISKY_TRANSFERS_AND_PAYMENTS,
) -> DataFrame:
    """Return all stored transactions that match the dashboard filter, regardless of age."""
    return dashboard_filter.apply(_read_with_decisions(spark, data_dir)).select(
        "doc_id",
        "processed_at",
        "type",
        "nameOrig",
        "nameDest",
        "amount",
        "fraud_probability",
        "risk_level",
    )


def store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput, threats, capital at risk and the risk index for the whole store."""
    return panels.summary_metrics(_read_with_decisions(spark, data_dir))


def step_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and flagged transactions per hourly step."""
    return panels.volume_by_step(_read_with_decisions(spark, data_dir))


def type_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of flagged transactions per type."""
    return panels.rate_by_type(_read_with_decisions(spark, data_dir))


def type_flagged_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average amount of flagged transactions per type."""
    return panels.exposure_by_type(_read_with_decisions(spark, data_dir))


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored transactions per risk level."""
    return panels.level_counts(_read_with_decisions(spark, data_dir))


def detector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions flagged by the model only, the rule only, or both."""
    return panels.overlap(_read_with_decisions(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the stored scores with 50 equal-width bins."""
    return panels.score_distribution(read_table(spark, data_dir, "scored_transactions"))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 transactions uniformly from the whole store for a scatter plot."""
    return panels.sample_scatter_points(_read_with_decisions(spark, data_dir))


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per filterable type, with the store's row count and last write time."""
    scored_df = read_table(spark, data_dir, "scored_transactions")
    store_stats_df = scored_df.selectExpr(
        struct(total_docs="count(*)", last_sync="max(processed_at)")
    )
    return (
        scored_df.groupBy("type")
        .agg(*aliased_columns(transactions="count(*)"))
        .withColumn("overall", store_stats_df.scalar())
        .select("type", "transactions", col("overall.*"))
    )
