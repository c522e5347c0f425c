"""Metrics for the investigator dashboard, computed from any DataFrame with decision columns.

Empty input yields an empty DataFrame, or zeros for metrics that are always present, never ``None``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.display import risk_band
from riskloom.functions.sql import aliased_columns, share, total, with_placeholder_rows
from riskloom.operators.ordered import hash_sample

SCORE_BINS = 50
SCATTER_POINTS = 1000


@dataclass(frozen=True)
class View:
    """Filter by type and risk level. ``None`` matches all rows; an empty sequence matches none."""

    types: Sequence[str] | None = None
    risk_levels: Sequence[str] | None = None

    def apply(self, decisions: DataFrame) -> DataFrame:
        if self.types is not None:
            decisions = decisions.filter(col("type").isin(*self.types))
        if self.risk_levels is not None:
            decisions = decisions.filter(col("risk_level").isin(*self.risk_levels))
        return decisions


NO_FILTER = View()


def summary_metrics(decisions: DataFrame) -> DataFrame:
    """Return one row with volume, flagged count, rate and amount, and mean score with its risk band."""
    return decisions.select(
        *aliased_columns(
            throughput="count(*)",
            threats="count_if(fraud_flag)",
            threat_rate=share("count_if(fraud_flag)", "count(*)"),
            capital_at_risk=total("amount", "fraud_flag"),
            risk_index="avg(fraud_probability)",
            risk_band=risk_band("avg(fraud_probability)"),
        )
    )


def volume_by_step(decisions: DataFrame) -> DataFrame:
    """Count rows with a non-null amount and flagged rows per step, in ascending step order."""
    count_cols = aliased_columns(total="count(amount)", fraud="count_if(fraud_flag)")
    return decisions.groupBy("step").agg(*count_cols).orderBy("step")


def rate_by_type(decisions: DataFrame) -> DataFrame:
    """Return flagged rows as a percentage of rows with an amount, for each non-null type."""
    return (
        decisions.filter("type IS NOT NULL")
        .groupBy("type")
        .agg(*aliased_columns(txs="count(amount)", frauds="count_if(fraud_flag)"))
        .selectExpr("*", "try_divide(100 * frauds, txs) AS rate")
    )


def exposure_by_type(decisions: DataFrame) -> DataFrame:
    """Return the count and mean amount of flagged rows for each non-null type that has any."""
    flagged = decisions.filter("fraud_flag AND type IS NOT NULL")
    return flagged.groupBy("type").agg(
        *aliased_columns(flagged="count(*)", avg_amount="avg(amount)")
    )


def overlap(decisions: DataFrame) -> DataFrame:
    """Count rows flagged by the model only, the rule engine only, or both."""
    category = """CASE WHEN NOT rule_engine_flag THEN 'Model Only'
        WHEN model_flag THEN 'Both' ELSE 'Rule Only' END"""
    return _ranked_counts(
        decisions.filter("fraud_flag").select(*aliased_columns(category=category)),
        "category",
    )


def level_counts(decisions: DataFrame) -> DataFrame:
    """Count rows per risk level."""
    return _ranked_counts(decisions, "risk_level")


def _ranked_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per value of a three-valued column, with ``position`` ranked by descending count."""
    counts = df.groupBy(column).agg(*aliased_columns(transactions="count(*)"))
    return counts.selectExpr(
        "*", f"row_number() OVER (ORDER BY transactions DESC, {column}) AS position"
    )


def aggregate_by_score_bin(
    scored: DataFrame, bins: int, **aggregates: str
) -> DataFrame:
    """Aggregate by equal-width score ``bin`` from 0 to 1. The last bin includes 1.

    Each bin is padded with a row of nulls so that empty bins appear. Aggregates must ignore nulls.
    """
    binned = scored.filter("fraud_probability BETWEEN 0 AND 1").selectExpr(
        "*", f"least(int(fraud_probability * {bins}), {bins - 1}) AS bin"
    )
    padded = with_placeholder_rows(binned, bin=f"explode(sequence(0, {bins - 1}))")
    return padded.groupBy("bin").agg(*aliased_columns(**aggregates))


def score_distribution(scored: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Return the score histogram with its bin edges."""
    return aggregate_by_score_bin(
        scored, bins, transactions="count(fraud_probability)"
    ).selectExpr(
        "bin",
        f"bin / {bins} AS bin_low",
        f"(bin + 1) / {bins} AS bin_high",
        "transactions",
    )


def sample_scatter_points(
    decisions: DataFrame, num_points: int = SCATTER_POINTS, seed: int = 42
) -> DataFrame:
    """Return a deterministic uniform sample for the balance vs. amount scatter plot."""
    sampled = hash_sample(decisions, num_points, "doc_id", seed)
    return sampled.select("doc_id", "oldbalanceOrg", "amount", "fraud_flag")
