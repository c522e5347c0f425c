"""Per-group binary classification metrics for fraud scores: ROC AUC and the confusion matrix.

Input rows must have ``isFraud`` (0 or 1) and a ``fraud_probability`` that is finite or null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions import statistics
from riskloom.functions.decisions import MODEL_THRESHOLD
from riskloom.functions.sql import double, aliased_columns, over, total, with_columns

CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
# Score bins per unit of log-odds. Bins are narrowest near 0 and 1, where scores are concentrated.
BINS_PER_LOGIT = 512


def quality(
    scored: DataFrame, keys: Sequence[str] = (), /, **extra_aggs: str
) -> DataFrame:
    """Compute exact ``auc_roc``, class counts, confusion matrix, precision, recall and F1 by group.

    ``extra_aggs`` must be additive. Rows with a null score contribute only to these aggregates.

    Rows are pre-aggregated by score to collapse ties, then range-partitioned evenly. Positive-
    negative pairs are counted within each partition, and cross-partition pairs are derived from
    partition totals, so the data is scanned once and no task sorts an entire group.
    """
    has_score = "fraud_probability IS NOT NULL"
    per_score = scored.groupBy(*keys, "fraud_probability").agg(
        *aliased_columns(
            positives=f"count_if({has_score} AND isFraud = 1)",
            negatives=f"count_if({has_score} AND isFraud = 0)",
            **extra_aggs,
        )
    )
    partitioned = per_score.repartitionByRange(*keys, "fraud_probability").selectExpr(
        "*", "spark_partition_id() AS score_range"
    )
    cum_negatives = f"sum(negatives) {over([*keys, 'score_range'], 'fraud_probability', CUMULATIVE_FRAME)}"
    predicted = f"fraud_probability > {double(MODEL_THRESHOLD)}"
    confusion_aggs = statistics.confusion_matrix_aggs(
        predicted, "positives", "negatives"
    )
    per_range = (
        partitioned.selectExpr(
            "*", f"positives * ({cum_negatives} - negatives / 2) AS wins"
        )
        .groupBy(*keys, "score_range")
        .agg(
            *aliased_columns(
                **_sum_expressions("positives", "negatives", "wins", *extra_aggs),
                **confusion_aggs,
            )
        )
    )
    merged = _merge_ranges(
        per_range, keys, **_sum_expressions(*confusion_aggs, *extra_aggs)
    )
    return with_columns(merged, **statistics.CLASSIFICATION_METRICS)


def build_score_histograms(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a score histogram per group. Tasks shuffle only a few thousand bins for each group."""
    clamped = "least(greatest(fraud_probability, 1e-12D), 1 - 1e-12D)"
    score_bin = f"floor({BINS_PER_LOGIT} * ln({clamped} / (1 - {clamped})))"
    return scored.groupBy(*keys, *aliased_columns(score_range=score_bin)).agg(
        *aliased_columns(
            positives="count_if(isFraud = 1)",
            negatives="count_if(isFraud = 0)",
            lowest="min(fraud_probability)",
            highest="max(fraud_probability)",
        )
    )


def binned_auc(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return class counts, an approximate ``auc_roc`` and its guaranteed error bound ``max_error``.

    ``histograms`` comes from :func:`build_score_histograms`. A pair within one bin counts as a tie,
    with an error of at most 0.5, or none if the bin contains a single distinct score.
    """
    bins = histograms.groupBy(*keys, "score_range").agg(
        *aliased_columns(
            **_sum_expressions("positives", "negatives"),
            mixed="min(lowest) < max(highest)",
        )
    )
    bins_with_wins = with_columns(bins, wins="positives * (negatives / 2)")
    merged = _merge_ranges(bins_with_wins, keys, doubtful=total("wins", "mixed"))
    return with_columns(merged, max_error=_divide_by_pair_count("doubtful")).drop(
        "doubtful"
    )


def _merge_ranges(
    ranges: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute AUC from the concordant pairs within each score range (``wins``) and across them."""
    negatives_below = (
        f"sum(negatives) {over(keys, 'score_range', CUMULATIVE_FRAME)} - negatives"
    )
    return (
        ranges.selectExpr(
            "*", f"wins + double(positives) * ({negatives_below}) AS all_wins"
        )
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                **_sum_expressions("positives", "negatives", "all_wins"), **extra_aggs
            )
        )
        .selectExpr(
            "* EXCEPT (all_wins)", f"{_divide_by_pair_count('all_wins')} AS auc_roc"
        )
    )


def _divide_by_pair_count(numerator: str) -> str:
    return f"try_divide({numerator}, double(positives) * negatives)"


def _sum_expressions(*columns: str) -> dict[str, str]:
    return {name: total(name) for name in columns}
