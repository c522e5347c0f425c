"""Quality metrics for the stored scores and the fraud rule, evaluated against known labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions import statistics
from riskloom.functions.clock import utc_day
from riskloom.functions.decisions import MODEL_THRESHOLD, IS_RULE_HIT, with_decisions
from riskloom.functions.features import IS_LABELLED, nullify_non_finite
from riskloom.functions.sql import (
    double,
    finite_or_null,
    is_finite,
    aliased_columns,
    inline_structs,
    struct,
    total,
    with_placeholder_rows,
    with_columns,
)
from riskloom.operators.panels import aggregate_by_score_bin
from riskloom.operators.ranking import binned_auc, quality, build_score_histograms
from riskloom.sources.tables import read_table, materialize

AUC_TOLERANCE = 0.002
DETECTORS = {
    "model": "model_flag",
    "rule": "rule_engine_flag",
    "combined": "model_flag OR rule_engine_flag",
    "legacy": "legacy_flag",
}


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored transactions that have both a label and a finite score."""
    scored_df = read_table(spark, data_dir, "scored_transactions")
    return scored_df.filter(f"{IS_LABELLED} AND {is_finite('fraud_probability')}")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and metrics; ``skipped`` counts unlabelled or unscored rows."""
    scored_df = read_table(spark, data_dir, "scored_transactions")
    prediction_expr = (
        f"{finite_or_null('fraud_probability')} > {double(MODEL_THRESHOLD)}"
    )
    return scored_df.select(
        *aliased_columns(
            **statistics.confusion_matrix_aggs(prediction_expr), stored="count(*)"
        )
    ).select(
        "tn",
        "fp",
        "fn",
        "tp",
        *aliased_columns(
            skipped="stored - tn - fp - fn - tp", **statistics.CLASSIFICATION_METRICS
        ),
    )


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, counting tied fraud/non-fraud pairs as 0.5."""
    return quality(_read_labelled_scores(spark, data_dir)).select(
        "positives", "negatives", "auc_roc"
    )


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, precision and recall per UTC day to monitor model degradation."""
    labelled_df = with_columns(
        _read_labelled_scores(spark, data_dir), processed_day=utc_day("processed_at")
    )
    return quality(labelled_df, ["processed_day"]).select(
        "processed_day",
        *aliased_columns(labelled="positives + negatives", frauds="positives"),
        "auc_roc",
        "precision",
        "recall",
    )


def approx_auc_roc(
    spark: SparkSession, data_dir: str, tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Estimate overall and per-type AUC from histograms, with error bounded by ``tolerance``.

    Falls back to the exact AUC for groups whose scores are too tightly clustered for the bins.
    """
    labelled_df = _read_labelled_scores(spark, data_dir)
    output_columns = ("type", "positives", "negatives", "auc_roc")
    histograms_df = with_placeholder_rows(
        _expand_overall_and_per_type(build_score_histograms(labelled_df, ["type"]))
    )
    estimates_df = materialize(binned_auc(histograms_df, ["type"]), "auc-estimates")
    exceeds_tolerance = f"coalesce(max_error, 0) > {double(tolerance)}"
    result_df = estimates_df.filter(f"NOT {exceeds_tolerance}").select(*output_columns)
    fallback_types_df = estimates_df.filter(exceeds_tolerance).selectExpr(
        "type AS rough_type"
    )
    if not fallback_types_df.isEmpty():
        fallback_df = _expand_overall_and_per_type(labelled_df).join(
            fallback_types_df, expr("type <=> rough_type"), "left_semi"
        )
        result_df = result_df.union(
            quality(fallback_df, ["type"]).select(*output_columns)
        )
    return result_df.selectExpr("if(type IS NULL, 'all', 'type') AS scope", "*")


def _expand_overall_and_per_type(df: DataFrame) -> DataFrame:
    """Emit each row with a null ``type`` (the overall group) and with its own type, if any."""
    explode_expr = "explode(if(type IS NULL, array(type), array(NULL, type))) AS type"
    return df.selectExpr("* EXCEPT (type)", explode_expr)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics and alert volume in 1% steps for threshold tuning.

    Rows are pre-aggregated by the number of thresholds they exceed, so only the counts are exploded
    per threshold. Comparing directly with the nearest threshold avoids rounding errors.
    """
    nearest_percent = "rint(least(greatest(fraud_probability, 0), 1) * 100)"
    thresholds_exceeded = (
        f"int({nearest_percent}) + int(fraud_probability > {nearest_percent} / 100)"
    )
    binned_df = _read_labelled_scores(spark, data_dir).select(
        "isFraud", *aliased_columns(exceeded=thresholds_exceeded, rule_hit=IS_RULE_HIT)
    )
    counts_df = (
        with_placeholder_rows(binned_df, exceeded="0")
        .groupBy("exceeded")
        .agg(
            *aliased_columns(
                positives="count_if(isFraud = 1)",
                negatives="count_if(isFraud = 0)",
                rule_hits="count_if(rule_hit)",
            )
        )
    )
    confusion_aggs = statistics.confusion_matrix_aggs(
        "exceeded > percent", "positives", "negatives"
    )
    alerts_expr = "sum(if(exceeded > percent, positives + negatives, rule_hits))"
    rate_columns = aliased_columns(
        precision=statistics.CLASSIFICATION_METRICS["precision"],
        recall=statistics.CLASSIFICATION_METRICS["recall"],
        false_positive_rate=statistics.FALSE_POSITIVE_RATE,
    )
    return (
        counts_df.selectExpr("*", "explode(sequence(0, 100)) AS percent")
        .groupBy("percent")
        .agg(*aliased_columns(**confusion_aggs, alerts=alerts_expr))
        .select("percent", *confusion_aggs, *rate_columns, "alerts")
    )


def detector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics and caught/missed fraud amounts for each of ``DETECTORS``."""
    labelled_df = read_table(spark, data_dir, "scored_transactions").filter(IS_LABELLED)
    flag_totals_df = (
        nullify_non_finite(with_decisions(labelled_df))
        .groupBy(
            "model_flag",
            "rule_engine_flag",
            *aliased_columns(legacy_flag="isFlaggedFraud <=> 1"),
        )
        .agg(
            *aliased_columns(
                positives="count_if(isFraud = 1)",
                negatives="count_if(isFraud = 0)",
                fraud_amount=total("amount", "isFraud = 1"),
            )
        )
    )
    detector_aggs = {
        name: struct(
            detector=f"'{name}'",
            **statistics.confusion_matrix_aggs(flag, "positives", "negatives"),
            caught_amount=total("fraud_amount", flag),
            missed_amount=total("fraud_amount", f"NOT ({flag})"),
        )
        for name, flag in DETECTORS.items()
    }
    return (
        flag_totals_df.select(*aliased_columns(**detector_aggs))
        .selectExpr(inline_structs(*detector_aggs))
        .select(
            "detector",
            "tp",
            "fp",
            "fn",
            "tn",
            *aliased_columns(**statistics.CLASSIFICATION_METRICS),
            "caught_amount",
            "missed_amount",
        )
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing mean score with fraud rate in ten equal-width score bins."""
    return aggregate_by_score_bin(
        _read_labelled_scores(spark, data_dir),
        bins=10,
        transactions="count(isFraud)",
        frauds="count_if(isFraud = 1)",
        mean_probability="avg(fraud_probability)",
        fraud_rate="avg(isFraud)",
        brier="avg(pow(fraud_probability - isFraud, 2))",
    )
