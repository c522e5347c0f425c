"""Detect data drift between live transactions and the model's training data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError
from riskloom.functions import statistics
from riskloom.functions.clock import MICROSECOND, timestamp_literal, micros_between
from riskloom.functions.features import (
    CONTINUOUS_FEATURES,
    INDICATOR_FEATURES,
    with_derived_features,
)
from riskloom.functions.sql import (
    double,
    finite_or_null,
    aliased_columns,
    inline_structs,
    struct,
    with_placeholder_rows,
    with_columns,
)
from riskloom.operators import distances
from riskloom.operators.distances import REFERENCE_PERIOD
from riskloom.operators.recency import (
    WEEK,
    get_last_write_time,
    read_latest_partitions,
    read_recent_transactions,
)
from riskloom.sources.tables import read_table, create_local_df, write_table
from riskloom.sources.workspace import new_run_dir

logger = logging.getLogger(__name__)

# Compare the transaction type as a string, since its encoding depends on the model.
CATEGORICAL = ("type", *INDICATOR_FEATURES)
NUMERIC = (*CONTINUOUS_FEATURES, "hour_of_day")

DRIFT_DISTANCE = 0.1
DRIFT_SHARE = 0.5
SIGNIFICANCE = 0.05
# Number of quantiles per sketch. Each has a relative rank error of at most 1 / SKETCH_POINTS.
SKETCH_POINTS = 500

_SIDES = {"reference": REFERENCE_PERIOD, "current": 0}
_COMPARED = {
    "period": "int",
    "feature": "string",
    "method": "string",
    "reference_n": "bigint",
    "current_n": "bigint",
}


def select_drift_features(
    transactions: DataFrame, period: str | int, kind: str = "type"
) -> DataFrame:
    """Select the monitored features, tagged with ``period``. Labels and names are excluded."""
    features = with_columns(
        with_derived_features(transactions),
        period=str(period),
        amount_to_balance_ratio=finite_or_null("amount_to_balance_ratio"),
    )
    return features.selectExpr("period", *NUMERIC, kind, *INDICATOR_FEATURES)


def _resolve_type_column(reference: DataFrame, current: DataFrame) -> str:
    """Return ``type``, falling back to ``type_encoded`` since feature tables omit the raw type."""
    for name in ("type", "type_encoded"):
        if name in reference.columns and name in current.columns:
            return name
    raise MissingInputError("both tables need the column type, or both type_encoded")


def _union_reference_and_current(reference: DataFrame, current: DataFrame) -> DataFrame:
    return select_drift_features(reference, REFERENCE_PERIOD).union(
        select_drift_features(current, 0)
    )


def build_drift_condition(threshold: float = DRIFT_DISTANCE) -> str:
    """Build the drift predicate on ``distance``. A null distance is treated as no drift."""
    return f"coalesce(distance >= {double(threshold)}, false)"


def compute_feature_distances(
    reference: DataFrame,
    current: DataFrame,
    period: str | None = None,
    threshold: float = DRIFT_DISTANCE,
) -> DataFrame:
    """Compute each feature's exact distribution distance between two transaction or feature tables.

    ``period`` is a SQL expression that assigns a 0-based period to each row of ``current``. Each
    period is compared with the reference separately.
    """
    type_col = _resolve_type_column(reference, current)
    reference_features = select_drift_features(reference, REFERENCE_PERIOD, type_col)
    combined = reference_features.union(
        select_drift_features(current, period or 0, type_col)
    )
    counts = distances.value_counts(combined, NUMERIC, (type_col, *INDICATOR_FEATURES))
    profiles = distances.profile(counts)

    def get_sample_size(period_id: int, feature: str) -> int:
        return (
            profiles[period_id, feature].size if (period_id, feature) in profiles else 0
        )

    report_rows = [
        {
            "period": period_id,
            "feature": feature,
            "method": "wasserstein" if feature in NUMERIC else "jensen_shannon",
            "reference_n": get_sample_size(REFERENCE_PERIOD, feature),
            "current_n": get_sample_size(period_id, feature),
        }
        for period_id in (
            {period_id for period_id, _ in profiles} - {REFERENCE_PERIOD}
            if period
            else {0}
        )
        for feature in (*NUMERIC, type_col, *INDICATOR_FEATURES)
    ]
    category_counts = counts.filter("category IS NOT NULL")
    categorical_distances = distances.categorical_distances(
        category_counts.filter(f"period = {REFERENCE_PERIOD}"),
        category_counts.filter(f"period != {REFERENCE_PERIOD}"),
    )
    feature_distances = distances.numeric_distances(counts, profiles).unionByName(
        categorical_distances, allowMissingColumns=True
    )
    report = create_local_df(reference.sparkSession, report_rows, _COMPARED).join(
        feature_distances, ["period", "feature"], "left"
    )
    return with_columns(report, drifted=build_drift_condition(threshold))


def verdict(report: DataFrame, min_drift_share: float = DRIFT_SHARE) -> DataFrame:
    """Summarize a :func:`compute_feature_distances` report in one row.

    Retraining is suggested if the fraction of drifted features is at least ``min_drift_share``.
    """
    return report.select(
        *aliased_columns(
            features="int(count(*))",
            drifted_features="int(count_if(drifted))",
            drift_share="avg(int(drifted))",
            dataset_drift=f"avg(int(drifted)) >= {double(min_drift_share)}",
        )
    ).selectExpr("*", "dataset_drift AS suggest_retraining")


def detect(reference: DataFrame, current: DataFrame, output: str) -> DataFrame:
    """Write each feature's distance to ``output``, log it, and return the :func:`verdict`."""
    report = write_table(
        _select_report_columns(compute_feature_distances(reference, current)), output
    )
    for row in report.collect():
        level = logging.WARNING if row.drifted else logging.INFO
        logger.log(level, "%s: %s distance %s", row.feature, row.method, row.distance)
    return verdict(report)


def _select_report_columns(report: DataFrame) -> DataFrame:
    return report.select(
        "feature", "method", "reference_n", "current_n", "distance", "ks", "drifted"
    )


def read_reference_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the default drift inputs: the history and the latest week of scored transactions."""
    return read_table(spark, data_dir, "tx_history"), read_recent_transactions(
        spark, data_dir, WEEK
    )


def detect_dataset_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check whether the latest week has drifted enough from the history to warrant retraining."""
    return detect(
        *read_reference_and_current(spark, data_dir),
        output or new_run_dir(spark, "drift"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature drift between the latest week's transactions and the history."""
    return _select_report_columns(
        compute_feature_distances(*read_reference_and_current(spark, data_dir))
    )


def weekly_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift check for every week in the store to identify when the data changed."""
    scored = read_table(spark, data_dir, "scored_transactions")
    age_micros = micros_between(
        "processed_at",
        timestamp_literal(
            get_last_write_time(read_latest_partitions(spark, data_dir, 1))
        ),
    )
    history = read_table(spark, data_dir, "tx_history")
    return compute_feature_distances(
        history, scored, period=f"int({age_micros} div {WEEK // MICROSECOND})"
    ).selectExpr(
        "period AS weeks_ago",
        "feature",
        "distance",
        "drifted",
        f"avg(int(drifted)) OVER (PARTITION BY period) >= {double(DRIFT_SHARE)} AS dataset_drift",
    )


def build_significance_report(
    reference: DataFrame, current: DataFrame, level: float = SIGNIFICANCE
) -> DataFrame:
    """Report a two-sample test, the distance and both datasets' summary statistics per feature.

    Numeric features use the Kolmogorov-Smirnov test and categorical features the chi-square test.
    On large tables even tiny differences are ``significant``; ``drifted`` reflects the effect size.
    """
    is_numeric = "method = 'wasserstein'"
    test_results = with_columns(
        compute_feature_distances(reference, current),
        test=f"if({is_numeric}, 'kolmogorov_smirnov', 'chi_square')",
        statistic=f"if({is_numeric}, ks, chi_square)",
        p_value=f"""if({is_numeric},
            {statistics.kolmogorov_p_value("ks", "reference_n", "current_n")},
            {statistics.chi_square_p_value("chi_square", "degrees")})""",
    ).selectExpr(
        "feature",
        "test",
        "statistic",
        "p_value",
        f"coalesce(p_value < {double(level)}, false) AS significant",
        "method",
        "distance",
        "drifted",
        "reference_n",
        "current_n",
    )
    return test_results.join(
        _compute_summary_stats(reference, current), "feature", "left"
    )


def _compute_summary_stats(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the numeric mean, stddev, min and max and the categorical mode, pivoted by period."""
    combined = _union_reference_and_current(reference, current)
    agg_funcs = {"mean": "avg", "stddev": "stddev_pop", "min": "min", "max": "max"}
    numeric_aggs = {
        name: struct(
            feature=f"'{name}'",
            **{stat: f"{f}(double({name}))" for stat, f in agg_funcs.items()},
        )
        for name in (*NUMERIC, *INDICATOR_FEATURES)
    }
    numeric_stats = (
        combined.groupBy("period")
        .agg(*aliased_columns(**numeric_aggs))
        .selectExpr("period", inline_structs(*numeric_aggs))
    )
    mode_aggs = {
        "mode": "max_by(category, struct(n, category))",
        "mode_share": "max(n) / sum(n)",
    }
    grouped_counts = distances.category_counts(combined, CATEGORICAL).groupBy(
        "period", "feature"
    )
    stats = numeric_stats.unionByName(
        grouped_counts.agg(*aliased_columns(**mode_aggs)), allowMissingColumns=True
    )
    pivot_aggs = {
        f"{dataset}_{stat}": f"max(if(period = {period}, `{stat}`, NULL))"
        for stat in (*agg_funcs, *mode_aggs)
        for dataset, period in _SIDES.items()
    }
    return stats.groupBy("feature").agg(*aliased_columns(**pivot_aggs))


def drift_significance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the significance report for the latest week's transactions against the history."""
    return build_significance_report(*read_reference_and_current(spark, data_dir))


def estimate_drift(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Estimate medians and the Kolmogorov-Smirnov (KS) statistic for each continuous feature.

    Uses quantile sketches, which need one scan and no shuffle of the input rows. Each dataset's CDF
    is accurate to within ``2 / SKETCH_POINTS``, so the KS statistic is accurate to within 0.008.
    """
    percentiles = (
        "array("
        + ", ".join(f"{k / SKETCH_POINTS}D" for k in range(1, SKETCH_POINTS + 1))
        + ")"
    )
    sketches = {
        name: struct(
            feature=f"'{name}'",
            n=f"count({name})",
            points=f"percentile_approx({name}, {percentiles}, {SKETCH_POINTS})",
        )
        for name in CONTINUOUS_FEATURES
    }
    pivot_aggs = {
        f"{dataset}_{stat}": f"max(if(period = {period}, {stat}, NULL))"
        for stat in ("n", "points")
        for dataset, period in _SIDES.items()
    }
    cum_counts = [
        f"size(filter({dataset}_points, point -> point <= x))" for dataset in _SIDES
    ]
    count_diffs = f"transform(concat(reference_points, current_points), x -> abs({' - '.join(cum_counts)}))"
    return (
        with_placeholder_rows(
            _union_reference_and_current(reference, current), period="0"
        )
        .groupBy("period")
        .agg(*aliased_columns(**sketches))
        .selectExpr("period", inline_structs(*sketches))
        .groupBy("feature")
        .agg(*aliased_columns(**pivot_aggs))
        .selectExpr(
            "feature",
            *(f"coalesce({dataset}_n, 0) AS {dataset}_n" for dataset in _SIDES),
            f"array_max({count_diffs}) / {SKETCH_POINTS} AS ks",
            *(
                f"get({dataset}_points, {SKETCH_POINTS // 2 - 1}) AS {dataset}_median"
                for dataset in _SIDES
            ),
        )
    )


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate how the latest week's amounts and balances have drifted from the history."""
    return estimate_drift(*read_reference_and_current(spark, data_dir))
