"""Exact distances between reference and current feature distributions.

Current rows have a ``period`` column, and each period is compared with the same reference.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from riskloom.functions.sql import (
    double,
    aliased_columns,
    inline_structs,
    struct,
    total,
    with_columns,
)
from riskloom.operators.ordered import (
    partition_by_range,
    estimate_sort_partitions,
    with_preceding_aggregates,
)
from riskloom.sources.tables import create_local_df

# Sentinel period for the reference data. Current periods are numbered from 0.
REFERENCE_PERIOD = -1
# Keeps the normalised Wasserstein distance finite when a feature is constant in the reference.
MIN_SCALE = 0.001


def category_counts(
    df: DataFrame, features: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return the weighted row count (``n``) per ``period``, ``feature`` and non-null ``category``."""
    combinations = df.groupBy("period", *features).agg(
        *aliased_columns(n=f"sum({weight})")
    )
    category_structs = (
        struct(feature=f"'{name}'", category=f"string({name})") for name in features
    )
    return (
        combinations.selectExpr("period", "n", inline_structs(*category_structs))
        .filter("category IS NOT NULL")
        .groupBy("period", "feature", "category")
        .agg(*aliased_columns(n="sum(n)"))
    )


def categorical_distances(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two :func:`category_counts` results for each current period and shared feature.

    ``distance`` is the square root of the Jensen-Shannon divergence. ``chi_square`` and ``degrees``
    are the homogeneity test's statistic and degrees of freedom. Categories missing from a period
    contribute only their total reference count, which avoids replicating the reference per period.
    """
    ref_counts = reference.select("feature", "category", *aliased_columns(known="n"))
    ref_totals = ref_counts.groupBy("feature").agg(
        *aliased_columns(all_known="sum(known)", kinds="count(*)")
    )
    current_totals = current.groupBy("period", "feature").agg(
        *aliased_columns(all_seen="sum(n)")
    )
    # Safe to broadcast: one row per feature and period, regardless of data size or cardinality.
    joined = (
        current.join(ref_counts, ["feature", "category"], "left")
        .join(ref_totals.hint("broadcast"), "feature")
        .join(current_totals.hint("broadcast"), ["period", "feature"])
    )
    proportions = with_columns(
        joined, p="coalesce(known, 0) / all_known", q="n / all_seen"
    )
    divergence_term = "if(p > 0, p * ln(2 * p / (p + q)), 0) + q * ln(2 * q / (p + q))"
    chi_square_term = "pow(p - q, 2) * all_known * all_seen / (coalesce(known, 0) + n)"
    missing_mass = f"(all_known - {total('known')}) / all_known"
    return (
        proportions.groupBy("period", "feature", "all_known", "kinds", "all_seen")
        .agg(
            *aliased_columns(
                distance=f"sqrt(greatest(sum({divergence_term}) + {missing_mass} * ln(2), 0) / 2)",
                chi_square=f"sum({chi_square_term}) + {missing_mass} * all_seen",
                degrees="kinds + count_if(known IS NULL) - 1",
            )
        )
        .select("period", "feature", "distance", "chi_square", "degrees")
    )


def value_counts(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Materialize row counts (``n``) per ``feature`` and non-null ``value`` or ``category``.

    This is the only scan of the features. Counts are per ``period``, range-partitioned into blocks.
    """
    feature_structs = [
        struct(feature=f"'{name}'", value=f"double({name})", category="string(NULL)")
        for name in numeric_cols
    ] + [
        struct(feature=f"'{name}'", value="double(NULL)", category=f"string({name})")
        for name in categorical_cols
    ]
    counts = (
        df.selectExpr("period", inline_structs(*feature_structs))
        .filter("value IS NOT NULL OR category IS NOT NULL")
        .groupBy("feature", "value", "category", "period")
        .agg(*aliased_columns(n="count(*)"))
    )
    num_partitions = estimate_sort_partitions(
        df.sparkSession, df.count() * len(numeric_cols)
    )
    return partition_by_range(
        counts, "feature", "value", "category", tasks=num_partitions, cut_by="value"
    )


def profile(counts: DataFrame) -> dict[tuple[int, str], Row]:
    """Collect ``size`` and, if numeric, ``mean`` per period and feature from :func:`value_counts`."""
    summaries = counts.groupBy("period", "feature").agg(
        *aliased_columns(size="sum(n)", mean="sum(n * value) / sum(n)")
    )
    return {(row.period, row.feature): row for row in summaries.collect()}


def numeric_distances(
    counts: DataFrame, profiles: Mapping[tuple[int, str], Row]
) -> DataFrame:
    """Compare each period with ``REFERENCE_PERIOD``, using :func:`value_counts` and :func:`profile`.

    ``distance`` is the Wasserstein-1 distance normalised by the reference standard deviation, and
    ``ks`` is the Kolmogorov-Smirnov statistic. No row is returned if either sample is empty.

    Cumulative counts for the reference and all periods are computed in one ordered pass. Counts are
    shuffled and sorted in long format; only the block being processed has a column per period.
    """
    periods = sorted({REFERENCE_PERIOD, 0, *(period for period, _ in profiles)})
    prefixes = {period: f"side{index}" for index, period in enumerate(periods)}
    ref_prefix = prefixes[REFERENCE_PERIOD]
    feature_stats = [
        {"feature": feature, "mean": row.mean}
        | {
            f"{prefixes[p]}_size": profiles[p, feature].size
            for p in prefixes
            if (p, feature) in profiles
        }
        for (period, feature), row in profiles.items()
        if period == REFERENCE_PERIOD
    ]
    stats_schema = {"feature": "string", "mean": "double"}
    stats_schema |= {f"{prefix}_size": "bigint" for prefix in prefixes.values()}

    weights = {
        prefix: f"if(period = {period}, n, 0)" for period, prefix in prefixes.items()
    }
    num_values = sum(row.size for row in profiles.values() if row.mean is not None)
    cumulative_counts = with_preceding_aggregates(
        counts.filter("value IS NOT NULL"),
        keys=["feature"],
        order="value",
        block="block",
        sums={f"{prefix}_below": weight for prefix, weight in weights.items()},
        lags={"previous": "value"},
        tasks=estimate_sort_partitions(counts.sparkSession, num_values),
    )
    ref_stddev = (
        f"sqrt(sum({weights[ref_prefix]} / {ref_prefix}_size * pow(value - mean, 2)))"
    )
    metrics = {}
    for period in periods[1:]:
        prefix = prefixes[period]
        cdf_diff = (
            f"{ref_prefix}_below / {ref_prefix}_size - {prefix}_below / {prefix}_size"
        )
        # Each value has one row per period; only the first row's totals exclude the value itself.
        abs_cdf_diff = f"if(value <=> previous, NULL, abs({cdf_diff}))"
        wasserstein = f"sum({abs_cdf_diff} * coalesce(value - previous, 0))"
        distance = f"{wasserstein} / greatest({ref_stddev}, {double(MIN_SCALE)})"
        metrics[prefix] = struct(
            period=str(period), distance=distance, ks=f"max({abs_cdf_diff})"
        )
    return (
        cumulative_counts.join(
            create_local_df(counts.sparkSession, feature_stats, stats_schema), "feature"
        )
        .groupBy("feature")
        .agg(*aliased_columns(**metrics))
        .selectExpr("feature", inline_structs(*metrics))
        .filter("ks IS NOT NULL")
    )
