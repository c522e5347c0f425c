"""Platform health reports built from service timings, progress events and container logs.

These inputs have at-least-once delivery, so every report deduplicates them first.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.clock import utc_day, utc_hour
from riskloom.functions.logs import IS_ERROR_MESSAGE, SERVICE_NAME_EXPR
from riskloom.functions.sql import (
    INFINITY,
    double,
    finite_or_null,
    aliased_columns,
    struct,
)
from riskloom.sources.tables import read_table

# Upper bounds, in seconds, of the default histogram buckets in Prometheus clients.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1,
    2.5,
    5,
    7.5,
    10,
)
VALID_LATENCY = f"latency_s >= 0 AND latency_s < {INFINITY}"
# The relative rank error of a latency quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
HEALTH_CHECK_LINES = 100


def _read_timings(
    spark: SparkSession, data_dir: str, condition: str, *columns: str
) -> DataFrame:
    timings_df = read_table(spark, data_dir, "service_timings").filter(condition)
    return timings_df.selectExpr("timing_id", *columns).distinct()


def _read_log_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and deduplicate container log lines.

    Messages are reduced to an error flag before the shuffle because stack traces can be large.
    """
    return (
        read_table(spark, data_dir, "container_logs")
        .selectExpr(
            "event_id",
            "container.name AS container_name",
            f"{IS_ERROR_MESSAGE} AS trouble",
            *columns,
        )
        .distinct()
    )


def variant_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction requests, errors, traffic share and mean latency per model variant."""
    predictions_df = _read_timings(
        spark,
        data_dir,
        "metric = 'prediction'",
        "variant",
        "latency_s",
        "error_text IS NOT NULL AS failed",
    )
    variant_stats_df = predictions_df.groupBy("variant").agg(
        *aliased_columns(
            requests="count(*)",
            errors="count_if(failed)",
            mean_latency_s=f"avg(if({VALID_LATENCY}, latency_s, NULL))",
        )
    )
    return variant_stats_df.selectExpr(
        "variant",
        "requests",
        "errors",
        "requests / sum(requests) OVER () AS share",
        "mean_latency_s",
    )


def producer_delivery_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed deliveries to the topic per hour, with running totals."""
    deliveries_df = _read_timings(
        spark,
        data_dir,
        "metric = 'delivery'",
        f"{utc_hour('started_at')} AS hour_start",
        "error_text IS NOT NULL AS failed",
    )
    hourly_df = deliveries_df.groupBy("hour_start").agg(
        *aliased_columns(produced="count_if(NOT failed)", errors="count_if(failed)")
    )
    # The unpartitioned window processes only one row per hour, regardless of traffic volume.
    return hourly_df.selectExpr(
        "*",
        "errors / (produced + errors) AS error_rate",
        "sum(produced) OVER (ORDER BY hour_start) AS produced_total",
        "sum(errors) OVER (ORDER BY hour_start) AS errors_total",
    )


def latency_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cumulative latency histograms per metric and variant. The last bucket is unbounded."""
    timings_df = _read_timings(
        spark, data_dir, VALID_LATENCY, "metric", "variant", "latency_s"
    )
    count_exprs = {
        double(bound): f"count_if(latency_s <= {double(bound)})"
        for bound in LATENCY_BOUNDS
    }
    count_exprs["double(NULL)"] = "count(*)"
    buckets = ", ".join(
        struct(bucket=str(bucket_no), upper_bound=bound, observations=count_expr)
        for bucket_no, (bound, count_expr) in enumerate(count_exprs.items(), start=1)
    )
    return (
        timings_df.groupBy("metric", "variant")
        .agg(
            *aliased_columns(
                buckets=f"array({buckets})", latency_sum_s="sum(latency_s)"
            )
        )
        .selectExpr("metric", "variant", "inline(buckets)", "latency_sum_s")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency per metric and variant."""
    day_expr = f"{utc_day('started_at')} AS started_day"
    timings_df = _read_timings(
        spark, data_dir, VALID_LATENCY, "metric", "variant", "latency_s", day_expr
    )
    return (
        timings_df.groupBy("metric", "variant", "started_day")
        .agg(
            *aliased_columns(
                observations="count(*)",
                marks=f"percentile_approx(latency_s, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})",
                max_s="max(latency_s)",
            )
        )
        .selectExpr(
            "metric",
            "variant",
            "started_day",
            "observations",
            "marks[0] AS p50_s",
            "marks[1] AS p95_s",
            "marks[2] AS p99_s",
            "max_s",
        )
    )


def compute_hourly_gauges(progress_df: DataFrame) -> DataFrame:
    """Compute batch and row counts, maximum batch duration and latest rates per query and hour."""

    def latest_value_expr(expr: str) -> str:
        return f"max_by({expr}, struct(reported_at, progress_id))"

    return (
        progress_df.distinct()
        .groupBy("query_name", *aliased_columns(hour_start=utc_hour("reported_at")))
        .agg(
            *aliased_columns(
                batches="count(*)",
                runs="count(DISTINCT run_id)",
                input_rows="sum(input_rows)",
                max_duration_ms="max(batch_duration_ms)",
                last_input_rows_per_second=latest_value_expr(
                    finite_or_null("input_rows_per_second")
                ),
                last_processed_rows_per_second=latest_value_expr(
                    finite_or_null("processed_rows_per_second")
                ),
                last_duration_ms=latest_value_expr("batch_duration_ms"),
            )
        )
    )


def progress_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly gauges showing whether each streaming job is keeping up with its input."""
    return compute_hourly_gauges(read_table(spark, data_dir, "progress_events"))


def container_health(
    spark: SparkSession, data_dir: str, max_lines: int = HEALTH_CHECK_LINES
) -> DataFrame:
    """Report whether each container needs a restart, based on errors in its latest log lines.

    Spark applies the limit within each task before shuffling the lines by container.
    """
    recency_rank = "row_number() OVER (PARTITION BY container_name ORDER BY logged_at DESC, event_id DESC)"
    return (
        _read_log_lines(spark, data_dir, "logged_at")
        .filter("container_name IS NOT NULL")
        .selectExpr("*", f"{recency_rank} AS age")
        .filter(f"age <= {max_lines}")
        .groupBy("container_name")
        .agg(
            *aliased_columns(
                lines_checked="count(*)",
                trouble_lines="count_if(trouble)",
                restart_needed="bool_or(trouble)",
                last_trouble_at="max(if(trouble, logged_at, NULL))",
                last_logged_at="max(logged_at)",
            )
        )
    )


def log_volume_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines, containers and error lines per service and hour."""
    hour_expr = f"{utc_hour('logged_at')} AS hour_start"
    return (
        _read_log_lines(spark, data_dir, f"{SERVICE_NAME_EXPR} AS service", hour_expr)
        .groupBy("service", "hour_start")
        .agg(
            *aliased_columns(
                lines="count(*)",
                containers="count(DISTINCT container_name)",
                trouble_lines="count_if(trouble)",
            )
        )
    )
