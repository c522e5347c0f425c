"""Queries for the four pages of the fraud investigation dashboard, over the latest transactions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import display
from riskloom.functions.decisions import with_decisions
from riskloom.functions.features import nullify_non_finite
from riskloom.functions.sql import aliased_columns, with_columns
from riskloom.operators import panels
from riskloom.operators.panels import NO_FILTER, View
from riskloom.operators.recency import newest, read_latest_partitions
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import checkpoint_df, new_run_dir

WORKING_SET_ROWS = 10_000
EXPLORER_ROWS = 100
ALERT_ROWS = 30
RISKY_OUTFLOWS = View(("TRANSFER", "CASH_OUT"), ("HIGH", "MEDIUM"))


def overview(recent: DataFrame, total_docs: int, view: View = NO_FILTER) -> DataFrame:
    """Compute KPIs for the filtered rows. ``last_sync`` and ``total_docs`` ignore the filter."""
    metrics = panels.summary_metrics(view.apply(recent))
    last_sync = recent.selectExpr("max(processed_at)").scalar()
    return metrics.select(
        "*", last_sync.alias("last_sync"), *aliased_columns(total_docs=f"{total_docs}L")
    )


def panel(name: str, metrics: DataFrame, item: str, value: str) -> DataFrame:
    """Project metrics to the common chart schema, with one ``value`` per ``item``."""
    columns = aliased_columns(
        panel=f"'{name}'", item=f"string({item})", value=f"double({value})"
    )
    return metrics.select(*columns)


def analytics(recent: DataFrame, view: View = NO_FILTER) -> DataFrame:
    """Compute filtered chart data: fraud rate and exposure by type, detector overlap and scores."""
    filtered = view.apply(recent)
    return (
        panel("type_rate", panels.rate_by_type(filtered), "type", "rate")
        .union(
            panel(
                "type_amount", panels.exposure_by_type(filtered), "type", "avg_amount"
            )
        )
        .union(panel("overlap", panels.overlap(filtered), "category", "transactions"))
        .union(
            panel(
                "score_bin", panels.score_distribution(filtered), "bin", "transactions"
            )
        )
    )


def explorer(recent: DataFrame, view: View = NO_FILTER) -> DataFrame:
    """Return the latest transactions that match the filter, formatted for table display."""
    return _take_first_rows(view.apply(recent), EXPLORER_ROWS).select(
        "position",
        "doc_id",
        "processed_at",
        "type",
        "nameOrig",
        "nameDest",
        "risk_level",
        *aliased_columns(
            amount_text=display.amount_text("amount"),
            probability_text=display.score_text("fraud_probability"),
        ),
    )


def alerts(recent: DataFrame) -> DataFrame:
    """Return the latest flagged transactions as alert cards. Dashboard filters never apply."""
    return _take_first_rows(recent.filter("fraud_flag"), ALERT_ROWS).select(
        "position",
        "doc_id",
        "nameOrig",
        "type",
        "nameDest",
        *aliased_columns(
            badge=display.alert_badge("fraud_probability"),
            probability_text=display.percent_text("fraud_probability"),
            amount_text=display.amount_text("amount"),
            time_text=display.time_text("processed_at"),
        ),
    )


def _take_first_rows(recent: DataFrame, count: int) -> DataFrame:
    top_rows = recent.orderBy("position").limit(count)
    return with_columns(top_rows, position="row_number() OVER (ORDER BY position)")


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the working set for all pages: the latest 10,000 transactions, numbered from 1."""
    scored = read_latest_partitions(spark, data_dir, WORKING_SET_ROWS)
    return nullify_non_finite(newest(scored, WORKING_SET_ROWS))


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    view: View = NO_FILTER,
    output: str | None = None,
) -> DataFrame:
    """The overview page's key figures. Its chart is written to ``output``/step_volume."""
    output = output or new_run_dir(spark, "overview")
    recent = checkpoint_df(with_decisions(recent_transactions(spark, data_dir)))
    panels.volume_by_step(view.apply(recent)).write.parquet(f"{output}/step_volume")
    return overview(
        recent, read_table(spark, data_dir, "scored_transactions").count(), view
    )


def dashboard_analytics(
    spark: SparkSession,
    data_dir: str,
    view: View = NO_FILTER,
    output: str | None = None,
) -> DataFrame:
    """Return the analytics page's chart data and write its scatter points to ``output``/scatter."""
    output = output or new_run_dir(spark, "analytics")
    recent = checkpoint_df(with_decisions(recent_transactions(spark, data_dir)))
    panels.sample_scatter_points(view.apply(recent)).write.parquet(f"{output}/scatter")
    return analytics(recent, view)


def dashboard_explorer(
    spark: SparkSession, data_dir: str, view: View = RISKY_OUTFLOWS
) -> DataFrame:
    """Return the explorer page's rows. The filter searches only the working set, not older data."""
    return explorer(with_decisions(recent_transactions(spark, data_dir)), view)


def dashboard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert feed."""
    return alerts(with_decisions(recent_transactions(spark, data_dir)))
