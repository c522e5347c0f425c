"""End-to-end streaming application: a single scoring pass feeds every sink."""

import contextlib
import functools

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.decisions import MODEL_THRESHOLD
from riskloom.functions.sql import aliased_columns, total
from riskloom.models.ensemble import Model
from riskloom.models.registry import load_latest_model
from riskloom.sources.topics import Topic, open_input_topic
from riskloom.sources.versioned import UpsertTable
from riskloom.streaming.aggregates import (
    SCORE_AND_AMOUNT_AGGREGATES,
    five_minute_window,
    start_window_upserts,
    aggregate_by_window,
)
from riskloom.streaming.progress import read_progress, recording_progress
from riskloom.streaming.runtime import StreamSettings, await_queries, query_name
from riskloom.streaming.scoring import (
    follow_scored,
    read_dead_letters,
    read_scored,
    start_scoring,
)


def run_application(
    spark: SparkSession,
    topic: Topic,
    model: Model,
    settings: StreamSettings,
    threshold: float = MODEL_THRESHOLD,
) -> None:
    """Write ``store`` (including dead letters), ``windows`` and ``progress`` under the output path.

    The window aggregation streams from the store, so nothing is parsed or scored twice and the two
    stay consistent across restarts. It has no watermark, so topic files may arrive in any order;
    its state grows by one row per five-minute window and type.
    """
    store_settings, window_settings, progress_settings = map(
        settings.part, ("store", "windows", "progress")
    )
    with recording_progress(
        spark, progress_settings.output
    ), contextlib.ExitStack() as stack:
        scoring_query = start_scoring(
            topic.stream(spark), model, store_settings, threshold
        )
        stack.callback(scoring_query.stop)
        if settings.every is None:
            await_queries(scoring_query)
        await_queries(
            start_window_upserts(
                follow_scored(spark, store_settings.output), window_settings
            ),
            scoring_query,
        )


def reconcile(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Return comparable metrics for each ``sink`` written by :func:`run_application`."""
    store_settings, window_settings, progress_settings = map(
        settings.part, ("store", "windows", "progress")
    )
    window_metrics_df = UpsertTable(spark, window_settings.output).read()
    store_metrics_df = aggregate_by_window(
        read_scored(spark, store_settings.output),
        "arrived_at",
        **SCORE_AND_AMOUNT_AGGREGATES,
    )
    select_exprs = [
        "window_start",
        "type",
        "total_transactions AS messages",
        "fraud_count",
        *SCORE_AND_AMOUNT_AGGREGATES,
    ]
    dead_letter_counts_df = (
        read_dead_letters(spark, store_settings.output)
        .groupBy(five_minute_window("arrived_at"))
        .count()
    )
    progress_df = read_progress(spark, progress_settings.output).filter(
        f"query_name = '{query_name('scoring', store_settings)}'"
    )
    sink_dfs = [
        window_metrics_df.selectExpr("'windows' AS sink", *select_exprs),
        store_metrics_df.selectExpr("'store' AS sink", *select_exprs),
        dead_letter_counts_df.selectExpr(
            "'dead_letters' sink", "window.start window_start", "count messages"
        ),
        progress_df.select(
            *aliased_columns(sink="'progress'", messages=total("input_rows"))
        ),
    ]
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sink_dfs
    )


def stream_score_all_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic once, then reconcile the store, dead-letter, window and progress sinks."""
    settings = StreamSettings.for_one_run(spark, "application")
    run_application(
        spark, open_input_topic(data_dir), load_latest_model(spark, data_dir), settings
    )
    return reconcile(spark, settings)
