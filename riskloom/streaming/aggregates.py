"""Incrementally updated streaming metrics.

All use built-in streaming aggregations. Partial aggregation before the shuffle limits skew: a hot
key, such as a high-volume sender or type, reaches the state store as one row per task.
"""

import functools
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.clock import utc_hour
from riskloom.functions.decisions import IS_RULE_HIT, with_decisions
from riskloom.functions.features import nullify_non_finite
from riskloom.functions.sql import aliased_columns, total
from riskloom.models.ensemble import Model
from riskloom.models.registry import load_latest_model
from riskloom.models.scoring import score
from riskloom.operators.messages import (
    ALLOWED_LATENESS,
    BAD_STEP,
    NOT_OBJECT,
    get_valid_transactions,
    with_transactions,
)
from riskloom.sources.tables import read_output, stream_table
from riskloom.sources.topics import open_input_topic
from riskloom.sources.versioned import UpsertTable
from riskloom.sources.workspace import new_run_dir
from riskloom.streaming.backlog import (
    ARRIVAL_ORDER,
    DEFAULT_SLICING,
    Slicing,
    run_in_arrival_order,
)
from riskloom.streaming.progress import recording_progress
from riskloom.streaming.runtime import (
    StreamSettings,
    await_queries,
    format_interval,
    large_state_config,
    small_state_config,
    start_appends,
    start_upserts,
)

WINDOW = timedelta(minutes=5)
CLOSED_WINDOW_SCHEMA = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "type": "string",
    "total_transactions": "bigint",
    "fraud_count": "bigint",
}
SCORE_AND_AMOUNT_AGGREGATES = {
    "avg_fraud_score": "avg(fraud_probability)",
    "total_amount": "sum(amount)",
}


def five_minute_window(time_col: str) -> Column:
    """Return a five-minute tumbling ``window`` over a timestamp column."""
    return window(time_col, format_interval(WINDOW))


def aggregate_by_window(
    decisions_df: DataFrame, time_col: str, **extra_aggs: str
) -> DataFrame:
    """Compute transaction count, fraud count and ``extra_aggs`` per five-minute window and type."""
    return (
        decisions_df.groupBy(five_minute_window(time_col), "type")
        .agg(
            *aliased_columns(
                total_transactions="count(*)",
                fraud_count="count_if(fraud_flag)",
                **extra_aggs,
            )
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )


def _score_with_watermark(
    messages: DataFrame, model: Model, time_col: str
) -> DataFrame:
    """Score valid messages and apply a ten-minute watermark on ``time_col``."""
    return (
        with_decisions(score(get_valid_transactions(messages), model))
        .select(time_col, "type", "amount", "fraud_probability", "fraud_flag")
        .filter(f"{time_col} IS NOT NULL")
        .withWatermark(time_col, format_interval(ALLOWED_LATENESS))
    )


def start_window_upserts(
    decisions_df: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that upserts metrics per arrival-time window, including open windows."""
    rates_df = aggregate_by_window(
        decisions_df, "arrived_at", **SCORE_AND_AMOUNT_AGGREGATES
    )
    with small_state_config(decisions_df.sparkSession):
        return start_upserts(
            rates_df, ["window_start", "type"], "fraud-rates", settings
        )


def start_fraud_rates(
    messages: DataFrame, model: Model, settings: StreamSettings
) -> StreamingQuery:
    """Score messages and upsert their window metrics. The input must be in arrival order."""
    return start_window_upserts(
        _score_with_watermark(messages, model, "arrived_at"), settings
    )


def stream_fraud_rate_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slicing: Slicing = DEFAULT_SLICING,
) -> DataFrame:
    """Return volume, fraud count, mean score and total amount per five-minute window and type."""
    settings = StreamSettings.under(output_dir or new_run_dir(spark, "fraud-rates"))
    model = load_latest_model(spark, data_dir)
    start_query = functools.partial(start_fraud_rates, model=model, settings=settings)
    run_in_arrival_order(
        spark, open_input_topic(data_dir), start_query, settings, slicing
    )
    return UpsertTable(spark, settings.output).read()


def start_closed_windows(
    messages: DataFrame, model: Model, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that appends each event-time window once the watermark passes its end."""
    windows_df = aggregate_by_window(
        _score_with_watermark(messages, model, "sent_at"), "sent_at"
    )
    with small_state_config(messages.sparkSession):
        return start_appends(windows_df, "closed-windows", settings)


def stream_event_time_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slicing: Slicing = DEFAULT_SLICING,
) -> DataFrame:
    """Return final counts per event-time window. Progress records report dropped late data."""
    output_dir = output_dir or new_run_dir(spark, "closed-windows")
    model = load_latest_model(spark, data_dir)
    settings = StreamSettings.under(output_dir)
    start_query = functools.partial(
        start_closed_windows, model=model, settings=settings
    )
    with recording_progress(spark, f"{output_dir}/progress"):
        run_in_arrival_order(
            spark, open_input_topic(data_dir), start_query, settings, slicing
        )
    return read_output(spark, settings.output, CLOSED_WINDOW_SCHEMA)


def start_ingest_counters(
    messages: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that counts accepted and rejected messages per partition and hour.

    There is no watermark, so late messages are always counted. State grows by only one row per
    partition per hour.
    """
    counters_df = (
        with_transactions(messages, fields=())
        .groupBy("partition_no", *aliased_columns(hour_start=utc_hour("arrived_at")))
        .agg(
            *aliased_columns(
                accepted="count_if(reason IS NULL)",
                bad_step=f"count_if(reason = '{BAD_STEP}')",
                not_object=f"count_if(reason = '{NOT_OBJECT}')",
                payload_bytes=total("length(payload)"),
            )
        )
    )
    with small_state_config(messages.sparkSession):
        return start_upserts(
            counters_df, ["partition_no", "hour_start"], "ingest-counters", settings
        )


def stream_ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ingest volume and invalid message counts for each topic partition."""
    settings = StreamSettings.for_one_run(spark, "ingest-counters")
    await_queries(
        start_ingest_counters(open_input_topic(data_dir).stream(spark), settings)
    )
    return UpsertTable(spark, settings.output).read()


def start_live_kpis(scored_df: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Start a query that upserts KPIs per type and risk level, reading each transaction once."""
    kpis_df = (
        nullify_non_finite(with_decisions(scored_df))
        .groupBy("type", "risk_level")
        .agg(
            *aliased_columns(
                transactions="count(*)",
                capital_at_risk=total("amount", "fraud_flag"),
                avg_fraud_score="avg(fraud_probability)",
                last_sync="max(processed_at)",
            )
        )
    )
    with small_state_config(scored_df.sparkSession):
        return start_upserts(kpis_df, ["type", "risk_level"], "live-kpis", settings)


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute KPIs per type and risk level over all stored transactions."""
    settings = StreamSettings.for_one_run(spark, "live-kpis")
    await_queries(
        start_live_kpis(stream_table(spark, data_dir, "scored_transactions"), settings)
    )
    return UpsertTable(spark, settings.output).read()


def start_sender_exposure(
    messages: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that maintains running aggregates per sender.

    The latest balance is chosen by step, then arrival order, so late data cannot overwrite it.
    """
    fields = (
        "type",
        "amount",
        "nameOrig",
        "newbalanceOrig",
        "oldbalanceDest",
        "newbalanceDest",
    )
    exposure_df = (
        get_valid_transactions(messages, fields)
        .filter("nameOrig IS NOT NULL")
        .groupBy("nameOrig")
        .agg(
            *aliased_columns(
                transactions="count(*)",
                total_amount=total("amount"),
                rule_hits=f"count_if({IS_RULE_HIT})",
                latest=f"max(struct(step, {', '.join(ARRIVAL_ORDER)}, newbalanceOrig))",
            )
        )
        .selectExpr(
            "* EXCEPT (latest)",
            "latest.step AS last_step",
            "latest.newbalanceOrig AS last_balance",
        )
    )
    with large_state_config(messages.sparkSession):
        return start_upserts(exposure_df, ["nameOrig"], "sender-exposure", settings)


def stream_sender_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's volume, rule hits and latest balance over the whole topic."""
    settings = StreamSettings.for_one_run(spark, "sender-exposure")
    await_queries(
        start_sender_exposure(open_input_topic(data_dir).stream(spark), settings)
    )
    return UpsertTable(spark, settings.output).read()
