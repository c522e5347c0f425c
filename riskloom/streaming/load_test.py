"""Load-test the scoring stream: consumer lag, latency and throughput under sustained input."""

import contextlib
import math
import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.clock import micros_between
from riskloom.functions.sql import double, aliased_columns
from riskloom.models.ensemble import Model
from riskloom.models.registry import load_latest_model
from riskloom.schemas import MESSAGE_SCHEMA, MESSAGE_KEY, to_ddl
from riskloom.sources.batches import BatchFolder
from riskloom.sources.files import Location
from riskloom.sources.tables import read_output, stream_path, write_table
from riskloom.sources.topics import FolderTopic, open_input_topic
from riskloom.sources.workspace import new_run_dir
from riskloom.streaming.backlog import ARRIVAL_ORDER, stream_in_bursts
from riskloom.streaming.runtime import StreamSettings, start_query, small_state_config
from riskloom.streaming.scoring import OUTPUT, start_scoring

LAG_SCHEMA = {
    "batch_no": "bigint",
    "partition_no": "bigint",
    "lag": "bigint",
    "recorded_at": "timestamp",
}

BURST_SECONDS = 2
# Number of bursts used to publish the topic when no rate is specified.
DEFAULT_BURSTS = 5

_POLL_INTERVAL = timedelta(milliseconds=100)


def start_lag_monitor(
    spark: SparkSession,
    topic: FolderTopic,
    scoring_output: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Record consumer lag per partition whenever the topic or scoring output gets a new batch."""
    sink = BatchFolder(spark, settings.output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = aliased_columns(
            batch_no=f"{batch_id}L", recorded_at="current_timestamp()"
        )
        with sink.adding(batch_id) as (batch_dir, _):
            batch_df.select("*", *metadata_columns).write.parquet(str(batch_dir))

    consumed_df = stream_path(spark, scoring_output, OUTPUT, partitioned=True)
    published_df = stream_path(spark, topic.path, MESSAGE_SCHEMA)
    lag_df = (
        consumed_df.selectExpr("partition_no", "-1 AS change")
        .union(published_df.selectExpr("partition_no", "1"))
        .groupBy("partition_no")
        .agg(*aliased_columns(lag="greatest(sum(change), 0)"))
    )
    with small_state_config(spark):
        return start_query(
            lag_df.writeStream.outputMode("complete").foreachBatch(write_batch),
            "lag",
            settings,
        )


def load_test(
    spark: SparkSession,
    source: FolderTopic,
    model: Model,
    run_dir: str,
    messages_per_second: float | None = None,
) -> DataFrame:
    """Republish a topic's messages at a fixed rate while the scoring stream consumes them.

    The report has one row per partition, includes the publish rate, and is saved to
    ``run_dir``/report. Latency is the time between writing a message's topic file and store file.
    """
    if messages_per_second is None:
        messages_per_second = max(source.read(spark).count(), 1) / (
            DEFAULT_BURSTS * BURST_SECONDS
        )
    burst_rows = math.ceil(messages_per_second * BURST_SECONDS)
    publish_settings = StreamSettings.under(
        f"{run_dir}/topic", timedelta(0, burst_rows / messages_per_second)
    )
    scoring_settings, lag_settings = (
        StreamSettings.under(f"{run_dir}/{name}", _POLL_INTERVAL)
        for name in ("scoring", "lag")
    )
    topic = FolderTopic(publish_settings.output)
    messages = stream_in_bursts(
        spark,
        source.path,
        MESSAGE_SCHEMA,
        ARRIVAL_ORDER,
        f"{run_dir}/paced",
        burst_rows,
    )

    Location(spark, topic.path).make_folder()
    start_time = time.monotonic()
    with contextlib.ExitStack() as stack:
        scoring_query = start_scoring(topic.stream(spark), model, scoring_settings)
        stack.callback(scoring_query.stop)
        lag_query = start_lag_monitor(
            spark, topic, scoring_settings.output, lag_settings
        )
        stack.callback(lag_query.stop)
        publish_query = start_query(
            topic.writer(messages), "publishing", publish_settings
        )
        stack.callback(publish_query.stop)
        for query in (publish_query, scoring_query, lag_query):
            query.processAllAvailable()
    elapsed_seconds = time.monotonic() - start_time

    lag_by_partition = read_output(spark, lag_settings.output, LAG_SCHEMA).groupBy(
        "partition_no"
    )
    metrics_df = _compute_delivery_metrics(spark, topic, scoring_settings.output).join(
        lag_by_partition.agg(
            *aliased_columns(max_lag="max(lag)", final_lag="max_by(lag, batch_no)")
        ),
        "partition_no",
    )
    report_df = metrics_df.selectExpr(
        "* EXCEPT (mean_latency_s, max_latency_s)",
        "mean_latency_s",
        "max_latency_s",
        f"published / {double(elapsed_seconds)} AS rows_per_second",
        f"{double(messages_per_second)} AS messages_per_second",
    )
    return write_table(report_df, f"{run_dir}/report")


def _compute_delivery_metrics(
    spark: SparkSession, topic: FolderTopic, scoring_output: str
) -> DataFrame:
    """Compute delivery counts, last processed offset and latency for each partition."""
    mtime_column = "_metadata.file_modification_time"
    published_df = spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(topic.path)
    consumed_df = spark.read.schema(to_ddl(OUTPUT)).parquet(scoring_output)
    latency_micros_expr = (
        f"if(status = 'scored', {micros_between('published_at', 'stored_at')}, NULL)"
    )
    outcomes_df = consumed_df.selectExpr(
        *MESSAGE_KEY, "status", f"{mtime_column} AS stored_at"
    )
    return (
        published_df.selectExpr(*MESSAGE_KEY, f"{mtime_column} AS published_at")
        .join(outcomes_df, list(MESSAGE_KEY), "left")
        .groupBy("partition_no")
        .agg(
            *aliased_columns(
                published="count(*)",
                stored="count_if(status = 'scored')",
                dead_letters="count_if(status = 'dead_letter')",
                last_offset="max(if(status IS NULL, NULL, msg_offset))",
                mean_latency_s=f"avg({latency_micros_expr}) / 1e6",
                max_latency_s=f"max({latency_micros_expr}) / 1e6",
            )
        )
    )


def stream_load_test(
    spark: SparkSession, data_dir: str, messages_per_second: float | None = None
) -> DataFrame:
    """Load-test the scoring stream and return lag, latency and throughput per partition."""
    model = load_latest_model(spark, data_dir)
    run_dir = new_run_dir(spark, "load-test")
    report_df = load_test(
        spark, open_input_topic(data_dir), model, run_dir, messages_per_second
    )
    return report_df.drop("messages_per_second")
