"""Runtime counters and latency histograms for the ledger replay and the prediction service."""

import math
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from http import HTTPStatus

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.sql import aliased_columns
from riskloom.models.ensemble import Model
from riskloom.models.registry import load_latest_model
from riskloom.models.scoring import CHAMPION
from riskloom.plans.monitoring import LATENCY_BOUNDS
from riskloom.plans.serving import score_requests
from riskloom.schemas import PREDICT_REQUEST_SCHEMA
from riskloom.sources.batches import BatchFolder
from riskloom.sources.tables import (
    create_local_df,
    stream_path,
    table_path,
    write_table,
)
from riskloom.sources.workspace import new_run_dir
from riskloom.streaming.replay import open_delivery_batches, replay
from riskloom.streaming.runtime import StreamSettings, await_queries, start_query

BUCKET_SCHEMA = {
    "metric": "string",
    "variant": "string",
    "bucket": "int",
    "upper_bound": "double",
    "observations": "bigint",
    "latency_sum_s": "double",
    "succeeded": "bigint",
    "failed": "bigint",
    "rejected": "bigint",
}

_OUTCOME_STATUS_CODES = {
    "succeeded": HTTPStatus.OK,
    "failed": HTTPStatus.INTERNAL_SERVER_ERROR,
    "rejected": HTTPStatus.UNPROCESSABLE_ENTITY,
}


def start_serving(
    requests_df: DataFrame, model: Model, settings: StreamSettings
) -> StreamingQuery:
    """Score a request stream, saving each batch's outcome counts and latency with its responses."""
    response_sink = BatchFolder(requests_df.sparkSession, settings.output)
    count_exprs = {
        name: f"count_if(status = {status})"
        for name, status in _OUTCOME_STATUS_CODES.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        observation = Observation()
        with response_sink.adding(batch_id) as (batch_dir, metadata):
            score_requests(batch_df, [model]).observe(
                observation, *aliased_columns(**count_exprs)
            ).write.parquet(str(batch_dir))
            metadata.update(observation.get, latency_s=time.monotonic() - start_time)

    return start_query(
        requests_df.writeStream.foreachBatch(process_batch), "serving", settings
    )


def build_latency_histogram(
    metric: str, variant: str | None, batch_stats: Sequence[Mapping]
) -> Iterator[dict]:
    """Yield cumulative histogram rows matching ``BUCKET_SCHEMA`` from per-batch statistics.

    Each succeeded or failed record counts as one observation of its batch's latency.
    """
    latency_counts = [
        (stats["latency_s"], stats["succeeded"] + stats["failed"])
        for stats in batch_stats
    ]
    totals = {
        name: sum(stats[name] for stats in batch_stats)
        for name in _OUTCOME_STATUS_CODES
    }
    totals["latency_sum_s"] = math.fsum(
        latency * count for latency, count in latency_counts
    )
    for bucket, bound in enumerate([*LATENCY_BOUNDS, None], start=1):
        observations = sum(
            count for latency, count in latency_counts if latency <= (bound or math.inf)
        )
        labels = {
            "metric": metric,
            "variant": variant,
            "bucket": bucket,
            "upper_bound": bound,
        }
        yield labels | totals | {"observations": observations}


def record_service_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the ledger, serve the prediction requests, and write the metrics of both.

    Each run adds a partition under ``output_dir``/metrics with the running totals for that output.
    """
    output_dir = output_dir or new_run_dir(spark, "services")
    model = load_latest_model(spark, data_dir)
    topic = f"{output_dir}/topic"
    checkpoint = f"{output_dir}/replay"
    replay(spark, table_path(data_dir, "ledger_lines"), topic, checkpoint)

    serving_settings = StreamSettings.under(f"{output_dir}/serving")
    requests_path = table_path(data_dir, "predict_requests")
    await_queries(
        start_serving(
            stream_path(spark, requests_path, PREDICT_REQUEST_SCHEMA, "request_id"),
            model,
            serving_settings,
        )
    )

    # A delivery error fails the whole batch, so a completed replay has no failed messages.
    delivery_stats = [
        stats
        | {"succeeded": stats["produced"], "failed": 0, "rejected": stats["skipped"]}
        for stats in open_delivery_batches(spark, topic, checkpoint).notes()
    ]
    prediction_stats = BatchFolder(spark, serving_settings.output).notes()
    rows = [
        *build_latency_histogram("delivery", None, delivery_stats),
        *build_latency_histogram("prediction", CHAMPION, prediction_stats),
    ]
    metrics_df = create_local_df(spark, rows, BUCKET_SCHEMA).coalesce(1)
    return write_table(metrics_df, f"{output_dir}/metrics/run_id={uuid.uuid4()}")
