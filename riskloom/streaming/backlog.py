"""Stream a stored table in a specified order.

Spark's file source orders files by modification time, which is unrelated to event time, so a job
with a watermark would drop whole files as late. Incoming data is therefore copied once into staging
files of consecutive rows, with modification times set to match the row order. A single regular
query then reads the staged copy and can end a micro-batch at any file boundary.
"""

import dataclasses
import functools
import logging
import math
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.sql import aliased_columns, over
from riskloom.operators.ordered import partition_by_range, with_preceding_aggregates
from riskloom.schemas import MESSAGE_SCHEMA, MESSAGE_KEY, to_ddl
from riskloom.sources.batches import BatchFolder
from riskloom.sources.files import Location
from riskloom.sources.tables import get_batch_bytes, require_table, stream_path
from riskloom.sources.topics import FolderTopic, KafkaTopic, Topic
from riskloom.sources.workspace import get_shuffle_parallelism, get_task_slots
from riskloom.streaming.runtime import StreamSettings, await_queries, start_query

logger = logging.getLogger(__name__)

ARRIVAL_ORDER = ("arrived_at", *MESSAGE_KEY)
MIN_FILE_ROWS = 5000


@dataclasses.dataclass(frozen=True)
class Slicing:
    """Settings for splitting an ordered topic into files and micro-batches.

    Batch boundaries depend only on these settings and the messages, not on the cluster. A new file
    starts after about ``file_rows`` messages, and at every multiple of ``file_span``.
    """

    files_per_batch: int = 16
    file_rows: int = 1_000_000
    file_span: timedelta = timedelta(hours=2)


DEFAULT_SLICING = Slicing()


def run_in_arrival_order(
    spark: SparkSession,
    topic: Topic,
    start_fn: Callable[[DataFrame], StreamingQuery],
    settings: StreamSettings,
    slicing: Slicing = DEFAULT_SLICING,
) -> int:
    """Run the query started by ``start_fn`` on the topic's messages in arrival order.

    A folder topic is staged under the checkpoint, so a later run resumes and copies only new files.
    Kafka topics are read directly. Logs and returns the number of late rows the query dropped.
    """
    if isinstance(topic, KafkaTopic):
        queries = [start_fn(topic.stream(spark))]
    else:
        staging = StreamSettings.under(f"{settings.checkpoint}/_ordered")
        slice_fn = functools.partial(_assign_arrival_slices, slicing)
        await_queries(_start_copy(spark, topic.path, MESSAGE_SCHEMA, slice_fn, staging))
        queries = [
            start_fn(
                _stream_files(
                    spark, staging.output, MESSAGE_SCHEMA, slicing.files_per_batch
                )
            )
        ]
        if settings.every is not None:
            periodic_staging = dataclasses.replace(staging, every=settings.every)
            queries.append(
                _start_copy(
                    spark, topic.path, MESSAGE_SCHEMA, slice_fn, periodic_staging
                )
            )
    dropped_by_batch: dict[int, int] = {}

    def record_dropped_rows() -> None:
        for progress in queries[0].recentProgress:
            count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if count and progress.batchId not in dropped_by_batch:
                dropped_by_batch[progress.batchId] = count
                logger.warning("batch %d dropped %d late rows", progress.batchId, count)

    await_queries(*queries, watch=record_dropped_rows)
    logger.info(
        "%s dropped %d late rows in all",
        queries[0].name,
        sum(dropped_by_batch.values()),
    )
    return sum(dropped_by_batch.values())


def stream_in_bursts(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    order_by: Sequence[str],
    staging_dir: str,
    burst_rows: int,
) -> DataFrame:
    """Stream a table in order, ``burst_rows`` per batch, so the trigger interval sets the rate."""
    files_per_batch = math.ceil(burst_rows / DEFAULT_SLICING.file_rows)

    def assign_slices_by_rank(df: DataFrame) -> DataFrame:
        ranked_df = with_preceding_aggregates(
            partition_by_range(df, *order_by),
            [],
            ", ".join(order_by),
            "block",
            {"n": "1"},
        )
        return ranked_df.selectExpr(
            *schema, f"n div {math.ceil(burst_rows / files_per_batch)} AS slice"
        )

    staging = StreamSettings.under(staging_dir)
    await_queries(_start_copy(spark, path, schema, assign_slices_by_rank, staging))
    return _stream_files(spark, staging.output, schema, files_per_batch)


def stream_in_multiple_batches(
    spark: SparkSession, topic: FolderTopic, staging_dir: str
) -> DataFrame:
    """Stream the topic in any order, using at least two batches if it has two or more messages.

    Batches consist of whole files, so a single-file topic is first split into enough files to keep
    the cluster busy in every batch.
    """
    path, messages = topic.path, topic.read(spark)
    if len(messages.inputFiles()) < 2:
        num_rows = messages.count()
        num_files = min(2 + num_rows // MIN_FILE_ROWS, 4 * get_task_slots(spark))
        messages.write.option(
            "maxRecordsPerFile", math.ceil(num_rows / num_files)
        ).parquet(staging_dir)
        path = staging_dir
    _, size_bytes = Location(spark, path).usage()
    return stream_path(
        spark,
        path,
        MESSAGE_SCHEMA,
        bytes_per_batch=min(get_batch_bytes(spark), size_bytes * 3 // 5),
    )


def _stream_files(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.schema(to_ddl(schema)).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(str(require_table(spark, path)))


def _assign_arrival_slices(slicing: Slicing, messages: DataFrame) -> DataFrame:
    """Assign each message a ``slice`` based on per-second message counts.

    A second that spans several files is split by id hash, which keeps duplicates in the same file.
    """
    span_expr = f"floor(second / {math.ceil(slicing.file_span.total_seconds())})"
    timestamped_df = messages.selectExpr("*", "unix_seconds(arrived_at) AS second")
    counts_df = timestamped_df.groupBy("second").agg(*aliased_columns(n="count(*)"))
    offsets_df = counts_df.selectExpr(
        "*", f"sum(n) {over([span_expr], 'second')} - n AS earlier"
    )
    rank_expr = "earlier + pmod(xxhash64(coalesce(message_id, msg_offset)), n)"
    slice_expr = f"shiftleft({span_expr}, 24) + ({rank_expr}) div {slicing.file_rows}"
    return timestamped_df.join(offsets_df, "second", "left").selectExpr(
        *MESSAGE_SCHEMA, f"nvl({slice_expr}, 0) AS slice"
    )


def _start_copy(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    slice_fn: Callable[[DataFrame], DataFrame],
    settings: StreamSettings,
) -> StreamingQuery:
    """Copy a table's new files in one batch, writing one file per ``slice`` from ``slice_fn``."""
    sink = BatchFolder(spark, settings.output)

    def copy_batch(batch_df: DataFrame, batch_id: int) -> None:
        with sink.adding(batch_id) as (batch_dir, metadata):
            sliced_df = slice_fn(batch_df).repartition(
                get_shuffle_parallelism(spark), "slice"
            )
            sliced_df.write.partitionBy("slice").parquet(str(batch_dir))
            mtime_ms = max(
                time.time_ns() // 10**6, sink.note(batch_id - 1).get("last_millis", 0)
            )
            for name in sorted(
                batch_dir.children(), key=lambda name: int(name.partition("=")[2])
            ):
                for file in (batch_dir / name).children():
                    (batch_dir / f"{name}/{file}").set_modified(
                        mtime_ms := mtime_ms + 1
                    )
            metadata["last_millis"] = mtime_ms

    return start_query(
        _stream_files(spark, path, schema).writeStream.foreachBatch(copy_batch),
        "ordering",
        settings,
    )
