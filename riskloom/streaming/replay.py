"""Replay the CSV ledger into a topic to simulate live transactions."""

import logging
import math
import time
from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.errors import CheckpointError
from riskloom.functions.sql import aliased_columns
from riskloom.operators import ledger
from riskloom.operators.messages import with_transactions
from riskloom.schemas import LEDGER_LINE_SCHEMA, TRANSACTION_SCHEMA
from riskloom.sources.batches import BatchFolder
from riskloom.sources.files import Location
from riskloom.sources.tables import stream_path, table_path
from riskloom.sources.topics import FolderTopic, KafkaTopic, open_topic
from riskloom.sources.workspace import new_run_dir
from riskloom.streaming.backlog import stream_in_bursts
from riskloom.streaming.runtime import StreamSettings, await_queries, start_query

logger = logging.getLogger(__name__)

# A rate-limited replay publishes this many seconds' worth of lines per batch.
BURST_SECONDS = 5


def open_delivery_batches(spark: SparkSession, topic: str, folder: str) -> BatchFolder:
    """Open a replay's batches, whose metadata records ``produced``, ``skipped`` and ``latency_s``.

    For a folder topic, metadata and messages are committed atomically, so neither is duplicated.
    """
    is_kafka = isinstance(open_topic(topic), KafkaTopic)
    return BatchFolder(spark, f"{folder}/deliveries" if is_kafka else topic)


def start_replay(
    lines: DataFrame, topic: str, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Publish valid lines and append rejected lines, with their reasons, to ``folder``/skipped."""
    spark = lines.sparkSession
    target = open_topic(topic)
    delivery_batches = open_delivery_batches(spark, topic, folder)
    skipped_batches = BatchFolder(spark, f"{folder}/skipped")

    def publish_batch(validated_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        partition_columns = aliased_columns(
            partition_no=f"if(reason IS NULL, {ledger.PARTITION_EXPR}, NULL)"
        )
        counts = Counter(
            dict(validated_df.groupBy(*partition_columns).count().collect())
        )
        with skipped_batches.adding(batch_id) as (batch_dir, _):
            rejected_df = validated_df.filter("reason IS NOT NULL").selectExpr(
                *ledger.REJECTED_LINE_SCHEMA
            )
            rejected_df.write.parquet(str(batch_dir))
        offsets = delivery_batches.note(batch_id - 1).get(
            "next_offsets", [0] * ledger.TOPIC_PARTITIONS
        )
        with delivery_batches.adding(batch_id) as (batch_dir, metadata):
            sink = (
                target
                if isinstance(target, KafkaTopic)
                else FolderTopic(str(batch_dir))
            )
            sink.append(ledger.to_messages(validated_df, offsets))
            metadata.update(
                skipped=counts.pop(None, 0),
                produced=counts.total(),
                next_offsets=[
                    offset + counts[partition]
                    for partition, offset in enumerate(offsets)
                ],
                latency_s=time.monotonic() - start_time,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = ledger.validate_transactions(batch_df).persist()
        try:
            publish_batch(validated_df, batch_id)
        finally:
            validated_df.unpersist()

    settings = StreamSettings(topic, f"{folder}/checkpoints/topic", every)
    return start_query(
        lines.writeStream.foreachBatch(process_batch), "replay", settings
    )


def replay(
    spark: SparkSession,
    ledger_path: str,
    topic: str,
    folder: str,
    lines_per_second: float | None = None,
) -> Counter[str]:
    """Publish a ledger table and return this run's ``produced`` and ``skipped`` line counts.

    ``folder`` holds the ``skipped`` table of rejected lines and the checkpoint, so a rerun publishes
    only the remaining lines. Without ``lines_per_second``, the replay is unthrottled. A rate-limited
    replay reads an ordered copy of the ledger, so a replay started without a rate limit cannot be
    resumed with one.
    """
    staging_dir = Location(spark, f"{folder}/paced")
    burst_file = staging_dir / "burst_lines.json"
    if lines_per_second is not None and not burst_file.exists():
        if Location(spark, f"{folder}/checkpoints/topic").exists():
            raise CheckpointError(f"the replay in {folder} began without a pace")
        burst_file.create_json(math.ceil(lines_per_second * BURST_SECONDS))
    if burst_file.exists():
        burst_rows = burst_file.read_json()
        lines = stream_in_bursts(
            spark,
            ledger_path,
            LEDGER_LINE_SCHEMA,
            ["line_id"],
            str(staging_dir),
            burst_rows,
        )
    else:
        lines = stream_path(spark, ledger_path, LEDGER_LINE_SCHEMA, spread_by="line_id")

    delivery_batches = open_delivery_batches(spark, topic, folder)
    previous_batch_count = len(delivery_batches.notes())
    if lines_per_second is None:
        await_queries(start_replay(lines, topic, folder))
    else:
        query = start_replay(
            lines, topic, folder, timedelta(seconds=burst_rows / lines_per_second)
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    batch_metadata = delivery_batches.notes()[previous_batch_count:]
    counts = Counter(
        {
            name: sum(entry[name] for entry in batch_metadata)
            for name in ("produced", "skipped")
        }
    )
    logger.info("produced %(produced)d messages and skipped %(skipped)d lines", counts)
    return counts


def replay_ledger_to_topic(
    spark: SparkSession, data_dir: str, lines_per_second: float | None = None
) -> DataFrame:
    """Publish the whole ledger to a folder topic and read it back as a consumer would."""
    folder = new_run_dir(spark, "replay")
    replay(
        spark,
        table_path(data_dir, "ledger_lines"),
        f"{folder}/topic",
        folder,
        lines_per_second,
    )
    published_df = with_transactions(FolderTopic(f"{folder}/topic").read(spark))
    return published_df.selectExpr(
        "message_id AS line_id", "msg_key", *TRANSACTION_SCHEMA
    )
