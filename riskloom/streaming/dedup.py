"""Deduplicate resent messages in a stream."""

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.sql import aliased_columns
from riskloom.operators.messages import TOPIC_RETENTION
from riskloom.schemas import MESSAGE_SCHEMA, MESSAGE_KEY
from riskloom.sources.batches import BatchFolder
from riskloom.sources.topics import FolderTopic, open_input_topic
from riskloom.sources.workspace import new_run_dir
from riskloom.streaming.backlog import (
    ARRIVAL_ORDER,
    DEFAULT_SLICING,
    Slicing,
    run_in_arrival_order,
)
from riskloom.streaming.runtime import (
    StreamSettings,
    format_interval,
    large_state_config,
    start_query,
    query_settings,
)

# Expired ids can be evicted from state with the next batch, so no-data batches are unnecessary.
_NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def start_dedup(messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Write the first message for each id, and all messages with a null id, to a folder topic.

    Spark's deduplication keeps ids in state for the topic's retention period, but picks an
    arbitrary row among duplicates in the same batch. It is therefore used only to detect new ids,
    and the earliest message for each is then selected within the batch.
    """
    spark = messages.sparkSession
    sink = BatchFolder(messages.sparkSession, settings.output)
    ids_df = messages.filter("message_id IS NOT NULL").select(
        "message_id", "arrived_at"
    )
    new_ids_df = (
        _deduplicate_within_arrow_batches(ids_df)
        .withWatermark("arrived_at", format_interval(TOPIC_RETENTION))
        .dropDuplicatesWithinWatermark(["message_id"])
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if it was already written, since evaluation commits its state.
        with sink.adding(batch_id) as (batch_dir, _):
            _get_earliest_new_messages(batch_df).write.parquet(str(batch_dir))

    combined_df = messages.unionByName(new_ids_df, allowMissingColumns=True)
    with large_state_config(spark), query_settings(spark, _NO_EMPTY_BATCHES):
        return start_query(
            combined_df.writeStream.foreachBatch(append_batch), "dedup", settings
        )


def _deduplicate_within_arrow_batches(ids_df: DataFrame) -> DataFrame:
    """Keep one row per id in each Arrow batch, so a hot key does not overload one stateful task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by("message_id", use_threads=False)
            deduplicated = groups.aggregate([("arrived_at", "max")])
            yield from deduplicated.rename_columns(batch.schema.names).to_batches()

    return ids_df.mapInArrow(deduplicate_batches, ids_df.schema)


def _get_earliest_new_messages(batch_df: DataFrame) -> DataFrame:
    """Return the earliest message for each new id, plus all messages with a null id.

    Input rows with a null offset are markers that identify the new ids.
    """
    columns = [
        *ARRIVAL_ORDER,
        *(name for name in MESSAGE_SCHEMA if name not in ARRIVAL_ORDER),
    ]
    null_id_keys = {
        f"_{name}": f"if(message_id IS NULL, {name}, NULL)" for name in MESSAGE_KEY
    }
    return (
        batch_df.groupBy("message_id", *aliased_columns(**null_id_keys))
        .agg(
            *aliased_columns(
                is_new="bool_or(msg_offset IS NULL)",
                earliest=f"min(if(msg_offset IS NULL, NULL, struct({', '.join(columns)})))",
            )
        )
        .filter("is_new OR message_id IS NULL")
        .selectExpr(*(f"earliest.{name}" for name in MESSAGE_SCHEMA))
    )


def stream_dedup_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slicing: Slicing = DEFAULT_SLICING,
) -> DataFrame:
    """Write a deduplicated copy of the topic and return its messages without their payloads."""
    settings = StreamSettings.under(output or new_run_dir(spark, "dedup"))
    start_fn = functools.partial(start_dedup, settings=settings)
    run_in_arrival_order(spark, open_input_topic(data_dir), start_fn, settings, slicing)
    return FolderTopic(settings.output).read(spark).drop("payload")
