"""Helpers for starting and awaiting streaming queries.

These sinks do not catch errors. A failed write fails the query, and a restart retries the batch.
"""

import contextlib
import threading
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.errors import CheckpointError
from riskloom.sources.files import Location
from riskloom.sources.topics import KafkaTopic, open_topic
from riskloom.sources.versioned import VERSIONS_DIR, UpsertTable
from riskloom.sources.workspace import new_run_dir

# Session config key and default for the shuffle partition count of queries with small state.
SMALL_STATE_PARTITIONS_KEY = "spark.riskloom.smallStatePartitions"
DEFAULT_SMALL_STATE_PARTITIONS = 4

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# A query copies the session config on start, so it must not start under another query's overrides.
_QUERY_START_LOCK = threading.RLock()


@dataclass(frozen=True)
class StreamSettings:
    """Output location, checkpoint location and trigger interval of a streaming job.

    If ``every`` is None, the job processes all available input and then stops.
    """

    output: str
    checkpoint: str
    every: timedelta | None = None

    @classmethod
    def under(cls, base_dir: str, every: timedelta | None = None) -> "StreamSettings":
        return cls(f"{base_dir}/output", f"{base_dir}/checkpoint", every)

    @classmethod
    def for_one_run(cls, spark: SparkSession, job_name: str) -> "StreamSettings":
        return cls.under(new_run_dir(spark, job_name))

    def part(self, name: str) -> "StreamSettings":
        """Return the settings for one query of a multi-query job."""
        return StreamSettings(
            f"{self.output}/{name}", f"{self.checkpoint}/{name}", self.every
        )


def format_interval(interval: timedelta) -> str:
    """Format a timedelta as a Spark interval string for triggers, windows and watermarks."""
    return f"{interval // timedelta(milliseconds=1)} milliseconds"


@contextlib.contextmanager
def query_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override the session config for queries started in this context, and restore it on exit."""
    with _QUERY_START_LOCK:
        original_conf = {key: spark.conf.get(key, None) for key in changes}
        try:
            for key, value in changes.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def small_state_config(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Use few shuffle partitions for state keyed by window or type, regardless of cluster size.

    Each state partition writes a file per batch, and Spark does not coalesce small partitions.
    """
    partitions = spark.conf.get(
        SMALL_STATE_PARTITIONS_KEY, str(DEFAULT_SMALL_STATE_PARTITIONS)
    )
    return query_settings(spark, {"spark.sql.shuffle.partitions": partitions})


def large_state_config(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Keep per-sender or per-message state off-heap in RocksDB, with changelog checkpointing.

    State store settings already configured on the session take precedence.
    """
    defaults = {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return query_settings(
        spark, {key: spark.conf.get(key, defaults[key]) for key in defaults}
    )


def query_name(job_name: str, settings: StreamSettings) -> str:
    """Return a query name that is stable across restarts but differs between deployments."""
    return f"{job_name}-{zlib.crc32(settings.checkpoint.encode()):08x}"


def start_query(
    writer: DataStreamWriter, job_name: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a streaming query named by :func:`query_name`."""
    _validate_output_matches_checkpoint(SparkSession.active(), settings)
    writer = writer.queryName(query_name(job_name, settings))
    writer = writer.option("checkpointLocation", settings.checkpoint)
    if settings.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(settings.every))
    with _QUERY_START_LOCK:
        return writer.start()


def _validate_output_matches_checkpoint(
    spark: SparkSession, settings: StreamSettings
) -> None:
    """Raise CheckpointError if the checkpoint is new but the output already has data.

    A new checkpoint restarts batch IDs at 0, so the sink would skip batches as already committed.
    """
    if isinstance(open_topic(settings.output), KafkaTopic):
        return
    if not Location(spark, settings.checkpoint).children():
        # A table that was created but never written to contains only its versions directory.
        if set(Location(spark, settings.output).children()) - {VERSIONS_DIR}:
            raise CheckpointError(
                f"{settings.output} was not written from {settings.checkpoint}"
            )


def start_appends(
    df: DataFrame, job_name: str, settings: StreamSettings, *partition_by: str
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once; the metadata log excludes failed writes."""
    writer = df.writeStream.format("parquet").option("path", settings.output)
    return start_query(writer.partitionBy(*partition_by), job_name, settings)


def start_upserts(
    agg_df: DataFrame, key_cols: Sequence[str], job_name: str, settings: StreamSettings
) -> StreamingQuery:
    """Materialize a streaming aggregation by upserting each batch's updated rows into a table."""
    table = UpsertTable(agg_df.sparkSession, settings.output)
    table.create(agg_df.schema, key_cols)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start_query(writer, job_name, settings)


def await_queries(
    *queries: StreamingQuery, watch: Callable[[], None] | None = None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    ``watch`` is called every few seconds while waiting, and once more at the end.
    """
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=5)
            ]
            if watch:
                watch()
    finally:
        for query in queries:
            query.stop()
