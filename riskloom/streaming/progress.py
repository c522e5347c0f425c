"""Record progress metrics and lifecycle events for streaming queries."""

import contextlib
import logging
import math
import threading
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from riskloom.errors import IncompleteRecordsError
from riskloom.functions.sql import aliased_columns, total
from riskloom.operators.messages import get_valid_transactions
from riskloom.schemas import PROGRESS_SCHEMA, TRANSACTION_SCHEMA, to_ddl
from riskloom.sources.files import Location
from riskloom.sources.tables import read_output
from riskloom.sources.topics import open_input_topic
from riskloom.sources.workspace import new_run_dir
from riskloom.streaming.backlog import stream_in_multiple_batches
from riskloom.streaming.runtime import StreamSettings, await_queries, start_appends

logger = logging.getLogger(__name__)

# Late rows are counted after partial aggregation, so one row may represent several messages.
BATCH_RECORD_SCHEMA = {
    **PROGRESS_SCHEMA,
    "late_rows_dropped": "bigint",
    "state_rows": "bigint",
}
EVENT_DELIVERY_TIMEOUT_S = 60


class ProgressRecorder(StreamingQueryListener):
    """Writes micro-batch metrics to ``batches`` and query start and end events to ``runs`` as JSON.

    Batch files are named by query and batch id, so queries do not overwrite each other and no batch
    is recorded twice. Write failures are logged and do not stop the query.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._folder = Location(spark, folder)
        self._running: set[str] = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        logger.info("query %s started run %s", event.name, event.runId)
        with self._changed:
            self._running.add(str(event.runId))
        self._write_run(event, "started", query_name=event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        dropped_count = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        if dropped_count:
            logger.warning(
                "query %s dropped %d late rows", progress.name, dropped_count
            )
        record = {
            "progress_id": progress.batchId,
            "query_name": progress.name,
            "run_id": str(progress.runId),
            "batch_no": progress.batchId,
            "reported_at": progress.timestamp,
            "input_rows": progress.numInputRows,
            "input_rows_per_second": _finite_or_none(progress.inputRowsPerSecond),
            "processed_rows_per_second": _finite_or_none(
                progress.processedRowsPerSecond
            ),
            "batch_duration_ms": progress.batchDuration,
            "late_rows_dropped": dropped_count,
            "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
        }
        encoded_name = quote(progress.name or str(progress.id), safe="")
        self._write(f"batches/batch-{progress.batchId}-of-{encoded_name}.json", record)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        logger.info("run %s ended: %s", event.runId, event.exception or "no error")
        self._write_run(event, "ended", error=event.exception)
        with self._changed:
            self._running.discard(str(event.runId))
            self._changed.notify_all()

    def await_records(self, active_run_ids: set[str]) -> None:
        """Wait for the asynchronous listener events of all runs not in ``active_run_ids``."""
        with self._changed:
            terminated_run_ids = self._running - active_run_ids
            if not self._changed.wait_for(
                lambda: self._running.isdisjoint(terminated_run_ids),
                EVENT_DELIVERY_TIMEOUT_S,
            ):
                raise IncompleteRecordsError(
                    f"reports of the runs {terminated_run_ids} are missing"
                )

    def _write_run(
        self,
        event: QueryStartedEvent | QueryTerminatedEvent,
        event_type: str,
        **details: str | None,
    ) -> None:
        record = {
            "run_id": str(event.runId),
            "event": event_type,
            "at": datetime.now(UTC).isoformat(),
        }
        self._write(f"runs/{event.runId}-{event_type}.json", record | details)

    def _write(self, name: str, record: dict) -> None:
        try:
            (self._folder / name).create_json(record)
        except FileExistsError:
            logger.info("%s has been recorded before", name)
        except Exception:
            logger.exception("could not record %s", name)


def _finite_or_none(rate: float | None) -> float | None:
    return rate if rate is not None and math.isfinite(rate) else None


@contextlib.contextmanager
def recording_progress(spark: SparkSession, folder: str) -> Iterator[None]:
    """Record the progress of the session's queries in ``folder``.

    On exit, waits until all terminated queries are fully recorded.
    """
    recorder = ProgressRecorder(spark, folder)
    spark.streams.addListener(recorder)
    try:
        yield
    finally:
        try:
            recorder.await_records({str(query.runId) for query in spark.streams.active})
        finally:
            spark.streams.removeListener(recorder)


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Read the batch records that a ``ProgressRecorder`` wrote to ``folder``."""
    batches_dir = Location(spark, folder) / "batches"
    return spark.read.schema(to_ddl(BATCH_RECORD_SCHEMA)).json(
        [str(batches_dir)] if batches_dir.exists() else []
    )


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's valid messages in multiple batches and summarize the throughput."""
    run_dir = new_run_dir(spark, "ingest")
    settings = StreamSettings.under(run_dir)
    messages = stream_in_multiple_batches(
        spark, open_input_topic(data_dir), f"{run_dir}/topic"
    )
    with recording_progress(spark, f"{run_dir}/progress"):
        query = start_appends(get_valid_transactions(messages), "ingest", settings)
        await_queries(query)
    progress_df = read_progress(spark, f"{run_dir}/progress").filter(
        f"query_name = '{query.name}'"
    )
    return progress_df.select(
        *aliased_columns(
            input_rows=total("input_rows"),
            stored_rows=f"{read_output(spark, settings.output, TRANSACTION_SCHEMA).count()}L",
            batches="count(*)",
            total_duration_ms=total("batch_duration_ms"),
            max_input_rows_per_second="max(input_rows_per_second)",
            max_processed_rows_per_second="max(processed_rows_per_second)",
        )
    )
