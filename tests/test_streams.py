"""Tests for streaming queries across micro-batch boundaries, restarts, replays and failures."""

import json
import time
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.errors import CheckpointError
from riskloom.models.registry import ModelRegistry, load_latest_model
from riskloom.schemas import LEDGER_LINE_SCHEMA
from riskloom.sources.batches import BatchFolder
from riskloom.sources.tables import read_output, read_table, stream_table, table_path
from riskloom.sources.topics import FolderTopic, open_input_topic
from riskloom.sources.versioned import UpsertTable
from riskloom.streaming import (
    aggregates,
    deployment,
    logs,
    progress,
    replay,
    results_sql,
)
from riskloom.streaming.dashboard import dashboard_live_refresh
from riskloom.streaming.dedup import start_dedup
from riskloom.streaming.drift import start_drift_monitor
from riskloom.streaming.runtime import StreamSettings, await_queries
from tests.builders import (
    RULE_HIT,
    START_TIME,
    add_rows,
    message,
    records,
    stump_model,
    transaction,
)
from tests.comparison import assert_matches_sql


@pytest.fixture
def settings(tmp_path):
    return StreamSettings.under(str(tmp_path / "job"))


def _delete_last_commit(settings):
    """Simulate a crash between the sink write and the checkpoint commit."""
    commits_dir = Path(settings.checkpoint, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def _publish_messages(spark, tmp_path, *messages):
    """Append messages to the input topic and return its streaming DataFrame."""
    return open_input_topic(add_rows(tmp_path, tx_messages=messages)).stream(spark)


def _offsets(df):
    return sorted(row["msg_offset"] for row in records(df))


@pytest.mark.parametrize(
    "job", ["fraud_rate_windows", "ingest_counters", "sender_exposure", "drift_monitor"]
)
def test_upserted_aggregates_are_unaffected_by_batching_or_crashes(
    spark, small_data_dir, tmp_path, settings, job
):
    start_query, *inputs = {
        "fraud_rate_windows": (
            aggregates.start_fraud_rates,
            load_latest_model(spark, small_data_dir),
        ),
        "ingest_counters": (aggregates.start_ingest_counters,),
        "sender_exposure": (aggregates.start_sender_exposure,),
        "drift_monitor": (
            start_drift_monitor,
            read_table(spark, small_data_dir, "tx_history"),
        ),
    }[job]
    messages = records(open_input_topic(small_data_dir).read(spark), "arrived_at")
    await_queries(
        start_query(
            _publish_messages(spark, tmp_path, *messages[:200]), *inputs, settings
        )
    )
    _delete_last_commit(settings)
    await_queries(
        start_query(
            _publish_messages(spark, tmp_path, *messages[200:]), *inputs, settings
        )
    )
    statement = getattr(results_sql, f"STREAM_{job.upper()}")
    assert_matches_sql(
        UpsertTable(spark, settings.output).read(), statement, small_data_dir
    )


def test_live_kpis_update_incrementally_as_store_grows(
    spark, small_data_dir, tmp_path, settings
):
    rows = records(read_table(spark, small_data_dir, "scored_transactions"))
    for batch in (rows[500:], rows[:500]):
        data_dir = add_rows(tmp_path, scored_transactions=batch)
        stream_df = stream_table(spark, data_dir, "scored_transactions")
        await_queries(aggregates.start_live_kpis(stream_df, settings))
    kpis_df = UpsertTable(spark, settings.output).read()
    assert_matches_sql(kpis_df, results_sql.STREAM_LIVE_KPIS, small_data_dir)


def test_closed_windows_include_late_data_within_watermark_and_report_drops(
    spark, tmp_path, settings
):
    def make_message(offset, minute, **overrides):
        return message(
            offset,
            transaction(**overrides),
            sent_at=START_TIME + timedelta(minutes=minute),
        )

    input_batches = [
        [
            make_message(0, 1),
            make_message(1, 14),
            message(2, transaction(), sent_at=None),
            make_message(3, 99, step="x"),
        ],
        [make_message(4, 4, **RULE_HIT), make_message(5, 2), make_message(6, 15)],
        [make_message(7, 3), make_message(8, 25)],
    ]
    with progress.recording_progress(spark, str(tmp_path / "progress")):
        for messages in input_batches:
            stream_df = _publish_messages(spark, tmp_path, *messages)
            await_queries(
                aggregates.start_closed_windows(stream_df, stump_model(), settings)
            )
    windows_df = read_output(spark, settings.output, aggregates.CLOSED_WINDOW_SCHEMA)
    assert [
        (
            row["window_start"].minute,
            row["type"],
            row["total_transactions"],
            row["fraud_count"],
        )
        for row in records(windows_df, "window_start", "type")
    ] == [(0, "PAYMENT", 2, 0), (0, "TRANSFER", 1, 1), (10, "PAYMENT", 1, 0)]
    batch_metrics = records(
        progress.read_progress(spark, str(tmp_path / "progress")), "batch_no"
    )
    assert sum(batch["late_rows_dropped"] for batch in batch_metrics) == 1
    assert batch_metrics[-1]["state_rows"] == 2


def test_dedup_keeps_first_message_per_id_across_restarts(spark, tmp_path, settings):
    def make_message(offset, message_id, hours=0, **overrides):
        arrived_at = START_TIME + timedelta(hours=hours)
        overrides |= {"message_id": message_id, "arrived_at": arrived_at}
        return message(offset, b"%d" % offset, **overrides)

    duplicates = [make_message(offset, 1, hours=1) for offset in range(100, 400)]
    input_batches = [
        [
            *duplicates,
            make_message(1, 1, partition_no=1),
            make_message(3, 1),
            make_message(2, 1),
            make_message(4, None),
            make_message(5, None),
        ],
        [
            make_message(6, 1, hours=40),
            make_message(7, 2, hours=41),
            make_message(8, None, hours=42),
        ],
        [
            make_message(9, 1, hours=72),
            make_message(10, 2, hours=72),
            make_message(11, 3, hours=72),
        ],
    ]
    for batch_index, messages in enumerate(input_batches):
        await_queries(
            start_dedup(_publish_messages(spark, tmp_path, *messages), settings)
        )
        if batch_index == 1:
            _delete_last_commit(settings)
    deduped_rows = records(FolderTopic(settings.output).read(spark), "msg_offset")
    assert [row["payload"] for row in deduped_rows] == [
        b"2",
        b"4",
        b"5",
        b"7",
        b"8",
        b"11",
    ]


def test_progress_records_two_batches_for_two_messages_with_same_arrival_time(
    spark, tmp_path
):
    messages = [message(0, transaction()), message(1, None, arrived_at=START_TIME)]
    data_dir = add_rows(tmp_path, tx_messages=messages)
    (summary,) = records(progress.stream_progress_metrics(spark, data_dir))
    assert (summary["input_rows"], summary["stored_rows"], summary["batches"]) == (
        2,
        1,
        2,
    )
    assert summary["total_duration_ms"] > 0
    assert summary["max_processed_rows_per_second"] > 0


def test_logs_are_routed_to_correct_day_partition_after_crash(
    spark, tmp_path, settings
):
    for event_id, logged_at in enumerate(
        [START_TIME, START_TIME - timedelta(microseconds=1)]
    ):
        line = {
            "event_id": event_id,
            "logged_at": logged_at,
            "container": {"name": "kafka-spark-1"},
        }
        logs_df = stream_table(
            spark, add_rows(tmp_path, container_logs=[line]), "container_logs"
        )
        await_queries(logs.start_log_routing(logs_df, settings))
        _delete_last_commit(settings)
    routed_rows = records(
        read_output(spark, settings.output, logs.ROUTED_LINE_SCHEMA), "event_id"
    )
    assert [(row["log_day"], row["service"]) for row in routed_rows] == [
        ("2025.05.01", "spark"),
        ("2025.04.30", "spark"),
    ]


def _append_ledger_lines(tmp_path, first_id, *lines):
    rows = [
        {"line_id": line_id, "file_name": "a.csv", "line_text": line}
        for line_id, line in enumerate(lines, first_id)
    ]
    return table_path(add_rows(tmp_path, ledger_lines=rows), "ledger_lines")


VALID_CSV_LINE = ",".join(map(str, transaction().values()))


def test_replay_respects_rate_limit_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    def fail_on_second_batch(batch_folder, batch_id):
        if batch_id == 1:
            raise OSError("the job dies here")
        return original_adding(batch_folder, batch_id)

    ledger_path = _append_ledger_lines(
        tmp_path, 0, VALID_CSV_LINE, "junk", *[VALID_CSV_LINE] * 4
    )
    original_adding = BatchFolder.adding
    topic_path = table_path(str(tmp_path), "tx_messages")
    replay_dir = str(tmp_path / "replay")
    monkeypatch.setattr(replay, "BURST_SECONDS", 0.1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchFolder, "adding", fail_on_second_batch)
        replay.replay(spark, ledger_path, topic_path, replay_dir, lines_per_second=20)
    assert _offsets(FolderTopic(topic_path).read(spark)) == [0]
    resumed_at = time.monotonic()
    assert replay.replay(
        spark, ledger_path, topic_path, replay_dir, lines_per_second=0.5
    ) == Counter(produced=4)
    assert time.monotonic() - resumed_at >= 4
    published = records(FolderTopic(topic_path).read(spark), "msg_offset")
    assert [row["msg_offset"] for row in published] == [0, 1, 2, 3, 4]
    assert [row["message_id"] for row in published] == [0, 2, 3, 4, 5]
    skipped = records(read_output(spark, f"{replay_dir}/skipped", LEDGER_LINE_SCHEMA))
    assert [row["line_text"] for row in skipped] == ["junk"]


def test_end_to_end_pipeline_reruns_incrementally_after_ledger_append(spark, tmp_path):
    registry_path = str(tmp_path / "models")
    pipeline_dir = str(tmp_path / "chain")
    ModelRegistry(spark, registry_path).register(stump_model())
    for first_id, expected in ((0, 2), (10, 4)):
        ledger_path = _append_ledger_lines(
            tmp_path, first_id, VALID_CSV_LINE, "junk", VALID_CSV_LINE
        )
        (summary,) = records(
            deployment.ledger_to_store(spark, ledger_path, registry_path, pipeline_dir)
        )
        assert summary["transactions"] == expected
    assert _offsets(FolderTopic(f"{pipeline_dir}/topic").read(spark)) == [0, 1, 2, 3]
    with pytest.raises(CheckpointError, match="without a pace"):
        replay.replay(
            spark,
            ledger_path,
            f"{pipeline_dir}/topic",
            pipeline_dir,
            lines_per_second=1,
        )


def test_live_dashboard_catches_up_with_running_scoring_stream(spark, tmp_path):
    data_dir = add_rows(
        tmp_path, tx_messages=[message(0, transaction()), message(1, None)]
    )
    ModelRegistry(spark, data_dir).register(stump_model())
    panels_df = dashboard_live_refresh(spark, data_dir, every=timedelta(seconds=1))
    assert (
        json.loads(panels_df.filter("panel = 'figures'").first().content)["total_docs"]
        == 1
    )
