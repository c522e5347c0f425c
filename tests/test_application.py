"""End-to-end tests for the streaming application, service metrics and load test."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.models.registry import ModelRegistry
from riskloom.operators.ledger import CSV_HEADER
from riskloom.sources.topics import open_input_topic
from riskloom.streaming.application import reconcile, run_application
from riskloom.streaming.load_test import load_test
from riskloom.streaming.runtime import StreamSettings
from riskloom.streaming.service_metrics import record_service_metrics
from tests.builders import (
    RULE_HIT,
    START_TIME,
    add_rows,
    message,
    records,
    stump_model,
    transaction,
)


def test_sinks_are_consistent_after_failed_write_and_restart(spark, tmp_path):
    settings = StreamSettings.under(str(tmp_path / "job"))

    def publish_and_run(*messages):
        topic = open_input_topic(add_rows(tmp_path, tx_messages=messages))
        run_application(spark, topic, stump_model(), settings)

    sink_path = Path(settings.output, "windows/data")
    publish_and_run(message(9000, transaction()), message(1, None))
    backup_path = sink_path.rename(tmp_path / "windows-data")
    sink_path.touch()
    with pytest.raises(StreamingQueryException):
        publish_and_run(
            message(2, transaction(**RULE_HIT)), message(9001, transaction())
        )
    sink_path.unlink()
    backup_path.rename(sink_path)
    publish_and_run(message(3, transaction(**RULE_HIT)))

    sinks = {}
    for row in records(reconcile(spark, settings), "window_start"):
        sinks.setdefault(row.pop("sink"), []).append(row)
    assert sinks["windows"] == sinks["store"]
    assert [(row["messages"], row["fraud_count"]) for row in sinks["store"]] == [
        (2, 2),
        (2, 0),
    ]
    assert [
        (row["window_start"], row["messages"]) for row in sinks["dead_letters"]
    ] == [(START_TIME, 1)]
    assert sinks["progress"][0]["messages"] == 5


def test_service_metrics_count_a_retried_batch_once(spark, tmp_path):
    line = ",".join(map(str, transaction().values()))
    bodies = [transaction(), transaction(oldbalanceOrg=-1), transaction(step="x"), {}]
    data_dir = add_rows(
        tmp_path,
        ledger_lines=[
            {"line_id": i, "file_name": "a.csv", "line_text": text}
            for i, text in enumerate([CSV_HEADER, line, "junk", line])
        ],
        predict_requests=[
            {"request_id": i, "body": message(i, body)["payload"].decode()}
            for i, body in enumerate(bodies)
        ],
    )
    ModelRegistry(spark, data_dir).register(stump_model())
    first = records(
        record_service_metrics(spark, data_dir, f"{tmp_path}/out"), "bucket", "metric"
    )
    for commit in tmp_path.glob("out/**/commits/*"):
        commit.unlink()
    retry = records(
        record_service_metrics(spark, data_dir, f"{tmp_path}/out"), "bucket", "metric"
    )
    assert (
        retry == first
        and len(first) == 30
        and all(row["latency_sum_s"] > 0 for row in first)
    )
    outcomes = ("observations", "succeeded", "failed", "rejected")
    assert [tuple(map(row.get, outcomes)) for row in first[-2:]] == [
        (2, 2, 0, 1),
        (2, 1, 1, 2),
    ]


def test_load_test_respects_publish_rate_and_ends_with_zero_lag(spark, tmp_path):
    messages = [message(offset, transaction()) for offset in (0, 5, 9)]
    messages.append(message(2, None, partition_no=1))
    topic = open_input_topic(add_rows(tmp_path, tx_messages=messages))
    report = load_test(
        spark, topic, stump_model(), f"{tmp_path}/run", messages_per_second=1
    )
    valid, invalid = records(report, "partition_no")
    counters = ("published", "stored", "dead_letters", "last_offset", "final_lag")
    assert tuple(map(valid.get, counters)) == (3, 3, 0, 9, 0)
    assert tuple(map(invalid.get, counters)) == (1, 0, 1, 2, 0)
    assert (
        0 < valid["mean_latency_s"] <= valid["max_latency_s"]
        and not invalid["max_latency_s"]
    )
    assert 0 <= valid["max_lag"] <= 3 and 0 < valid["rows_per_second"] < 3
    assert len(list(tmp_path.glob("run/topic/checkpoint/commits/[0-9]"))) == 2
