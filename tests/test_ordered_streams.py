"""Tests for streams that require arrival order, using topic files with overlapping time ranges."""

import functools
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom import cli
from riskloom.sources.topics import open_input_topic
from riskloom.sources.versioned import UpsertTable
from riskloom.streaming import aggregates, results_sql
from riskloom.streaming.backlog import Slicing, run_in_arrival_order
from riskloom.streaming.runtime import StreamSettings, start_query
from tests.builders import (
    START_TIME,
    add_rows,
    message,
    records,
    stump_model,
    transaction,
)
from tests.comparison import assert_matches_sql, run_sql


def _collect_batch_offsets(spark, topic, settings, slicing_config, after_batch=len):
    """Run the stream and return the sorted message offsets of each micro-batch."""
    batch_offsets = []

    def record_offsets(batch_df, _):
        batch_offsets.append(
            sorted(row.msg_offset for row in batch_df.select("msg_offset").collect())
        )
        after_batch(batch_offsets)

    def start_stream(messages_df):
        return start_query(
            messages_df.writeStream.foreachBatch(record_offsets), "probe", settings
        )

    run_in_arrival_order(spark, topic, start_stream, settings, slicing_config)
    return batch_offsets


def test_fraud_rates_command_resumes_after_failure_with_one_file_per_partition(
    spark, data_dir, tmp_path, monkeypatch
):
    messages_df = open_input_topic(data_dir).read(spark)
    messages_df.repartitionByRange(6, "partition_no").write.parquet(f"{tmp_path}/topic")
    command = f"""fraud-rates --source {tmp_path}/topic --registry {data_dir} --files-per-batch 12
        --output {tmp_path}/rates --checkpoint {tmp_path}/position""".split()
    monkeypatch.setattr(cli, "get_session", lambda _: spark)
    original_upsert = UpsertTable.upsert

    def fail_on_second_batch(table, changes, batch_id):
        if batch_id == 1:
            raise OSError("the job dies here")
        original_upsert(table, changes, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", fail_on_second_batch)
        cli.main(command)
    assert cli.main(command) == 0
    assert Path(tmp_path, "position/commits/2").exists()
    rates_df = UpsertTable(spark, f"{tmp_path}/rates").read()
    assert_matches_sql(rates_df, results_sql.STREAM_FRAUD_RATE_WINDOWS, data_dir)


def test_batches_are_ordered_and_independent_of_shuffle_partitions(
    spark, tmp_path, configure
):
    """Half of the messages share an arrival timestamp and must still be split across batches."""
    arrival_minutes = {offset: min(offset, 30) for offset in range(60)}
    for file_index in range(3):
        arrivals = [
            (n, START_TIME + timedelta(minutes=arrival_minutes[n]))
            for n in range(file_index, 60, 3)
        ]
        add_rows(
            tmp_path,
            tx_messages=[
                message(n, None, arrived_at=timestamp) for n, timestamp in arrivals
            ],
        )
    runs = []
    for num_partitions in (2, 8):
        configure("spark.sql.shuffle.partitions", num_partitions)
        settings = StreamSettings.under(f"{tmp_path}/{num_partitions}")
        runs.append(
            _collect_batch_offsets(
                spark,
                open_input_topic(str(tmp_path)),
                settings,
                Slicing(2, file_rows=8),
            )
        )
    assert runs[0] == runs[1] and len(runs[0]) == 4
    assert [arrival_minutes[offset] for batch in runs[0] for offset in batch] == sorted(
        arrival_minutes.values()
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    def append_messages_then_stop(batch_offsets):
        if len(batch_offsets) > 1:
            raise InterruptedError(str(batch_offsets))
        add_rows(tmp_path, tx_messages=[message(2, None), message(1, None)])

    topic = open_input_topic(add_rows(tmp_path, tx_messages=[message(0, None)]))
    settings = StreamSettings.under(
        f"{tmp_path}/job", every=timedelta(milliseconds=200)
    )
    with pytest.raises(StreamingQueryException, match=r"\[\[0\], \[1, 2\]\]"):
        _collect_batch_offsets(
            spark, topic, settings, Slicing(), append_messages_then_stop
        )


def test_reports_late_rows_dropped_by_watermark(spark, tmp_path, caplog):
    settings = StreamSettings.under(f"{tmp_path}/job")
    start_stream = functools.partial(
        aggregates.start_fraud_rates, model=stump_model(), settings=settings
    )
    dropped_counts = []
    for offset in (9000, 0):
        topic = open_input_topic(
            add_rows(tmp_path, tx_messages=[message(offset, transaction())])
        )
        dropped_counts.append(
            run_in_arrival_order(spark, topic, start_stream, settings)
        )
    assert dropped_counts == [0, 1] and "dropped 1 late rows" in caplog.text


def test_event_time_windows_drop_only_late_messages(spark, data_dir):
    def get_window_counts(rows):
        return {
            (f"{r['window_start']:%F %R}", r["type"]): r["total_transactions"]
            for r in rows
        }

    actual = get_window_counts(
        records(aggregates.stream_event_time_windows(spark, data_dir))
    )
    upper_bounds = get_window_counts(
        run_sql(results_sql.CLOSED_WINDOWS_WITHOUT_DROPS, data_dir).to_pylist()
    )
    lower_bounds = get_window_counts(
        run_sql(results_sql.PUNCTUAL_MESSAGES_PER_WINDOW, data_dir).to_pylist()
    )
    assert actual.keys() <= upper_bounds.keys()
    assert all(
        lower_bounds.get(key, 0) <= actual.get(key, 0) <= count
        for key, count in upper_bounds.items()
    )
