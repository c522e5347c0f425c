"""Tests for store partitioning and the crash recovery and idempotency of maintenance jobs."""

import dataclasses
import math
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from riskloom.errors import CheckpointError, ConcurrentWriteError, MissingInputError
from riskloom.operators.messages import dead_letters
from riskloom.plans import dashboard, drift, maintenance, reports, search
from riskloom.schemas import (
    MESSAGE_SCHEMA,
    SCORED_TRANSACTION_SCHEMA,
    TRANSACTION_SCHEMA,
)
from riskloom.sources.files import Location
from riskloom.sources.store import TransactionStore, to_store_schema
from riskloom.sources.tables import create_local_df
from riskloom.sources.versioned import UpsertTable, VersionedTable
from riskloom.streaming.aggregates import stream_live_kpis
from tests.builders import (
    RULE_HIT,
    START_TIME,
    add_rows,
    message,
    records,
    stored,
    stump_model,
    transaction,
)
from tests.comparison import assert_same_rows, get_physical_plan

SAMPLE_TRANSACTIONS = (
    transaction(),
    transaction(amount=5000.0, nameOrig="C2"),
    transaction(**RULE_HIT),
    transaction(amount=math.nan, fraud_probability=0.6),
)
# Three days of rows at six-hour intervals, so each sample transaction appears once per day.
ROWS = stored(SAMPLE_TRANSACTIONS * 3, every=timedelta(hours=6))


@pytest.fixture
def scored(spark):
    return create_local_df(spark, ROWS, SCORED_TRANSACTION_SCHEMA)


@pytest.fixture
def store(spark, tmp_path, scored):
    table = TransactionStore(spark, str(tmp_path / "scored_transactions.parquet"))
    table.load(scored)
    return table


def _ids(df):
    return [row["doc_id"] for row in records(df.select("doc_id"), "doc_id")]


def _fail(*_):
    raise OSError("the job dies here")


def test_load_is_idempotent(store, scored):
    store.load(scored)
    assert_same_rows(store.read().select(*SCORED_TRANSACTION_SCHEMA), scored)


def test_reports_run_on_deduplicated_store(spark, store, tmp_path):
    maintenance.remove_store_duplicates(store)
    assert reports.store_kpis(spark, str(tmp_path)).first().throughput == len(
        SAMPLE_TRANSACTIONS
    )


def test_lookup_filters_rows_with_partition_pruning_and_predicate_pushdown(store):
    day = START_TIME.date() + timedelta(days=1)
    assert _ids(store.lookup(flagged=True, types=["PAYMENT"])) == [3, 7, 11]
    assert _ids(store.lookup(amounts=(4000, math.inf), sender="C2")) == [1, 5, 9]
    filtered_df = store.lookup(days=(day, day), risk_levels=["HIGH"], sender="C1")
    assert _ids(filtered_df) == [6]
    _, _, filters = get_physical_plan(filtered_df, "formatted").partition(
        "PartitionFilters"
    )
    partition_filters, _, pushed_filters = filters.partition("PushedFilters")
    assert "processed_day" in partition_filters
    assert "risk_level" in partition_filters
    assert "EqualTo(nameOrig,C1)" in pushed_filters


def test_time_range_search_is_end_exclusive_and_prunes_partitions(store):
    time_range = START_TIME + timedelta(hours=30), START_TIME + timedelta(hours=48)
    assert all(
        "2025-05-02" in path for path in store.lookup(times=time_range).inputFiles()
    )
    results = records(
        search.search(store, {"hours": {"times": time_range}}), "position"
    )
    assert [(row["position"], row["doc_id"]) for row in results] == [
        (1, 7),
        (2, 6),
        (3, 5),
    ]


def test_dashboard_and_drift_scan_only_recent_partitions(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(dashboard, "WORKING_SET_ROWS", 5)
    monkeypatch.setattr(drift, "WEEK", timedelta(hours=30))
    data_dir = add_rows(tmp_path, tx_history=[])
    _, current_df = drift.read_reference_and_current(spark, data_dir)
    for df in (dashboard.recent_transactions(spark, data_dir), current_df):
        assert _ids(df) == [7, 8, 9, 10, 11]
        _, *scans = get_physical_plan(df, "formatted").split("PartitionFilters: ")
        assert scans and all(">= 2025-05-02" in scan.splitlines()[0] for scan in scans)


def test_live_kpis_count_each_row_once_after_rescoring(spark, store, tmp_path):
    reopened_store = TransactionStore(
        spark, str(tmp_path / "scored_transactions.parquet")
    )
    maintenance.rescore(reopened_store, stump_model(), START_TIME + timedelta(days=1))
    assert reopened_store.unused_folders()
    live_df = stream_live_kpis(spark, str(tmp_path))
    batch_df = store.read().groupBy("type", "risk_level").count()
    assert_same_rows(
        live_df.selectExpr("type", "risk_level", "transactions AS count"), batch_df
    )


def test_rejects_offset_that_would_cause_doc_id_collision(store):
    base_df = store.read().drop("doc_id", "partition_no", "msg_offset")
    with pytest.raises(SparkRuntimeException, match="no id fits"):
        to_store_schema(
            base_df.selectExpr("*", "0L partition_no", f"{2**48} msg_offset")
        ).collect()


def test_expiry_keeps_cutoff_row_and_recovers_from_crash(
    spark, store, tmp_path, monkeypatch
):
    now = ROWS[-1]["processed_at"]
    retention = timedelta(hours=30)
    with monkeypatch.context() as patch:
        patch.setattr(Location, "create_json", _fail)
        with pytest.raises(OSError, match="dies here"):
            maintenance.expire(store, now, retention)
    reopened_store = TransactionStore(
        spark, str(tmp_path / "scored_transactions.parquet")
    )
    assert _ids(reopened_store.read()) == list(range(12))

    report = records(
        maintenance.expire(reopened_store, now, retention), "processed_day"
    )
    assert [(day["kept_rows"], day["expired_rows"]) for day in report] == [
        (0, 4),
        (2, 2),
        (4, 0),
    ]
    rerun_report = records(maintenance.expire(reopened_store, now, retention))
    assert [day["expired_rows"] for day in rerun_report] == [0, 0]
    assert _ids(reopened_store.read()) == list(range(6, 12))


def test_reclaim_deletes_only_directories_written_by_the_same_run(
    spark, store, scored, tmp_path
):
    second_run_store = TransactionStore(
        spark, str(tmp_path / "scored_transactions.parquet")
    )
    second_run_store.load(scored)
    second_run_store.reclaim()
    assert len(second_run_store.unused_folders()) == 3
    store.reclaim()
    assert second_run_store.unused_folders() == []
    assert second_run_store.read().count() == len(ROWS)


def test_rescore_updates_only_recent_scores_and_is_idempotent(store, scored):
    model = dataclasses.replace(stump_model(), version=5)
    since = ROWS[5]["processed_at"]
    maintenance.rescore(store, model, since)
    maintenance.rescore(store, model, since)
    rows = records(store.read(), "doc_id")
    assert [row["model_version"] for row in rows] == [None] * 6 + [5] * 6
    assert [(row["previous_risk_level"], row["risk_level"]) for row in rows[8:]] == [
        ("LOW", "LOW"),
        ("LOW", "HIGH"),
        ("HIGH", "HIGH"),
        ("MEDIUM", "LOW"),
    ]
    unchanged_cols = ("doc_id", *TRANSACTION_SCHEMA, "processed_at")
    assert_same_rows(
        store.read().select(*unchanged_cols), scored.select(*unchanged_cols)
    )


def test_redrive_is_idempotent(spark, store):
    # The malformed payloads are synthetic test data.
    payloads = [transaction(step="7"), transaction(step="soon"), b"\xff", transaction()]
    messages_df = create_local_df(
        spark, [message(*args) for args in enumerate(payloads)], MESSAGE_SCHEMA
    )
    for _ in range(2):
        unrecoverable_df = maintenance.redrive(
            dead_letters(messages_df), store, stump_model()
        )
        assert_same_rows(
            unrecoverable_df, dead_letters(messages_df).filter("msg_offset > 0")
        )
        assert store.read().count() == len(ROWS) + 1
    assert [row["step"] for row in records(store.read().filter("msg_offset = 0"))] == [
        7
    ]


def test_deduplication_merges_duplicates_and_is_idempotent(spark):
    invalid_amounts = [
        transaction(amount=amount) for amount in (None, math.nan, -math.inf)
    ]
    signed_zeros = [transaction(amount=0.0), transaction(amount=-0.0)]
    swapped_nulls = [
        transaction(type=None, nameOrig="x"),
        transaction(type="x", nameOrig=None),
    ]
    rows = stored(
        [
            *invalid_amounts,
            *signed_zeros,
            *swapped_nulls,
            *[transaction(processed_at=START_TIME)] * 50,
        ]
    )
    deduped_df = maintenance.deduplicate_transactions(
        create_local_df(spark, rows[::-1], SCORED_TRANSACTION_SCHEMA)
    )
    copies_by_id = {row["doc_id"]: row["copies"] for row in records(deduped_df)}
    assert copies_by_id == {0: 3, 3: 2, 5: 1, 6: 1, 7: 50}
    assert _ids(
        maintenance.deduplicate_transactions(
            deduped_df.select(*SCORED_TRANSACTION_SCHEMA)
        )
    ) == sorted(copies_by_id)


def test_upsert_compacts_skips_replayed_batch_and_rejects_mismatched_checkpoint(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "MAX_CHANGE_SETS", 2)
    table = UpsertTable(spark, str(tmp_path / "figures"))
    table.create(StructType.fromDDL("key string, n int"), ["key"])
    assert table.read().isEmpty()

    def upsert(batch_id, key, n):
        changes_df = create_local_df(
            spark, [{"key": key, "n": n}], {"key": "string", "n": "int"}
        )
        table.upsert(changes_df, batch_id)

    for batch_id, key in enumerate(["a", None, "b", None, "b"]):
        upsert(batch_id, key, batch_id)
    upsert(4, "b", 99)
    assert dict(table.read().collect()) == {"a": 0, None: 3, "b": 4}
    with pytest.raises(CheckpointError):
        upsert(0, "a", 1)


def test_conflicting_concurrent_write_is_rejected(spark, tmp_path):
    path = str(tmp_path / "table")

    class ConflictingWriteTable(VersionedTable):
        def _arrange(self, df):
            VersionedTable(spark, path).overwrite(spark.range(1))
            return df

    with pytest.raises(MissingInputError):
        VersionedTable(spark, path).read()
    with pytest.raises(ConcurrentWriteError):
        ConflictingWriteTable(spark, path).overwrite(spark.range(5))
    assert VersionedTable(spark, path).read().count() == 1
