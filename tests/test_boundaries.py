"""Boundary-value tests that check reports against hand-calculated results."""

import math
from datetime import timedelta

import pytest

from riskloom.errors import MissingInputError
from riskloom.models.registry import ModelRegistry
from riskloom.plans import (
    drift,
    evaluation,
    feature_tables,
    forensics,
    monitoring,
    quality,
)
from tests.builders import (
    RULE_HIT,
    START_TIME,
    add_rows,
    history,
    records,
    stored,
    stump_model,
    transaction,
)


def _collect_by_key(df, key, *columns):
    return {row[key]: tuple(map(row.get, columns)) for row in records(df)}


@pytest.fixture
def scores(tmp_path):
    rows = [
        transaction(fraud_probability=0.0, nameOrig="A", nameDest="A"),
        transaction(
            fraud_probability=0.1, isFlaggedFraud=1, nameOrig="A", nameDest=None
        ),
        transaction(fraud_probability=0.5, isFraud=1, nameOrig="A", amount=math.nan),
        transaction(fraud_probability=1.0, isFraud=1, nameOrig="a"),
        transaction(fraud_probability=0.19, isFraud=1, **RULE_HIT, nameDest="A"),
        transaction(fraud_probability=math.inf, **RULE_HIT | {"amount": 200_000.0}),
        transaction(fraud_probability=0.9, isFraud=2),
    ]
    return add_rows(tmp_path, scored_transactions=stored(rows))


def test_score_threshold_is_exclusive(spark, scores):
    sweep = _collect_by_key(
        quality.threshold_sweep(spark, scores), "percent", "tp", "fp", "tn", "alerts"
    )
    assert len(sweep) == 101
    assert [sweep[percent] for percent in (0, 10, 19, 49, 50, 100)] == [
        *[(3, 1, 1, 4), (3, 0, 2, 3), (2, 0, 2, 3)],
        *[(2, 0, 2, 3), (1, 0, 2, 2), (0, 0, 2, 1)],
    ]


def test_calibration_bins_are_left_closed_and_last_includes_upper_bound(spark, scores):
    bins = _collect_by_key(
        quality.score_calibration(spark, scores),
        "bin",
        "transactions",
        "frauds",
        "brier",
    )
    assert bins.pop(1) == pytest.approx((2, 1, (0.1**2 + 0.81**2) / 2))
    empty_bins = dict.fromkeys((2, 3, 4, 6, 7, 8), (0, 0, None))
    assert bins == {0: (1, 0, 0), 5: (1, 1, 0.25), 9: (1, 1, 0)} | empty_bins


def test_detector_metrics_include_unscored_rows(spark, scores):
    columns = ("tp", "fp", "fn", "tn", "caught_amount", "missed_amount")
    assert _collect_by_key(
        quality.detector_quality(spark, scores), "detector", *columns
    ) == {
        "model": (1, 0, 2, 3, 10, 300_000),
        "rule": (1, 0, 2, 3, 300_000, 10),
        "combined": (2, 0, 1, 3, 300_010, 0),
        "legacy": (0, 1, 3, 2, 0, 300_010),
    }


def test_self_payment_counts_as_both_sent_and_received(spark, scores):
    columns = ("sent", "received", "sent_amount", "flagged_received", "recipients")
    profiles = _collect_by_key(
        forensics.account_risk_profile(spark, scores), "account", *columns
    )
    assert profiles.keys() == {"A", "a", "C1", "M1"}
    assert (profiles["A"], profiles["M1"]) == ((3, 2, 20, 1, 2), (0, 4, 0, 2, 0))


def test_latency_bucket_upper_bounds_are_inclusive(spark, tmp_path):
    latencies = [0.0, 0.005, 0.0051, 10.0, 11.0, -1.0, None, math.inf]
    rows = [
        {"timing_id": n, "metric": "delivery", "latency_s": s}
        for n, s in enumerate(latencies)
    ]
    data_dir = add_rows(tmp_path, service_timings=rows + rows[:2])
    buckets = records(monitoring.latency_histograms(spark, data_dir), "bucket")
    assert [row["observations"] for row in buckets] == [2, *[3] * 12, 4, 5]
    assert buckets[0]["latency_sum_s"] == pytest.approx(21.0101)


def test_container_health_uses_only_last_100_log_lines(spark, tmp_path):
    lines = [
        {
            "event_id": 1000 * error_line + line_no,
            "logged_at": START_TIME,
            "container": {"name": f"line {error_line}"},
            "message": "no\nERRORs" if line_no == error_line else None,
        }
        for error_line in (0, 1)
        for line_no in range(101)
    ]
    health_df = monitoring.container_health(
        spark, add_rows(tmp_path, container_logs=lines * 2)
    )
    actual = _collect_by_key(
        health_df, "container_name", "lines_checked", "trouble_lines", "restart_needed"
    )
    assert actual == {"line 0": (100, 0, False), "line 1": (100, 1, True)}


@pytest.fixture
def weeks(spark, tmp_path):
    """Create historical amounts of 0 and 2,000, and scored rows on both sides of a week boundary."""
    timestamps = [
        START_TIME,
        START_TIME + timedelta(microseconds=1),
        START_TIME + timedelta(hours=168),
    ]
    amounts = [500.0, 100.0, 2100.0]
    data_dir = add_rows(
        tmp_path,
        tx_history=history(
            [transaction(amount=0.0), transaction(amount=2000.0, isFraud=1)]
        ),
        scored_transactions=stored(
            transaction(amount=amount, type="DEBIT", processed_at=timestamp)
            for amount, timestamp in zip(amounts, timestamps, strict=True)
        ),
    )
    ModelRegistry(spark, data_dir).register(stump_model())
    return data_dir


def test_row_exactly_one_week_old_belongs_to_previous_week(spark, weeks):
    rows = records(drift.weekly_drift_monitor(spark, weeks))
    actual = {
        (row["weeks_ago"], row["feature"]): (row["distance"], row["drifted"])
        for row in rows
    }
    assert len(actual) == 22 and not any(row["dataset_drift"] for row in rows)
    assert (actual[0, "amount"], actual[1, "amount"]) == ((0.1, True), (1, True))
    assert actual[0, "type"] == (pytest.approx(math.sqrt(math.log(2))), True)
    assert actual[1, "hour_of_day"] == actual[1, "balance_drained"] == (0, False)


def test_ablating_the_only_split_feature_reduces_auc_to_chance(spark, weeks):
    columns = ("splits", "median", "auc_without", "auc_full")
    importance = _collect_by_key(
        evaluation.feature_importance(spark, weeks), "feature", *columns
    )
    assert (importance["amount"], importance["hour_of_day"]) == (
        (1, 0, 0.5, 1),
        (0, 1, 1, 1),
    )


def test_saved_feature_tables_support_evaluation_and_drift_detection(spark, weeks):
    rows = records(
        feature_tables.check_feature_tables(spark, weeks, f"{weeks}/features")
    )
    actual = {f"{row['section']} {row['item']}": row["value"] for row in rows}
    expected = {
        "reference auc_roc": 1,
        "reference tp": 1,
        "current fp": 1,
        "current auc_roc": None,
    }
    expected |= {"drift amount": 0.1, "drift type_encoded": math.sqrt(math.log(2))}
    assert len(actual) == 31 and actual["verdict dataset_drift"] == 0
    assert {name: actual[name] for name in expected} == pytest.approx(expected)

    unlabelled_df = spark.read.parquet(f"{weeks}/features/current").drop("isFraud")
    assert (
        drift.verdict(drift.compute_feature_distances(unlabelled_df, unlabelled_df))
        .first()
        .drift_share
        == 0
    )
    with pytest.raises(MissingInputError, match="hour_of_day"):
        drift.compute_feature_distances(
            unlabelled_df, unlabelled_df.drop("hour_of_day")
        )
