"""Tests comparing approximate metrics, sampling and the significance report with exact results."""

import math
import random
import statistics
from datetime import timedelta

import pytest

from riskloom.functions.statistics import chi_square_p_value, kolmogorov_p_value
from riskloom.operators.ordered import hash_sample
from riskloom.plans import drift, forensics, monitoring, quality, reports
from riskloom.schemas import MONEY_FIELDS
from riskloom.sources.tables import read_table
from tests import brute_force
from tests.builders import (
    START_TIME,
    add_rows,
    history,
    random_transactions,
    records,
    stored,
    transaction,
)
from tests.comparison import get_physical_plan

HISTORY_ROWS = history(random_transactions(2500, seed=1))


def _generate_scored_rows():
    rng = random.Random(2)
    for row in random_transactions(3000, seed=3, scale=1.3):
        score = rng.random() ** (2 if row["isFraud"] == 1 else 12)
        edge_case_scores = [0.0, 0.001, 1.0, None, math.nan]
        yield row | {"fraud_probability": rng.choice([score] * 8 + edge_case_scores)}


STORE_ROWS = stored(_generate_scored_rows(), every=timedelta(minutes=6))
LAST_WEEK_ROWS = STORE_ROWS[-1680:]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    return add_rows(data_dir, tx_history=HISTORY_ROWS, scored_transactions=STORE_ROWS)


def _get_finite_values(rows, column):
    return [row[column] for row in rows if brute_force.is_finite(row[column])]


def test_approx_auc_is_within_tolerance(spark, tables):
    actual = {
        row["type"]: row for row in records(quality.approx_auc_roc(spark, tables))
    }
    assert actual.keys() == {row["type"] for row in STORE_ROWS}
    for tx_type, row in actual.items():
        exact_auc = brute_force.pairwise_auc(
            r for r in STORE_ROWS if tx_type in (None, r["type"])
        )
        assert row["auc_roc"] == pytest.approx(exact_auc, abs=0.002)
        assert row["scope"] == ("all" if tx_type is None else "type")


def test_approx_auc_is_exact_for_score_gaps_below_histogram_resolution(spark, tmp_path):
    rows = [
        transaction(isFraud=n // 50, fraud_probability=0.3 + n * 1e-12)
        for n in range(100)
    ]
    result_df = quality.approx_auc_roc(
        spark, add_rows(tmp_path, scored_transactions=stored(rows))
    )
    assert [row["auc_roc"] for row in records(result_df)] == [1, 1]


def test_approx_metrics_return_default_rows_for_empty_tables(spark, tmp_path):
    data_dir = add_rows(tmp_path, tx_history=[], scored_transactions=[])
    assert quality.approx_auc_roc(spark, data_dir).collect() == [
        ("all", None, 0, 0, None)
    ]
    assert drift.approx_feature_drift(spark, data_dir).count() == 6


def test_approx_drift_is_within_tolerance(spark, tables):
    actual = {
        row["feature"]: row
        for row in records(drift.approx_feature_drift(spark, tables))
    }
    assert actual.keys() == set(drift.CONTINUOUS_FEATURES)
    for feature in MONEY_FIELDS:
        samples = {
            "reference": _get_finite_values(HISTORY_ROWS, feature),
            "current": _get_finite_values(LAST_WEEK_ROWS, feature),
        }
        exact_ks, _ = brute_force.ks_and_wasserstein(*samples.values())
        assert actual[feature]["ks"] == pytest.approx(exact_ks, abs=0.008)
        for dataset, values in samples.items():
            median = actual[feature][f"{dataset}_median"]
            assert actual[feature][f"{dataset}_n"] == len(values)
            assert sum(value < median for value in values) <= 0.51 * len(values)
            assert sum(value > median for value in values) <= 0.51 * len(values)


def test_drift_metrics_are_null_when_either_input_is_empty(spark, tables):
    history_df = read_table(spark, tables, "tx_history")
    approx_rows = records(drift.estimate_drift(history_df, history_df.limit(0)))
    assert [
        (row["ks"], row["current_n"], row["current_median"]) for row in approx_rows
    ] == [(None, 0, None)] * 6
    exact_rows = records(
        drift.compute_feature_distances(history_df.limit(0), history_df)
    )
    assert [(row["distance"], row["drifted"]) for row in exact_rows] == [
        (None, False)
    ] * 11


def test_identical_features_show_no_drift_regardless_of_labels(spark, tables):
    history_df = read_table(spark, tables, "tx_history")
    report = records(
        drift.build_significance_report(
            history_df, history_df.drop("isFraud", "isFlaggedFraud")
        )
    )
    assert [(row["distance"], row["p_value"]) for row in report] == [(0, 1)] * 11


def test_significance_report_matches_exact_statistics(spark, tables):
    actual = {
        row["feature"]: row
        for row in records(drift.drift_significance_report(spark, tables))
    }
    amounts = _get_finite_values(HISTORY_ROWS, "amount"), _get_finite_values(
        LAST_WEEK_ROWS, "amount"
    )
    amount_stats = actual["amount"]
    type_stats = actual["type"]
    assert (amount_stats["statistic"], amount_stats["distance"]) == pytest.approx(
        brute_force.ks_and_wasserstein(*amounts)
    )
    assert amount_stats["current_mean"] == pytest.approx(statistics.mean(amounts[1]))
    assert amount_stats["reference_max"] == max(amounts[0])
    tx_types = [
        [row["type"] for row in rows if row["type"]]
        for rows in (HISTORY_ROWS, LAST_WEEK_ROWS)
    ]
    assert type_stats["statistic"] == pytest.approx(brute_force.chi_square(*tx_types))
    assert type_stats["reference_mode"] == statistics.mode(tx_types[0])
    assert (amount_stats["significant"], type_stats["significant"]) == (True, False)


def test_p_values_match_published_critical_values(spark):
    p_values_df = spark.range(1).selectExpr(
        chi_square_p_value("3.841", "1"),
        chi_square_p_value("18.307", "10"),
        kolmogorov_p_value("0.1358D", "200", "200"),
    )
    assert list(p_values_df.first()) == pytest.approx([0.05] * 3, abs=1e-4)


def test_approx_distinct_accounts_are_within_tolerance(spark, tables):
    daily_counts = records(forensics.approx_distinct_accounts(spark, tables))
    assert sum(day["transactions"] for day in daily_counts) == len(STORE_ROWS)
    assert {day["processed_day"] for day in daily_counts} == {
        r["processed_at"].date() for r in STORE_ROWS
    }
    for day in daily_counts:
        for suffix, window_days in (("", 1), ("_7d", 7)):
            ages = (
                (day["processed_day"] - row["processed_at"].date()).days
                for row in STORE_ROWS
            )
            rows = [
                row
                for row, age in zip(STORE_ROWS, ages, strict=True)
                if 0 <= age < window_days
            ]
            for role, column in (("senders", "nameOrig"), ("recipients", "nameDest")):
                exact_count = len({row[column] for row in rows} - {None})
                assert day[role + suffix] == pytest.approx(exact_count, rel=0.05)


def test_approx_latency_quantiles_are_within_rank_error(spark, tmp_path):
    rng = random.Random(4)
    latencies = [0.01] * 3000 + [rng.expovariate(10) for _ in range(6000)]
    timings = [
        {
            "timing_id": timing_id,
            "metric": "delivery",
            "started_at": START_TIME,
            "latency_s": latency,
        }
        for timing_id, latency in enumerate(
            [*latencies, None, -1.0, math.nan, math.inf]
        )
    ]
    data_dir = add_rows(tmp_path, service_timings=timings + timings[-2000:])
    (row,) = records(monitoring.approx_latency_quantiles(spark, data_dir))
    latencies.sort()
    assert (row["observations"], row["max_s"]) == (9000, latencies[-1])
    for column, quantile in (("p50_s", 0.5), ("p95_s", 0.95), ("p99_s", 0.99)):
        assert latencies.index(row[column]) + 1 == pytest.approx(
            9000 * quantile, abs=9000 * 0.002
        )


def test_scatter_sample_is_uniform_and_deterministic(spark, tables):
    sample = records(reports.scatter_sample(spark, tables), "doc_id")
    sampled_ids = {row["doc_id"] for row in sample}
    assert len(sampled_ids) == 1000
    assert sum(doc_id < len(STORE_ROWS) / 2 for doc_id in sampled_ids) == pytest.approx(
        500, abs=70
    )
    for row in sample:
        amount = STORE_ROWS[row["doc_id"]]["amount"]
        assert row["amount"] == (amount if brute_force.is_finite(amount) else None)
    assert records(reports.scatter_sample(spark, tables), "doc_id") == sample


@pytest.mark.parametrize("size", [0, 7, 50, 5000])
def test_hash_sample_selects_lowest_hashes_without_coalescing(spark, size):
    df = spark.range(size)
    hashed_rows = df.selectExpr(
        "shiftrightunsigned(xxhash64(id, 3), 1)", "id"
    ).collect()
    sample_df = hash_sample(df, 50, "id", seed=3)
    assert "Coalesce" not in get_physical_plan(sample_df)
    assert [row.id for row in sample_df.collect()] == [
        row.id for row in sorted(hashed_rows)[:50]
    ]
