"""Tests that exact drift is correct and bounds per-task data as row and week counts grow."""

import re
from datetime import timedelta

import pytest

from riskloom.operators import distances, ordered
from riskloom.plans import drift, drift_sql
from riskloom.schemas import MONEY_FIELDS
from riskloom.sources.tables import create_local_df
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
from tests.comparison import assert_matches_sql, get_physical_plan


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 3)
    monkeypatch.setattr(ordered, "SORTED_ROWS", 500)


def _create_value_counts_df(spark, size, periods):
    df = spark.range(size).selectExpr(
        f"int(id % {periods + 1}) - 1 AS period", "id AS x"
    )
    return distances.value_counts(df, ["x"], [])


@pytest.mark.parametrize("periods", [1, 20])
def test_values_are_shuffled_and_sorted_once_without_a_column_per_period(
    spark, configure, periods
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    configure("spark.sql.shuffle.partitions", 12)
    counts_df = _create_value_counts_df(spark, 200, periods)
    result_df = distances.numeric_distances(counts_df, distances.profile(counts_df))
    plan = get_physical_plan(result_df, "formatted")
    plan_nodes = re.findall(r"\) (Exchange|Sort)\nInput \[(\d+)\]: .*\bvalue#", plan)
    assert plan_nodes == [("Exchange", "5"), ("Sort", "5")]


@pytest.mark.parametrize("size, ranges", [(3000, 6), (6000, 12)])
def test_range_partitions_scale_with_row_count_and_block_size_is_bounded(
    spark, small_blocks, size, ranges
):
    counts_df = _create_value_counts_df(spark, size, periods=2)
    assert len(counts_df.inputFiles()) == ranges
    assert max(row["count"] for row in records(counts_df.groupBy("block").count())) == 3
    block_ids = [row["block"] for row in records(counts_df, "value")]
    assert len(block_ids) == size and block_ids == sorted(block_ids)


def test_numeric_distances_when_shared_values_span_blocks(spark, small_blocks):
    reference = [-2.0, 0.0, 0.0, 0.0, 1.0, 5.0, 5.0]
    periods = [
        reference,
        reference * 3,
        [-0.0] * 9,
        [5.0, 1.0, 0.0, 7.0],
        [-2.0, 5.0],
        [],
    ]
    samples = {distances.REFERENCE_PERIOD: reference, **dict(enumerate(periods))}
    rows = [
        {"period": period, "x": x}
        for period, values in samples.items()
        for x in [*values, None]
    ]
    df = create_local_df(spark, rows, {"period": "int", "x": "double"})
    counts_df = distances.value_counts(df, ["x"], [])
    result_df = distances.numeric_distances(counts_df, distances.profile(counts_df))
    actual = {row["period"]: (row["ks"], row["distance"]) for row in records(result_df)}
    assert actual.pop(0) == actual.pop(1) == (0, 0)
    assert actual == {
        period: pytest.approx(
            brute_force.ks_and_wasserstein(reference, samples[period])
        )
        for period in (2, 3, 4)
    }


def test_weekly_drift_with_malformed_duplicate_and_null_rows(
    spark, small_blocks, tmp_path
):
    # The transactions and their malformed values are synthetic.
    null_row = transaction(**dict.fromkeys([*MONEY_FIELDS, "type"]))
    scored_rows = stored(
        [
            *random_transactions(120, seed=2),
            null_row | {"processed_at": START_TIME - timedelta(weeks=3)},
        ],
        every=timedelta(hours=6),
    )
    history_rows = history(
        [*random_transactions(60, seed=2), *random_transactions(60, seed=3), null_row]
    )
    data_dir = add_rows(
        tmp_path,
        tx_history=history_rows * 2,
        scored_transactions=scored_rows + scored_rows[::4],
    )
    result_df = drift.weekly_drift_monitor(spark, data_dir)
    assert_matches_sql(result_df, drift_sql.WEEKLY_DRIFT_MONITOR, data_dir)


@pytest.mark.parametrize("known, seen", [(0, 0), (0, 1), (1, 0)])
def test_weekly_drift_with_an_empty_table(spark, tmp_path, known, seen):
    data_dir = add_rows(
        tmp_path,
        tx_history=history([transaction()] * known),
        scored_transactions=stored([transaction()] * seen),
    )
    rows = records(drift.weekly_drift_monitor(spark, data_dir))
    actual = [(row["distance"], row["drifted"], row["dataset_drift"]) for row in rows]
    assert actual == [(None, False, False)] * 11 * seen
