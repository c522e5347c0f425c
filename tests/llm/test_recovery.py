"""Test that reports return the same results after repeated loss of shuffle output."""

import pytest

from riskloom.llm import queries
from tests.losses import assert_recovers_from_shuffle_loss

JOBS = [queries.warc_round_trip, queries.substring_dedup, queries.near_dedup]


@pytest.mark.parametrize("report", JOBS)
def test_shuffle_loss_does_not_change_results(spark, small_data_dir, report):
    assert_recovers_from_shuffle_loss(report, spark, small_data_dir)
