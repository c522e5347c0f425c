"""Tests that iterative and partition-ID-dependent jobs return the same rows after shuffle loss."""

import pytest

from riskloom.plans import forensics, quality
from tests.losses import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize("job", [quality.auc_roc, forensics.flagged_account_rings])
def test_results_are_unchanged_after_shuffle_loss(spark, data_dir, job):
    assert_recovers_from_shuffle_loss(job, spark, data_dir)
