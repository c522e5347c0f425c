"""Simulate executor loss in a local Spark session by dropping shuffle output mid-run."""

import contextlib
import threading
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tests.comparison import assert_same_table


@contextlib.contextmanager
def losing_shuffles(spark: SparkSession, every_stages: int = 3) -> Iterator[list[int]]:
    """Unregister all map output every ``every_stages`` stages. Yield the affected stage IDs."""
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    done = threading.Event()
    affected_stages = []

    def inject_shuffle_loss() -> None:
        while not done.wait(0.005):
            stage_id = max(status_tracker.getActiveStageIds(), default=None)
            if stage_id is not None and (
                not affected_stages or stage_id >= affected_stages[-1] + every_stages
            ):
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_stages.append(stage_id)

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield affected_stages
    finally:
        done.set()
        thread.join()


def assert_recovers_from_shuffle_loss(
    job: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> None:
    """Assert that the job returns the same rows with and without :func:`losing_shuffles`."""
    with losing_shuffles(spark) as affected_stages:
        recovered_table = job(spark, data_dir).toArrow()
    assert affected_stages
    assert_same_table(recovered_table, job(spark, data_dir).toArrow())
