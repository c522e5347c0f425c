import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from riskloom.session import get_session


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    return _get_test_data_dir(request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session in an unusual time zone to verify that days and hours always use UTC."""
    session = get_session(
        "riskloom tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "3",
            # The recovery tests lose shuffle output far more often than a cluster loses executors.
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, int], None]:
    """Override a session config value for the duration of one test."""

    def set_conf(key: str, value: int) -> None:
        original_value = spark.conf.get(key)
        request.addfinalizer(lambda: spark.conf.set(key, original_value))
        spark.conf.set(key, value)

    return set_conf
