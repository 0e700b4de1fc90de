import os
from collections.abc import Iterator
from contextlib import closing

import pytest
from pyspark.sql import SparkSession

from shopfloor.operators.timeline import MAX_SLICE_ROWS_KEY
from shopfloor.session import build_session
from tests.awkward_plant import generate_edge_case_tables
from tests.builders import write_tables
from tests.parity import ParityRunner


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The JVM's optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("shopfloor-tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session that mimics large-scale execution, with a low per-slice row limit and auto-broadcast disabled.

    The session time zone has a DST transition within the test data, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(MAX_SLICE_ROWS_KEY, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def small_plant() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_plant() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_plant(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_plant(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def comparisons(request: pytest.FixtureRequest) -> Iterator[ParityRunner]:
    with closing(ParityRunner(request)) as runner:
        yield runner


def _get_test_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
