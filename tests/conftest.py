import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from arborline.session import build_session
from tests.awkward import write_edge_case_tables
from tests.processes import run_tests


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    return run_tests(session)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset with DST to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Jobs on tiny inputs finish before the JVM's optimising JIT compiler pays off.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    )
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config. The original values are restored on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable AQE partition coalescing, so that even small inputs span multiple shuffle partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a copy of the tiny dataset with edge-case rows and hot keys added to each table."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny_dir, output_dir)
    return str(output_dir)
