"""Shared fixtures for the Spark session and input data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests import odd_tables
from tests.made_up import write_tables
from wardlens.session import build_session
from wardlens.sources.tables import Layer

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # A large UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, where the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    return build_session("local[*, 2]", settings)


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables at the smallest scale factor."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Sample tables with enough hospitals to evaluate a model."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Tables with nulls, duplicates, malformed data and skew (a third of the rows on one key)."""
    tmp_dir = tmp_path_factory.mktemp("odd")
    return write_tables(
        tmp_dir, odd_tables.bronze(), *odd_tables.generate_deliveries_and_corrections()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Tables with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize tests over the sample, edge-case and empty input directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def started_queries(request, spark, data_dir):
    """Run the queries of a module's selected tests concurrently, as one query leaves cores idle."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in dict.fromkeys(queries)
        }


@pytest.fixture
def result(started_queries, query) -> pa.Table:
    """The result of running the test's `query` parameter on `data_dir`."""
    return started_queries[query].result()


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    """An empty layer to store tables in."""
    return Layer(spark, str(tmp_path / "layer"))


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session config for the duration of the test."""
    applied_keys = []

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            applied_keys.append(key)

    yield apply_settings
    for key in applied_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable AQE partition coalescing and automatic broadcast joins for small inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
