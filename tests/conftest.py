"""Shared fixtures for the Spark session, input tables and query results."""

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from histolake.lake import Lake
from histolake.session import SHARED_DIR_SETTING, build_session
from tests.support.brute_force import ReferenceTables
from tests.support.made_up import write_tables

# Test inputs are too small to justify the optimising JIT compiler or per-session class loaders.
FAST_STARTUP_CONFIG = {
    "spark.master": "local[8]",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "2",
    "spark.default.parallelism": "2",
}
PARALLEL_QUERIES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared_dir = str(tmp_path_factory.mktemp("shared"))
    session = build_session({**FAST_STARTUP_CONFIG, SHARED_DIR_SETTING: shared_dir})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def made_up(tmp_path_factory) -> ReferenceTables:
    """Small synthetic tables that cover edge cases."""
    return ReferenceTables(write_tables(tmp_path_factory.mktemp("made_up")))


@pytest.fixture(scope="session")
def generated() -> ReferenceTables:
    """Generated tables large enough to evaluate model quality."""
    return ReferenceTables(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session", params=["made_up", "generated"])
def tables(request) -> ReferenceTables:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run_selected(request, spark):
    """Return a function that concurrently runs the queries the selected tests pass to a fixture."""

    def run_queries(fixture_name: str, data_dir: str) -> dict[object, Future]:
        param_sets = (
            item.callspec.params
            for item in request.session.items
            if hasattr(item, "callspec")
        )
        queries = dict.fromkeys(
            params[fixture_name] for params in param_sets if fixture_name in params
        )
        with ThreadPoolExecutor(PARALLEL_QUERIES) as pool:
            return {
                query: pool.submit(lambda q=query: q(spark, data_dir).toArrow())
                for query in queries
            }

    return run_queries


@pytest.fixture(scope="session")
def results(run_selected, tables) -> dict[object, Future]:
    return run_selected("result", tables.path)


@pytest.fixture
def result(request, results) -> pa.Table:
    """Return the result of running the query given to ``parametrize_queries`` on ``tables``."""
    return results[request.param].result()
