"""Shared fixtures for the Spark session and input data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from operator import itemgetter

import pytest

from cotalake.session import build_session
from tests.builders import write_tables
from tests.odd_tables import make_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")

# The suite runs thousands of tiny queries, too short-lived to benefit from the JVM's C2 compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        os.cpu_count(),
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def database(spark):
    """Yield the name of a database that does not exist yet, and drop it on teardown."""
    yield "market"
    spark.sql("DROP DATABASE IF EXISTS market CASCADE")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def largest_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a function that returns the Arrow result for a ``query`` and ``folder``.

    A single tiny query leaves most cores idle, so the queries for all of the module's selected
    tests are submitted to a thread pool up front.
    """

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    futures = {
        (query, dir_fixture): pool.submit(
            run_query, query, request.getfixturevalue(dir_fixture)
        )
        for query, dir_fixture in map(itemgetter("query", "folder"), cases)
    }
    yield lambda query, folder: futures[query, folder].result()
    pool.shutdown(cancel_futures=True)
