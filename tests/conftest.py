import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.ml.wrapper import JavaEstimator

from ledgercast.session import build_session
from ledgercast.sources.folders import Location
from tests.awkward import write_edge_case_dataset
from tests.support import write_dataset

# The tests run thousands of tiny jobs, so tune the JVM for startup time rather than peak throughput.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample tables sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_book(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_book(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_book(medium_book, tmp_path_factory) -> str:
    return write_edge_case_dataset(
        Path(medium_book), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def fits(monkeypatch) -> list:
    """Record the MLlib estimators fitted by the test, excluding those fitted by background queries."""
    estimators = ContextVar("fits")
    original_fit = JavaEstimator._fit
    estimators.set([])
    monkeypatch.setattr(
        JavaEstimator,
        "_fit",
        lambda self, df: estimators.get([]).append(self) or original_fit(self, df),
    )
    return estimators.get()


class QueryResult(NamedTuple):
    rows: pa.Table
    output: Location


def pytest_collection_modifyitems(items):
    """Run end-to-end query tests last, because their queries run in the background from the start of the session."""
    items.sort(key=lambda item: item.get_closest_marker("query") is not None)


@pytest.fixture(scope="session", autouse=True)
def running_queries(request, tmp_path_factory):
    """Run the selected tests' queries concurrently, since a single query is too small to saturate the cores."""

    def run_query(
        query, dataset_path: str, output: Location, options: dict
    ) -> QueryResult:
        if "output" in inspect.signature(query).parameters:
            options = {**options, "output": output.uri}
        return QueryResult(
            query(output.spark, dataset_path, **options).toArrow(), output
        )

    with ThreadPoolExecutor(3) as pool:
        futures = {}
        for item in request.session.items:
            if (
                marker := item.get_closest_marker("query")
            ) and "TEST_DATA_DIR" in os.environ:
                query, dataset_fixture = marker.args
                output = Location(
                    request.getfixturevalue("spark"),
                    str(tmp_path_factory.mktemp("query")),
                )
                futures[item] = pool.submit(
                    run_query,
                    query,
                    request.getfixturevalue(dataset_fixture),
                    output,
                    marker.kwargs,
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, data_root, running_queries) -> QueryResult:
    """Wait for the query in the test's ``query`` marker, and return its rows and output location."""
    return running_queries.pop(request.node).result()
