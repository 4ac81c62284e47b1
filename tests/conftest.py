"""Shared Spark session and dataset fixtures.

A query over small tables uses only one core, so tests run concurrently, each with its own session
and temporary directory. Tests that request any other function-scoped fixture, such as
``monkeypatch``, run serially afterwards.
"""

from __future__ import annotations

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests import awkward
from tests.support import write_export
from tickloom.session import LOCAL_JVM_OPTIONS, build_session

CORES = min(8, os.cpu_count())
EXPORTS = ("sample", "large_sample", "awkward", "crowded", "skewed", "empty")
OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        # Disable compression so that a shuffle partition's size reflects its row count.
        "spark.shuffle.compress": "false",
        "spark.driver.memory": "4g",
        # On small tables, the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": f"{LOCAL_JVM_OPTIONS} -XX:TieredStopAtLevel=1",
    }
    session = build_session(CORES, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The sample export at scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """The sample export at scale factor 0.1."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small export of edge cases: ties, duplicates, nulls and extreme values."""
    return write_export(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory) -> str:
    """An export whose per-group cardinality is too high for sketches to be exact."""
    return write_export(
        tmp_path_factory.mktemp("crowded"), awkward.generate_high_cardinality_tables()
    )


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory) -> str:
    """A skewed export that consists of three hot groups."""
    return write_export(
        tmp_path_factory.mktemp("skewed"), awkward.generate_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """An export whose tables have no rows."""
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def exports(request) -> dict[str, str]:
    """A mapping from export name to directory."""
    return {name: request.getfixturevalue(f"{name}_dir") for name in EXPORTS}


def _get_test_params(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _get_fixture_names(test: pytest.Function) -> set[str]:
    return set(inspect.signature(test.function).parameters) - set(
        _get_test_params(test)
    )


def _requires_serial_run(test: pytest.Function) -> bool:
    parallel_safe_fixtures = {
        "spark",
        "tmp_path",
        "exports",
        *(f"{name}_dir" for name in EXPORTS),
    }
    return (
        "side_by_side" not in test.fixturenames
        or not _get_fixture_names(test) <= parallel_safe_fixtures
    )


@pytest.fixture(scope="session", autouse=True)
def side_by_side(request, spark, tmp_path_factory):
    """Submit all selected tests that can run concurrently to a thread pool."""

    def resolve_fixture(fixture_name: str) -> object:
        if fixture_name == "spark":
            return spark.newSession()
        if fixture_name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return request.getfixturevalue(fixture_name)

    pool = ThreadPoolExecutor(CORES)
    for test in request.session.items:
        if not _requires_serial_run(test):
            kwargs = {
                name: resolve_fixture(name) for name in _get_fixture_names(test)
            } | _get_test_params(test)
            test.stash[OUTCOME_KEY] = pool.submit(test.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=_requires_serial_run)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for the result of a test submitted to the thread pool instead of running it again."""
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True
