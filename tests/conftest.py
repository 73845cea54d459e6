from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.support import Tables, create_local_session, tiny_limits


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        action="append",
        help="check the plans on: awkward, awkward-tight (with tiny size limits), empty, or the "
        "name of a folder under TEST_DATA_DIR; may be repeated",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables") or ["awkward", "sf0.001"]
        metafunc.parametrize("tables", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return Tables.write(tmp_path_factory.mktemp("awkward"), awkward_tables.build())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return Tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def medium() -> Tables:
    """Return a dataset with enough compounds to measure model accuracy reliably."""
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def tight(spark: SparkSession) -> Iterator[None]:
    with tiny_limits(spark):
        yield


@pytest.fixture
def tables(request: pytest.FixtureRequest) -> Tables:
    if request.param.endswith("-tight"):
        request.getfixturevalue("tight")
    name = request.param.removesuffix("-tight")
    if name in ("awkward", "empty"):
        return request.getfixturevalue(name)
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], name))
