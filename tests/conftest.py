import os
from pathlib import Path

import pytest

from reelstar.session import local_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="reelstar-tests")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small copy of the landing tables with NULLs, repeated rows and repeated keys."""
    return str(data_root() / "odd")


@pytest.fixture()
def scratch(spark, tmp_path):
    """A fresh local folder per test (tests run in local mode)."""
    return str(tmp_path)
