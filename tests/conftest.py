"""Shared fixtures: one local session, and the folder of input tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from feedgate.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "feedgate-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedgate-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
