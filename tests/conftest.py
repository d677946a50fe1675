"""Shared fixtures: one local Spark session and the folder of landed test tables."""

from __future__ import annotations

import os

import pytest

from fleetlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", "fleetlens-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy beside them)."""
    return os.environ["TEST_DATA_DIR"]
