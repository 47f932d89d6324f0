"""Shared fixtures: one local Spark session and the test-table folder.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import pathlib

import pytest

REPO = str(pathlib.Path(__file__).resolve().parents[1])


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
    from segmentkit.session import build_session

    workspace = tmp_path_factory.mktemp("workspace")
    session = build_session(
        "segmentkit-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(workspace),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Map of table-set name to folder, e.g. tables['odd']."""
    root = data_root()
    return {name: f"{root}/{name}" for name in ("sf0.001", "sf0.01", "sf0.1", "odd")}
