"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from barwell.session import build_session

    session = build_session(
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
