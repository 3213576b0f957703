"""Shared fixtures: one local Spark session and the folders holding the test tables.

`TEST_DATA_DIR` names the folder that holds `sf0.001`, `sf0.01` and `sf0.1`.
"""

from __future__ import annotations

import os

import pytest

from wxarchive.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_root() -> str:
    return data_dir()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = build_session(
        "local[4]",
        app_name="wxarchive-tests",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(shared),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
