"""Shared fixtures: one local session and the table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy of the tables with nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from reviewlens.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder that holds the test tables", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reviewlens-tests-")
    session = build_session(
        "local[4]",
        8,
        app_name="reviewlens-tests",
        checkpoint_dir=f"{scratch}/checkpoints",
        extra={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["odd", "sf0.01"])
def table_dir(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="reviewlens-run-")
