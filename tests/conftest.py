"""Shared fixtures: one local session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

import os
import tempfile

import pytest

from stokehold.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="stokehold-tests-")
    session = build_session(
        "stokehold-tests", master="local[4]", shuffle_partitions=8,
        spark_ui_showConsoleProgress="false", spark_checkpoint_dir=checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]

