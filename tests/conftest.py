import os
import tempfile

import pytest

from candlewick.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "candlewick-tests", master="local[4]", shuffle_partitions=4,
        extra={"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
               "spark.checkpoint.dir": tempfile.mkdtemp(prefix="candlewick-test-checkpoints-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="candlewick-test-")
