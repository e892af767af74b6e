import os
import tempfile

import pytest

from kpiloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4, app="kpiloom-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kpiloom-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="kpiloom-test-out-")
