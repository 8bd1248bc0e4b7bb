import os
import tempfile

import pytest

from earnwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests own their session, so they name a checkpoint folder of their own.
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[*]", 8, checkpoint, app_name="earnwise-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")
