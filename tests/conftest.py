import os
import tempfile

import pytest

from refillwise.session import build_session, ensure_checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", app_name="refillwise-tests",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_root(session, tempfile.mkdtemp(prefix="refillwise-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")
