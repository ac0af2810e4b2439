import os
import uuid

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[2]", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    # A fresh namespace, so every test session loads into empty tables.
    session.conf.set("spark.tidewater.namespace", f"test-{uuid.uuid4().hex}")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")
