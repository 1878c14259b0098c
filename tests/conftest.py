import os
import tempfile

import pytest

from flowwatch.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            conf={"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowwatch-test-ckpt-"))
    yield session
    session.stop()
