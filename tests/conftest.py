import os
import tempfile

import pytest

from geoslab.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="geoslab-tests", spark_sql_shuffle_partitions="4")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="geoslab-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
