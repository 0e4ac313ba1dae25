import os
import tempfile

import pytest

from jobleads.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="jobleads-test-checkpoints-")
    session = build_session(
        "local[4]",
        "jobleads-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": checkpoints,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_folder(data_root):
    return os.path.join(data_root, "sf0.001")
