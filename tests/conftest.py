import os

import pytest

from hemaflow.session import build_session

# Folder holding the stored tables at each scale (sf0.001, sf0.01, sf0.1) and the odd sample.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        "local[8]",
        app_name="hemaflow-tests",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": str(checkpoints), "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR
