import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("paddock-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture(scope="session")
def small(root):
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="session")
def medium(root):
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def odd(root):
    return os.path.join(root, "odd")
