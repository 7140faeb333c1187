import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="contrail-tests-"))
    yield session


@pytest.fixture(scope="session")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_base():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
