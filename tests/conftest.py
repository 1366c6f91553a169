import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from aspectra.session import RUNTIME_SETTINGS


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("aspectra-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g"))
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    # A fresh checkpoint folder for this test session (no cluster folder here).
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="aspectra-test-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="aspectra-scratch-")
