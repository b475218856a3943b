import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="lumen-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lumen-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="lumen-case-")
