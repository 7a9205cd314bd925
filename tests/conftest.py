import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aulagraph-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("aulagraph-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA}/odd"


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
