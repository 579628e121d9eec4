import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers started by Spark import the package from the same place.
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    session = (SparkSession.builder.master("local[4]").appName("mlweave-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mlweave-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "odd")
