import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from vitrine.session import build_session

    session = build_session("local[2]", "vitrine-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(spark):
    """Write small tables built by a test into a fresh folder; returns that folder."""
    from vitrine.schemas import TABLES

    folder = tempfile.mkdtemp(prefix="vitrine-test-")

    def write(**named_rows):
        for name, rows in named_rows.items():
            spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.mode("overwrite").parquet(
                f"{folder}/{name}.parquet"
            )
        return folder

    return write
