import os
import tempfile

import pytest

from snapflow.session import builder


def data_dir(scale: str) -> str:
    """Folder of the Parquet tables at one scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = (builder("snapflow-tests", master="local[4]")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.default.parallelism", "4")
         .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="snapflow-wh-"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snapflow-ck-"))
    yield s
    s.stop()


@pytest.fixture
def tmp(tmp_path):
    return str(tmp_path)


def same_rows(a, b):
    """Both DataFrames hold the same multiset of rows."""
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
