import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from payscope.session import configure


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("payscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = configure(builder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def rounded(value, digits: int = 4):
    """Comparable form of a result value: floats rounded, lists as tuples."""
    if isinstance(value, float):
        return "nan" if value != value else round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(rounded(v, digits) for v in value)
    return value


def rows_of(df, digits: int = 4) -> list[tuple]:
    return sorted(tuple(rounded(v, digits) for v in r) for r in df.collect())
