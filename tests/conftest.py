import os

import pyarrow.parquet as pq
import pytest

from kvflow.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="kvflow-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def read_pandas(folder: str, name: str):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def rows_of(df, cols=None):
    """Collected rows as plain tuples (bytes for binary), in column order."""
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r))
    return out
