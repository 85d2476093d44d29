import os
import tempfile

import pytest

from riverwatch.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="riverwatch-tests-")
    session = build_session("local[4]", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return data_dir("sf0.01")
