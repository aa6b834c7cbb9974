import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def tables_dir(name: str) -> str:
    """A test-data folder by name (``sf0.001``, ``sf0.01``, ``sf0.1``), or ``odd``
    (nulls, repeated rows and keys) found beside them."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from plumage.session import build_session

    s = build_session(
        "local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false", "spark.driver.memory": "4g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plumage-test-"))
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="plumage-run-")
