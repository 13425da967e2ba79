import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers of a local session import the package from here.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [ROOT, os.environ.get("PYTHONPATH")] if p)


@pytest.fixture(scope="session")
def spark():
    from tarmac.session import build_session

    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        local = tempfile.mkdtemp(prefix="tarmac-tests-")
        session.conf.set("spark.checkpoint.dir", local)
        session.sparkContext.setCheckpointDir(local)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    assert root, "TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1"
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
