import os
import shutil
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from metrolens.session import build_session

    scratch = tempfile.mkdtemp(prefix="metrolens-tests-")
    s = build_session("local[8]", app_name="metrolens-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", scratch)
        s.sparkContext.setCheckpointDir(scratch)
    yield s
    s.stop()
    shutil.rmtree(scratch, ignore_errors=True)


@pytest.fixture
def scratch_dir():
    d = tempfile.mkdtemp(prefix="metrolens-case-")
    yield d
    shutil.rmtree(d, ignore_errors=True)
