import os
import tempfile

import pytest

from stellate.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="stellate-test-")
    s = build_session(
        "local[4]",
        app_name="stellate-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints},
    )
    s.sparkContext.setCheckpointDir(checkpoints)
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
