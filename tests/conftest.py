import os
import tempfile

import pytest

from cardon.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cardon-tests-")
    session = build_session("local[4]", "cardon-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(work, "checkpoints")})
    yield session
    session.stop()
