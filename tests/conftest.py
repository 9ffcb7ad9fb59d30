import os
import tempfile

import pytest

from barwright.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", "barwright-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()
