import os
import tempfile

import pytest

from glint.session import local_session
from tests.oracle import compare_with_sql


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="glint-tests-")
    session = local_session("glint-tests", cores=8, shuffle_partitions=8, extra={
        "spark.checkpoint.dir": scratch + "/checkpoints",
        "spark.sql.warehouse.dir": scratch + "/warehouse",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def oracle():
    return compare_with_sql
