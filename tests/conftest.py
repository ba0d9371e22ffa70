import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    import tempfile

    from starloom.session import build_session

    warehouse = tempfile.mkdtemp(prefix="starloom-warehouse-")
    return build_session(
        "local[4]", shuffle_partitions=8, app="starloom-tests", extra_conf={"spark.sql.warehouse.dir": warehouse}
    )


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")
