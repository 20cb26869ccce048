import os

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[8]", app_name="eventide-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "8g"})
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
