import os

import pytest

from infra_analytics.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="infra-analytics-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
