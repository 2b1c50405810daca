import os

import pytest

from tripline.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("text-tests", cores=4, shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
