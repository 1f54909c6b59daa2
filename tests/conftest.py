import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from marquee.session import build_session

    folder = tempfile.mkdtemp(prefix="marquee-tests-")
    session = build_session(
        master="local[*]", app_name="marquee-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": folder, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.frames import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.frames import duck
    return duck(sf001)
