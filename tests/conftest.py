import os
import time

import duckdb
import pytest

from ride_rows import data_dir
from tripline.session import local_session

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["ride_messages", "ride_bronze", "ride_silver", "check_specs", "events"]


@pytest.fixture(scope="session")
def spark():
    s = local_session("tripline-tests", cores=4, shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck():
    cons = {}

    def connect(scale: str):
        if scale not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                path = os.path.join(data_dir(scale), f"{t}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cons[scale] = con
        return cons[scale]

    return connect
