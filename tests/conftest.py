import tempfile

import pytest

from parcelsight.session import build_session
from table_folders import duck_for


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, extra_conf={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="parcelsight-test-"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_cache():
    cache = {}

    def get(base_dir):
        if base_dir not in cache:
            cache[base_dir] = duck_for(base_dir)
        return cache[base_dir]
    return get
