from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from switchyard.session import DEFAULT_CONF
from tests.support import duck, scale_dir


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="switchyard-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("switchyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"])
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return scale_dir("odd")


@pytest.fixture(scope="session")
def con_small(sf_small):
    return duck(sf_small)


@pytest.fixture(scope="session")
def con_odd(odd_dir):
    return duck(odd_dir)
