"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from priceloupe.operators.lookup import BROADCAST_LIMIT_SETTING
from priceloupe.session import overridden
from tests import datasets


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to exercise the code path used for large tables."""
    conf = {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with overridden(spark, conf):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over datasets. The edge-case dataset has hot keys and runs without broadcasts."""
    if request.param == "awkward":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_dir")
