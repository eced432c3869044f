"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starsift.locations import Locations
from starsift.session import get_session
from starsift.sources.lookups import Lookups


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    # Start Spark in a temp directory so that workers can't import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the sample snapshot directory, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def lookups(spark: SparkSession) -> Lookups:
    return Lookups.load(spark)


@pytest.fixture
def locations(tmp_path: Path) -> Locations:
    return Locations.under(str(tmp_path))
