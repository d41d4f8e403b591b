"""Shared pytest fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quayside.session import create_local_session
from tests.building import large_data_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a time zone far from UTC to catch time-zone-dependent results."""
    session = create_local_session(
        4,
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths, even for small inputs."""
    with large_data_paths(spark):
        yield
