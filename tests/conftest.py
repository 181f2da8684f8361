from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.exports import make_edge_case_tables, write_export
from tunelake.operators.hot_keys import MIN_SLICE_ROWS_SETTING
from tunelake.session import build_session
from tunelake.storage.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Spark session in a time zone with daylight saving, since results must not depend on the session time zone.

    It starts outside the repository so that its workers cannot import the package, as on a real cluster.
    """
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark: SparkSession) -> SparkSession:
    """Spark session with a low hot-key threshold, so a few dozen rows trigger skew handling."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "10")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse.scratch(spark)
