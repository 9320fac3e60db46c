"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_store
from tests.store import Stopped, Store
from tillhouse.session import build_session
from tillhouse.storage.files import HadoopFiles


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session with a large UTC offset to expose results that depend on the time zone.

    Failed tasks are retried, as they would be on a cluster.
    """
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Create a landing directory containing a small dataset with data quality issues."""
    return awkward_store.populate_store(
        Store(spark, tmp_path_factory.mktemp("awkward"))
    ).data


@pytest.fixture
def data(request: pytest.FixtureRequest, sample_data: Path) -> Path:
    """Return the landing directory for the test parameter: 'awkward' or a sample data scale factor."""
    return (
        request.getfixturevalue("awkward_data")
        if request.param == "awkward"
        else sample_data / request.param
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Create a test store with an empty landing directory and a warehouse."""
    return Store(spark, tmp_path)


@pytest.fixture
def stop_before(monkeypatch: pytest.MonkeyPatch):
    """Inject a one-time job failure after a table's files are written but before they are committed."""

    def inject_failure(table: str, skip: int = 0) -> None:
        original_create_text = HadoopFiles.create_text
        call_counter = count()

        def failing_create_text(files: HadoopFiles, path: str, text: str) -> None:
            if f"/{table.replace('.', '/')}/" in path and next(call_counter) == skip:
                raise Stopped(table)
            original_create_text(files, path, text)

        monkeypatch.setattr(HadoopFiles, "create_text", failing_create_text)

    return inject_failure
