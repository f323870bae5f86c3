"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from shelfspark.ml.learners import (
    GRADIENT_BOOSTING,
    LOGISTIC,
    RANDOM_FOREST,
    WEIGHTED_BOOSTING,
)
from shelfspark.session import build_session
from tests.roughen import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def roughened(small, tmp_path_factory) -> str:
    dirty_dir = tmp_path_factory.mktemp("roughened")
    write_dirty_copy(Path(small), dirty_dir)
    return str(dirty_dir)


@pytest.fixture
def few_trees(monkeypatch) -> None:
    """Reduce the default ensemble sizes for one test so end-to-end queries run quickly."""
    monkeypatch.setitem(RANDOM_FOREST.settings, "numTrees", 20)
    monkeypatch.setitem(GRADIENT_BOOSTING.settings, "maxIter", 4)
    monkeypatch.setitem(WEIGHTED_BOOSTING.settings, "maxIter", 4)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override the Spark configuration for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
