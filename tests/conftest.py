"""Shared fixtures: a local Spark session and the input datasets for tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ordermill.cli import SPARK_DEFAULTS
from tests.support import made_up
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **SPARK_DEFAULTS,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark setting for the duration of the test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def source(tmp_path) -> Path:
    (tmp_path / "source").mkdir()
    return tmp_path / "source"


@pytest.fixture
def output(tmp_path_factory) -> str:
    """Create a uniquely named output directory, so its catalog database names are unique too."""
    return str(tmp_path_factory.mktemp("shop"))


@pytest.fixture(scope="session")
def small_shop() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    """Write a small edge-case dataset with nulls, ties, duplicates and extreme values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **made_up.tables(rows=400))


@pytest.fixture(scope="session")
def skewed_shop(tmp_path_factory) -> str:
    """Write an edge-case dataset where a third of the rows share a hot key in each key column."""
    return write_tables(
        tmp_path_factory.mktemp("skewed"), **made_up.tables(15_000, hot=1 / 3)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(made_up.tables(9), ())
    )
