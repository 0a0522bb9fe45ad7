"""Pytest fixtures for the Spark session, input folders and temporary tables."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from nightloom.session import build_session, create_local_df
from nightloom.sinks.table import Table
from nightloom.sinks.warehouse import Warehouse
from tests.support.awkward import write_edge_case_inputs, write_empty_inputs


def get_sample_folder(name: str) -> Path:
    """Return the path of a sample input folder under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a Spark session in a time zone with DST, since results must not depend on the session time zone."""
    spark_config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory) -> list[Path]:
    """Return the input folders for the sample, edge-case and empty datasets."""
    sample_folder = get_sample_folder("sf0.01")
    edge_case_folder = tmp_path_factory.mktemp("awkward")
    empty_folder = tmp_path_factory.mktemp("empty")
    write_edge_case_inputs(edge_case_folder, like=sample_folder)
    write_empty_inputs(empty_folder, like=sample_folder)
    return [sample_folder, edge_case_folder, empty_folder]


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows. Single-column rows may be scalars."""
    return lambda ddl, *rows: create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], ddl
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table("subject")
