"""Shared fixtures: a single local Spark application and common test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bunkhouse.storage import files
from bunkhouse.storage.database import Database
from tests.sessions import create_local_session, create_stress_session
from tests.snapshots import generate_edge_case_tables, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    with create_local_session(tmp_path_factory.mktemp("spark")) as session:
        yield session


@pytest.fixture
def strained(spark: SparkSession) -> SparkSession:
    """A session configured so that small inputs exercise the large-scale code paths."""
    return create_stress_session(spark)


@pytest.fixture
def database(spark: SparkSession, tmp_path: Path) -> Database:
    """A new database with empty tables."""
    return Database(
        spark,
        f"test_{files.catalog_name_for_path(str(tmp_path))}",
        str(tmp_path / "database"),
    ).create()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A snapshot with a few thousand students."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """A snapshot with enough rows to measure estimation and model error."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def largest_sample_dir() -> str:
    """A snapshot whose tables span enough pages to measure data skipping in lookups."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A snapshot in which nearly every row is an edge case."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A snapshot with empty tables."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))
