"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from smeltery import filesystem
from smeltery.jobs.logs import create_logs
from smeltery.jobs.run import Run
from smeltery.sources.warehouse import Warehouse
from tests.sessions import create_local_session
from tests.shop import NOW, LandingFolder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    with create_local_session() as session:
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["mounted", "hadoop"])
def file_access(request, monkeypatch) -> None:
    """Run a test twice: with mounted disk access and through the Hadoop FileSystem API."""
    if request.param == "hadoop":
        monkeypatch.setattr(filesystem, "MOUNTED_SCHEME", None)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> LandingFolder:
    return LandingFolder(tmp_path / "landing")


@pytest.fixture
def run(warehouse, landing) -> Run:
    create_logs(warehouse)
    return Run(warehouse, "first", NOW, landing.path)
