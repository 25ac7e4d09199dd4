"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tillflow.session import build_session
from tillflow.sinks import console


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a Spark session in a non-UTC time zone to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> Path:
    """Return the directory containing the input tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def printed(
    tmp_path_factory: pytest.TempPathFactory, monkeypatch
) -> Callable[[], list[str]]:
    """Capture executor console output and return a callable that lists each write so far."""
    capture_dir = tmp_path_factory.mktemp("printed")

    def write(text: str) -> None:
        (capture_dir / uuid.uuid4().hex).write_bytes(text.encode())

    monkeypatch.setattr(console, "standard_output", lambda: write)
    return lambda: [file.read_bytes().decode() for file in capture_dir.iterdir()]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small input tables with nulls, duplicates, ties and extreme values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in samples.edge_case_tables().items():
        samples.add_file(data_dir, name, rows)
    return str(data_dir)
