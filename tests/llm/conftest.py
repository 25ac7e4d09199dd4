"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.failures import simulate_executor_loss
from tillflow.scale import joins


@pytest.fixture
def nothing_fits_broadcast(monkeypatch):
    """Force every size-checked lookup onto the non-broadcast path used for large corpora."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def executors_keep_dying(spark, monkeypatch):
    """Drop all cached blocks and shuffle output after each intermediate table write."""
    original_write = DataFrameWriter.parquet

    def write_and_lose_executor(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_lose_executor)
