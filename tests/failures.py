"""Fault injection helpers that simulate write failures and executor loss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession


@contextmanager
def failing_write(pattern: str) -> Iterator[None]:
    """Inject and expect a failure after writing a matching path, leaving its files uncommitted."""
    original_write = DataFrameWriter.parquet

    def write_and_fail(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if re.search(pattern, path):
            raise RuntimeError("staged failure")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        with pytest.raises(Exception, match="staged failure"):
            yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by dropping all cached blocks and shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    block_manager = spark_env.blockManager()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
