"""Partitioning and query plan helpers that control where and how often costly expressions run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum input size that justifies a separate task or output file.
MIN_TASK_BYTES = 128 * 1024


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_scan_bytes(scan: DataFrame) -> int:
    """Estimate the size of a scan's files from plan statistics, without triggering a job."""
    return int(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def use_all_cores(scan: DataFrame, *ranges_of: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Large and tiny inputs are unchanged.

    Uses range partitioning on the ``ranges_of`` columns if given, and round-robin otherwise.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, estimate_scan_bytes(scan) // MIN_TASK_BYTES)
    if num_tasks < 2 or num_tasks < 2 * scan.rdd.getNumPartitions():
        return scan
    return (
        scan.repartitionByRange(num_tasks, *ranges_of)
        if ranges_of
        else scan.repartition(num_tasks)
    )


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column while preventing Catalyst from inlining its expression into later filters.

    A filter cannot be pushed below the generator that produces its column.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def replicate_rows(
    df: DataFrame, count: Column, index_column: str, chunk: int = 10_000
) -> DataFrame:
    """Replicate each row ``count`` times (at least once), numbered from 1 in ``index_column``.

    Copies are generated in chunks so that a row with a very large count is spread across tasks.
    """
    chunk_start = F.col(index_column)
    chunks = df.withColumn(
        index_column, F.explode(F.sequence(F.lit(1), count, F.lit(chunk)))
    )
    return chunks.repartition(get_shuffle_partitions(df), *chunks.columns).withColumn(
        index_column,
        F.explode(F.sequence(chunk_start, F.least(chunk_start + chunk - 1, count))),
    )
