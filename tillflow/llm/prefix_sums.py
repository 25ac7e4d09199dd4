"""Compute exact global prefix sums without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.scale.partitions import get_shuffle_partitions
from tillflow.session import checkpoint_to_parquet


def with_prefix_sums(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add ``rows_before``, ``size_before`` and ``total_size`` to a DataFrame with a ``size`` column.

    Rows are range-partitioned by ``sort_cols``, nulls first. Range totals are computed from only
    the keys and sizes. A row's prefix sum is the total of all preceding ranges plus the running
    total within its own. Full rows are shuffled once, and the output is sorted with one range per
    partition.

    The input is first checkpointed to shared storage with a unique row ID. This keeps tie-breaking
    deterministic across task retries and allows a hot key to be split across ranges.
    """
    indexed_df = checkpoint_to_parquet(
        df.withColumn("serial", F.monotonically_increasing_id())
    )
    sort_cols = [*sort_cols, "serial"]
    num_partitions = get_shuffle_partitions(df)
    ranges_df = checkpoint_to_parquet(
        _compute_range_offsets(indexed_df, sort_cols, num_partitions)
    )
    range_window = Window.partitionBy("range").orderBy(*sort_cols)
    return (
        _with_range(indexed_df, F.struct(*sort_cols), ranges_df, num_partitions)
        .repartitionById(num_partitions, "range")
        .withColumns(
            _exclusive_prefix_sums(range_window, rows=F.lit(1), size=F.col("size"))
        )
        # Safe to broadcast: there is at most one row per partition.
        .join(F.broadcast(ranges_df.drop("first_key")), "range")
        .select(
            *df.columns,
            (F.col("earlier.rows_before") + F.col("rows_before")).alias("rows_before"),
            (F.col("earlier.size_before") + F.col("size_before")).alias("size_before"),
            "total_size",
        )
    )


def _exclusive_prefix_sums(window: WindowSpec, **values: Column) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        f"{name}_before": F.sum(value).over(running_window) - value
        for name, value in values.items()
    }


def _compute_range_offsets(
    df: DataFrame, sort_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return one row per range with its first key and the totals of all preceding ranges."""
    totals_df = (
        df.select(*sort_cols, "size")
        .repartitionByRange(num_partitions, *sort_cols)
        .groupBy(F.spark_partition_id())
        .agg(
            F.min(F.struct(*sort_cols)).alias("first_key"),
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
        )
    )
    key_window = Window.orderBy("first_key")
    return totals_df.withColumns(
        _exclusive_prefix_sums(key_window, rows=F.col("rows"), size=F.col("size"))
    ).select(
        "first_key",
        (F.row_number().over(key_window) - 1).alias("range"),
        F.struct("rows_before", "size_before").alias("earlier"),
        F.sum("size").over(Window.partitionBy()).alias("total_size"),
    )


def _with_range(
    df: DataFrame, key: Column, ranges_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Assign each row's ``range`` by binary search over the ranges' lower bounds."""
    lower_bounds = ranges_df.agg(F.sort_array(F.collect_list("first_key"))).scalar()
    df = df.withColumn("range", F.lit(0))
    for bit in reversed(range((num_partitions - 1).bit_length())):
        candidate = F.col("range") + (1 << bit)
        range_id = F.when(key >= F.get(lower_bounds, candidate), candidate).otherwise(
            F.col("range")
        )
        df = df.withColumn("range", range_id)
    return df
