"""Deduplication and top-N helpers. Each reduces groups map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import is_negative_zero


def group_by_exact(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` while preserving -0.0, which Spark would otherwise normalise to 0.0."""
    flags = {
        name: f"_{name}" for name, dtype in df.select(*keys).dtypes if dtype == "double"
    }
    flag_columns = [
        is_negative_zero(F.col(name)).alias(flag) for name, flag in flags.items()
    ]
    if aggregates:
        grouped = df.groupBy(*keys, *flag_columns).agg(*aggregates)
    else:
        grouped = df.select(*keys, *flag_columns).distinct()
    for name, flag in flags.items():
        grouped = grouped.withColumn(
            name, F.when(F.col(flag), -0.0).otherwise(F.col(name))
        )
    return grouped.drop(*flags.values())


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, which are identical in every column, including ``record_id``."""
    return group_by_exact(deliveries, deliveries.columns)


def select_unique_records(purchases: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``record_id`` and the given columns, dropping duplicate deliveries."""
    return deduplicate_deliveries(purchases.select("record_id", *columns))


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark pushes the limit into every map task, so only a hot key's top rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, as determined by the ``order`` columns."""
    return get_top_n_per_key(
        df, keys, [F.desc(name) for name in order], 1, "_place"
    ).drop("_place")
