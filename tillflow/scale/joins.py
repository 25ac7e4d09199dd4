"""Skew-tolerant joins that distribute hot keys across many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.scale.partitions import estimate_scan_bytes, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 1024**2


def _add_salt(df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
    """Add a deterministic salt so that a retried task sends each row to the same partition."""
    salt_bits = (4 * get_shuffle_partitions(df)).bit_length()
    return df.withColumn(
        "_salt", F.shiftrightunsigned(F.xxhash64(*salt_columns), 64 - salt_bits)
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Add per-key aggregates to each row. Rows with a null key are dropped.

    Rows are salted by ``salt_columns``, and each key's aggregates are replicated only to the
    salt values that occur for that key.
    """
    salted = _add_salt(df, salt_columns)
    aggregated = (
        salted.groupBy(*keys)
        .agg(
            F.collect_set("_salt").alias("_salt"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .withColumn("_salt", F.explode("_salt"))
    )
    return salted.join(aggregated, [*keys, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join to a lookup of any size with few rows per key."""
    salted = _add_salt(df, salt_columns)
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast, based on its size as JSON.

    Skips the scan for a stored table whose compressed files already exceed the limit.
    """
    is_file_scan = (
        df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    if is_file_scan and estimate_scan_bytes(df) > MAX_BROADCAST_BYTES:
        return False
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a typically small lookup, using a broadcast if it fits and salting otherwise."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    if df.isStreaming:
        # Salting requires a self-join, which would keep the entire stream in state.
        return df.join(lookup, list(keys), how)
    return salted_join(df, lookup, keys, salt_columns, how)
