"""Deduplicate records by value.

Null equals null and NaN equals NaN, as in any ``groupBy``, but 0.0 and -0.0 are distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.outputs import get_masked_purchases, with_derived_fields
from tillflow.scale.groups import group_by_exact
from tillflow.schemas import PATTERN, PURCHASE, REWARD, Layout


def get_comparison_columns(layout: Layout) -> list[str]:
    """Return the columns used to compare records for equality: all except timestamps."""
    return [field.column for field in layout.fields if field.kind != "timestamp"]


def purchase_fingerprint() -> Column:
    """Return a SHA-256 hash of the comparison columns to replace those long, sensitive fields."""
    return F.unhex(F.sha2(F.to_json(F.struct(*get_comparison_columns(PURCHASE))), 256))


def _deduplicate(records: DataFrame, layout: Layout, *aggregates: Column) -> DataFrame:
    row_count = F.count("*").alias("row_count")
    return group_by_exact(
        records, get_comparison_columns(layout), *aggregates, row_count
    )


def _first_purchase_date() -> Column:
    return F.min("purchase_date").alias("first_purchase_date")


def deduplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Deduplicate purchases on all fields but the date, adding the earliest date and row count."""
    return _deduplicate(purchases, PURCHASE, _first_purchase_date())


def deduplicate_patterns(purchases: DataFrame) -> DataFrame:
    """Deduplicate patterns on zip code, item and amount, adding the earliest date and row count."""
    return _deduplicate(
        with_derived_fields(get_masked_purchases(purchases)),
        PATTERN,
        _first_purchase_date(),
    )


def deduplicate_rewards(purchases: DataFrame) -> DataFrame:
    """Deduplicate reward records, adding the row count for each."""
    return _deduplicate(with_derived_fields(get_masked_purchases(purchases)), REWARD)
