"""Column expressions for monetary amounts and reward points."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def line_amount() -> Column:
    """Return price times quantity, unrounded. Refunds are negative."""
    return F.col("price") * F.col("quantity")


def points(total: Column) -> Column:
    """Return one point per whole currency unit, clamped to the int32 range. NaN yields 0."""
    amount = F.nanvl(total, F.lit(0.0))
    return F.least(F.greatest(amount, F.lit(INT_MIN)), F.lit(INT_MAX)).cast("int")


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_above(value: Column, threshold: Column | float) -> Column:
    """Return ``value > threshold``, treating comparisons with NaN as false."""
    return (value > threshold) & ~F.isnan(value)


def is_negative_zero(value: Column) -> Column:
    """Check for -0.0, which comparisons and grouping treat as equal to 0.0."""
    return (value == 0) & (F.pow(value, -1) < 0)


def sales_and_refund_totals(amount: Column) -> list[Column]:
    """Return the ``sold_amount`` and ``refunded_amount`` aggregates over finite amounts."""
    finite = is_finite(amount)
    return [
        F.sum(F.when(finite & (amount > 0), amount).otherwise(0.0)).alias(
            "sold_amount"
        ),
        F.sum(F.when(finite & (amount < 0), amount).otherwise(0.0)).alias(
            "refunded_amount"
        ),
    ]
