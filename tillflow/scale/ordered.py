"""Skew-tolerant window functions.

``Window.partitionBy(key)`` sorts all rows of a key in one task. This module samples the input to
detect hot keys and choose range boundaries that split them into slices. Each slice is windowed
independently, then corrected using summaries of the key's other slices. Sampling affects only how
the work is distributed, never the result, and the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.scale.partitions import get_shuffle_partitions

SLICES_PER_PARTITION = 4
SAMPLED_ROWS_PER_SLICE = 25

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


class SlicedWindowFunction(NamedTuple):
    """A window function in a form that can be evaluated slice by slice."""

    within: Callable[[WindowSpec], Column]
    """Compute a row's partial result, given the window over its slice."""
    summary: Callable[[Column], Column]
    """Aggregate a slice into the summary that other slices need, given the sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute a slice's correction, given the summary and the window over the key's slices."""
    combine: Callable[[Column, Column], Column]
    """Merge the partial result and the correction into the final result. Either may be null."""


def _is_boundary_slice() -> Column:
    """Check for an odd slice, whose rows equal a boundary. Even slices lie between boundaries."""
    return F.col("_slice") % 2 == 1


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _running_aggregate(
    value: Column, aggregate: Callable, combine: Callable
) -> SlicedWindowFunction:
    def across_slices(summary: Column, window: WindowSpec) -> Column:
        preceding = aggregate(summary).over(window.rowsBetween(_START, -1))
        return combine(preceding, F.when(_is_boundary_slice(), summary))

    return SlicedWindowFunction(
        aggregate(value).over, lambda _: aggregate(value), across_slices, combine
    )


def _adjacent_row(
    columns: Sequence[str], offset_fn: Callable, summary_fn: Callable
) -> SlicedWindowFunction:
    row = F.struct(*columns)
    return SlicedWindowFunction(
        offset_fn(row).over,
        lambda sort_key: summary_fn(row, sort_key),
        lambda summary, window: offset_fn(summary).over(window),
        F.coalesce,
    )


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the key's previous row. The order must have no ties."""
    return _adjacent_row(columns, F.lag, F.max_by)


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the key's next row. The order must have no ties."""
    return _adjacent_row(columns, F.lead, F.min_by)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the running sum per key, including the current row and its ties."""
    return _running_aggregate(value, F.sum, _null_safe_add)


def running_min(value: Column) -> SlicedWindowFunction:
    """Compute the running non-null minimum per key, including the current row and its ties."""
    return _running_aggregate(value, F.min, F.least)


def running_max(value: Column) -> SlicedWindowFunction:
    """Compute the running non-null maximum per key, including the current row and its ties."""
    return _running_aggregate(value, F.max, F.greatest)


def exclusive_running_max(value: Column) -> SlicedWindowFunction:
    """Compute the maximum over the key's strictly earlier rows. Needs one integer sort column."""
    return SlicedWindowFunction(
        lambda window: F.max(value).over(window.rangeBetween(_START, -1)),
        lambda _: F.max(value),
        lambda summary, window: F.max(summary).over(window.rowsBetween(_START, -1)),
        F.greatest,
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Compute the sum over all rows of the key."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(_START, _END)),
        lambda slice_total, key_total: F.coalesce(key_total, slice_total, F.lit(0)),
    )


class SlicedWindow:
    """A window partitioned by ``keys`` in ascending ``order``, nulls first. Null keys are valid.

    ``reference_df`` is eagerly counted and sampled to find the slice boundaries. It only needs to
    approximate the scanned rows, so pass a DataFrame from before any shuffle. Regardless of its
    size, there are about ``SLICES_PER_PARTITION`` boundaries per shuffle partition, which bounds
    the size of both broadcasts.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.keys, self.order = list(keys), list(order)
        sample_size = (
            SAMPLED_ROWS_PER_SLICE
            * SLICES_PER_PARTITION
            * get_shuffle_partitions(reference_df)
        )
        position = F.row_number().over(Window.partitionBy("_hash").orderBy("_place"))
        boundaries = (
            reference_df.sample(
                sample_size / max(reference_df.count(), sample_size), seed=0
            )
            .select(F.xxhash64(*keys).alias("_hash"), F.struct(*order).alias("_place"))
            .withColumn("_position", position)
            .where(F.col("_position") % SAMPLED_ROWS_PER_SLICE == 0)
            .groupBy("_hash")
            .agg(F.sort_array(F.collect_set("_place")).alias("_cuts"))
            .toArrow()
        )
        self._cuts = reference_df.sparkSession.createDataFrame(boundaries)
        self._most_cuts = max(map(len, boundaries["_cuts"]), default=0)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Assign each row a ``_slice`` index by binary search, or null if its key is not split."""
        sort_key = F.struct(*self.order)
        low = F.col("_cuts_below")
        rows = df.withColumns(
            {"_hash": F.xxhash64(*self.keys), "_cuts_below": F.lit(0)}
        )
        rows = rows.join(F.broadcast(self._cuts), "_hash", "left")
        for bit in reversed(range(self._most_cuts.bit_length())):
            step = F.when(
                F.get("_cuts", low + (2**bit - 1)) < sort_key, 2**bit
            ).otherwise(0)
            rows = rows.withColumn("_cuts_below", low + step)
        slice_index = 2 * low + F.get("_cuts", low).eqNullSafe(sort_key).cast("int")
        return rows.select(
            *df.columns, F.when(F.isnotnull("_cuts"), slice_index).alias("_slice")
        )

    def scan(self, df: DataFrame, **window_fns: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function. ``df`` is read twice and must be deterministic."""
        if not self._most_cuts:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {
                    name: fn.combine(fn.within(window), F.lit(None))
                    for name, fn in window_fns.items()
                }
            )

        # A sort value with too many ties for one task is bound to become a boundary. Rows on a
        # boundary need only the correction, so they need not be co-located and can be salted.
        salt = F.when(_is_boundary_slice(), F.xxhash64(*df.columns))
        slice_window = Window.partitionBy(*self.keys, "_slice", "_scatter").orderBy(
            *self.order
        )
        result_columns = [
            fn.combine(
                F.when(F.isnull("_scatter"), F.col(name)), F.col(f"_{name}")
            ).alias(name)
            for name, fn in window_fns.items()
        ]
        return (
            self._sliced(df)
            .withColumn("_scatter", salt)
            .withColumns(
                {name: fn.within(slice_window) for name, fn in window_fns.items()}
            )
            .withColumn("_key", F.struct(*self.keys, "_slice"))
            .join(F.broadcast(self._corrections(df, window_fns)), "_key", "left")
            .select(*df.columns, *result_columns)
        )

    def _corrections(
        self, df: DataFrame, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Return one row per slice of a hot key, with each function's cross-slice correction."""
        hot_keys = F.broadcast(self._cuts.select("_hash"))
        hot_key_rows = df.join(hot_keys, F.xxhash64(*self.keys) == F.col("_hash")).drop(
            "_hash"
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        return (
            self._sliced(hot_key_rows)
            .groupBy(*self.keys, "_slice")
            .agg(
                *[
                    fn.summary(F.struct(*self.order)).alias(name)
                    for name, fn in window_fns.items()
                ]
            )
            .select(
                F.struct(*self.keys, "_slice").alias("_key"),
                *[
                    fn.across(F.col(name), window).alias(f"_{name}")
                    for name, fn in window_fns.items()
                ],
            )
        )

    def ranks(self, df: DataFrame) -> DataFrame:
        """Compute each key's cumulative value frequencies, as input to :func:`exact_percentile`.

        Returns ``frequency``, ``at_or_below`` (cumulative count) and ``population`` (key total).
        """
        counts = df.groupBy(*self.keys, *self.order).agg(
            F.count("*").alias("frequency")
        )
        frequency = F.col("frequency")
        return self.scan(
            counts, at_or_below=running_sum(frequency), population=group_sum(frequency)
        )


def exact_percentile(column: str, percent: int) -> Column:
    """Aggregate ranked values to the nearest-rank percentile, at ``ceil(percent * n / 100)``."""
    meets_rank = F.col("at_or_below") * 100 >= F.col("population") * percent
    return F.min(F.when(meets_rank, F.col(column)))
