"""Approximate aggregations based on mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import money, rules
from tillflow.functions.times import utc_day
from tillflow.scale.groups import select_unique_records
from tillflow.session import checkpoint

PERCENTILES = [1, 25, 50, 75, 90, 99]
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2**13 registers: at most 8 kB per sketch, for a standard error of about 1.2%.
SKETCH_BITS = 13


def estimate_amount_quantiles(purchases: DataFrame) -> DataFrame:
    """Estimate quantiles of the finite amounts, per route and overall (route "all")."""
    eligible = purchases.where(rules.has_card() & money.is_finite(money.line_amount()))
    records = select_unique_records(
        eligible, rules.route().alias("route"), money.line_amount().alias("amount")
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        records.rollup("route")
        .agg(
            F.count("*").alias("amount_count"),
            F.percentile_approx("amount", probabilities, QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select(
            "route", "amount_count", F.posexplode("amounts").alias("position", "amount")
        )
        .select(
            F.coalesce("route", F.lit("all")).alias("route"),
            F.get(F.lit(PERCENTILES), "position").alias("percent_level"),
            "amount_count",
            "amount",
        )
    )


def build_daily_customer_sketches(purchases: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer ids for each store and day."""
    eligible = purchases.where(
        F.isnotnull("customer_id") & F.isnotnull("store_id") & rules.has_date()
    )
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS)
    day = utc_day("purchase_date").alias("purchase_day")
    return eligible.groupBy("store_id", day).agg(sketch.alias("sketch"))


def estimate_customer_reach(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct customers per store, daily and over a trailing window of ``days`` days."""
    # Skew is not a concern: each store has at most one row per day.
    store_window = Window.partitionBy("store_id").orderBy(F.unix_date("purchase_day"))
    rolling_window = store_window.rangeBetween(1 - days, 0)
    return sketches.select(
        "store_id",
        "purchase_day",
        F.hll_sketch_estimate("sketch").alias("day_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            "rolling_customers"
        ),
    )


def update_frequency_summary(
    summary: DataFrame, batch: DataFrame, keys: Sequence[str], max_counters: int
) -> DataFrame:
    """Merge rows with non-null keys into a Misra-Gries summary of at most ``max_counters`` keys.

    After N rows, however they are batched, each ``tally`` undercounts by at most
    N / (max_counters + 1); see Agarwal et al., "Mergeable Summaries" (2012). An extra row with
    null keys stores N.
    """
    count_col = F.col("tally")
    is_total = F.isnull(keys[0])
    batch_counts = batch.groupingSets([keys, []], *keys).agg(
        F.count("*").alias("tally")
    )
    merged = checkpoint(
        summary.unionByName(batch_counts)
        .groupBy(*keys)
        .agg(F.sum(count_col).alias("tally"))
    )
    # Decrement every counter by the (max_counters + 1)-th largest count, if there is one.
    histogram = (
        merged.where(~is_total).groupBy("tally").count().orderBy(count_col.desc())
    )
    decrement, keys_seen = 0, 0
    for frequency, num_keys in histogram.take(max_counters + 1):
        keys_seen += num_keys
        if keys_seen > max_counters:
            decrement = frequency
            break
    decremented = F.when(is_total, count_col).otherwise(count_col - decrement)
    return merged.withColumn("tally", decremented).where(count_col > 0)


def get_heavy_hitters(
    summary: DataFrame, keys: Sequence[str], max_counters: int
) -> DataFrame:
    """Return the keys guaranteed to account for at least ``1 / max_counters`` of all rows."""
    is_total = F.isnull(keys[0])
    total = summary.where(is_total).agg(F.sum("tally")).scalar()
    return (
        summary.where(~is_total)
        .select(
            *keys, F.col("tally").alias("estimated_count"), total.alias("total_count")
        )
        .where(F.col("estimated_count") * max_counters >= F.col("total_count"))
    )
