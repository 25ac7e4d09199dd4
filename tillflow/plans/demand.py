"""Batch jobs for demand and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import baskets, demand, sketches
from tillflow.session import resolve_output_dir
from tillflow.sinks.tables import store
from tillflow.sources.tables import read_purchases


def zip_item_daily_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of daily demand by zip code and item.

    Sales and refunds are summed separately. NaN and infinite amounts are counted but not summed.
    """
    daily_demand = demand.aggregate_daily_demand(read_purchases(spark, data_dir))
    path = f"{resolve_output_dir(spark, output_dir)}/daily_demand"
    return store(daily_demand, path, sort_by=["purchase_day"])


def top_items_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling items per zip code, to guide stocking decisions.

    Refunds are excluded. Lift is the item's share of the zip code's records divided by its share
    of all records.
    """
    return demand.get_top_items(read_purchases(spark, data_dir))


def department_store_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue for management: per branch and store, per branch, per store, and overall.

    Departments without a branch are reported as "other". The grain distinguishes a subtotal from
    the group of records with a null store.
    """
    return demand.build_revenue_cube(read_purchases(spark, data_dir))


def basket_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that sell together, as candidates for bundles and shelf planning.

    A checkout is identified by customer, store and timestamp. A pair must appear in at least three
    checkouts. Lift is its observed frequency divided by the frequency expected by chance.
    """
    return baskets.find_item_pairs(read_purchases(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets that frequently occur in the same checkout.

    Itemsets have two or more items. The minimum support is three checkouts or 0.1% of all
    checkouts, whichever is greater.
    """
    return baskets.find_item_sets(read_purchases(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount quantiles, per branch and overall.

    Returns six percentiles of the finite amounts. Each is an observed amount with a relative rank
    error of at most 1 / 10,000.
    """
    return sketches.estimate_amount_quantiles(read_purchases(spark, data_dir))


def approx_rolling_customer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per store and day, and estimate daily and 28-day reach from them.

    Reach is the number of distinct customers. A sketch takes at most 8 kB, and its estimates have a
    standard error of about 1.2%.
    """
    daily_sketches = sketches.build_daily_customer_sketches(
        read_purchases(spark, data_dir)
    )
    stored = store(
        daily_sketches, f"{resolve_output_dir(spark, output_dir)}/customer_sketches"
    )
    return sketches.estimate_customer_reach(stored)
