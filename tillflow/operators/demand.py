"""Demand and revenue aggregations over deduplicated purchases that have a card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import money, rules
from tillflow.functions.times import utc_day
from tillflow.scale.groups import select_unique_records, get_top_n_per_key
from tillflow.scale.joins import salted_join


def aggregate_daily_demand(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase counts and revenue by day, zip code and item, including null keys."""
    records = select_unique_records(
        purchases.where(rules.has_card()),
        utc_day("purchase_date").alias("purchase_day"),
        "zip_code",
        F.col("item_purchased").alias("item"),
        money.line_amount().alias("amount"),
    )
    amount = F.col("amount")
    return records.groupBy("purchase_day", "zip_code", "item").agg(
        F.count("*").alias("purchase_count"),
        *money.sales_and_refund_totals(amount),
        F.count_if(~money.is_finite(amount)).alias("unpriced_count"),
    )


def get_top_items(purchases: DataFrame, n: int = 5) -> DataFrame:
    """Return each zip code's top ``n`` items by purchase count, with share and lift.

    Lift is the item's share of purchases in the zip code divided by its chain-wide share.
    """
    sales = purchases.where(
        rules.has_card()
        & F.isnotnull("zip_code")
        & F.isnotnull("item_purchased")
        & (F.col("quantity") > 0)
    )
    counts = (
        select_unique_records(sales, "zip_code", F.col("item_purchased").alias("item"))
        .groupBy("zip_code", "item")
        .agg(F.count("*").alias("purchase_count"))
    )
    total = F.sum("purchase_count")
    zip_share = F.col("purchase_count") / F.col("zip_total")
    chain_share = F.col("item_total") / counts.agg(total).scalar()
    top_items = get_top_n_per_key(
        counts, ["zip_code"], [F.desc("purchase_count"), "item"], n
    )
    item_totals = counts.groupBy("item").agg(total.alias("item_total"))
    return (
        salted_join(top_items, item_totals, ["item"], ["zip_code"])
        .join(counts.groupBy("zip_code").agg(total.alias("zip_total")), "zip_code")
        .select(
            "zip_code",
            "place",
            "item",
            "purchase_count",
            zip_share.alias("zip_share"),
            (zip_share / chain_share).alias("lift"),
        )
    )


def build_revenue_cube(purchases: DataFrame) -> DataFrame:
    """Build a revenue cube over route and store; ``grain`` identifies the aggregation level."""
    records = select_unique_records(
        purchases.where(rules.has_card()),
        rules.route().alias("route"),
        "store_id",
        "customer_id",
        "quantity",
        money.line_amount().alias("amount"),
    )
    # Pre-aggregate by customer so the cube does not expand every record into four rows.
    customer_totals = records.groupBy("route", "store_id", "customer_id").agg(
        F.count("*").alias("purchase_count"),
        F.sum("quantity").alias("unit_count"),
        *money.sales_and_refund_totals(F.col("amount")),
    )
    grains = F.lit(["route_store", "route", "store", "total"])
    sum_cols = ["unit_count", "sold_amount", "refunded_amount"]
    return (
        customer_totals.cube("route", "store_id")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("purchase_count").alias("purchase_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .select(
            "grain", "route", "store_id", "purchase_count", "customer_count", *sum_cols
        )
    )
