"""Market basket analysis. A basket is the distinct items for one customer, store and timestamp."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.scale.cooccurrence import PAIR_COLUMNS, Baskets
from tillflow.scale.joins import lookup_join

MIN_BASKETS = 3
MIN_SUPPORT = Fraction(1, 1000)
_CHECKOUT_KEYS = ("customer_id", "store_id", "purchase_date")


def build_checkout_baskets(purchases: DataFrame) -> Baskets:
    """Group sales into baskets, excluding refunds."""
    sales = purchases.where(F.col("quantity") > 0).dropna(
        subset=[*_CHECKOUT_KEYS, "item_purchased"]
    )
    return Baskets(
        sales.select(F.struct(*_CHECKOUT_KEYS), "item_purchased").toDF("basket", "item")
    )


def find_item_pairs(purchases: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Return item pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    baskets = build_checkout_baskets(purchases)
    items = baskets.frequent_items(min_baskets)
    pairs = baskets.frequent_pairs(min_baskets)
    pairs = lookup_join(
        pairs, items.toDF("item_a", "a_baskets"), ["item_a"], ["item_b"]
    )
    pairs = lookup_join(
        pairs, items.toDF("item_b", "b_baskets"), ["item_b"], ["item_a"]
    )
    count_product = F.col("a_baskets").cast("double") * F.col("b_baskets")
    lift = F.col("pair_baskets").cast("double") * baskets.count / count_product
    return pairs.select(
        *PAIR_COLUMNS, "pair_baskets", "a_baskets", "b_baskets", lift.alias("lift")
    )


def find_item_sets(
    purchases: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Return itemsets of two or more items that meet both ``min_baskets`` and ``min_support``."""
    baskets = build_checkout_baskets(purchases)
    min_count = max(min_baskets, math.ceil(baskets.count * min_support))
    return baskets.frequent_sets(min_count).select(
        "item_set",
        F.size("item_set").alias("set_size"),
        "basket_count",
        (F.col("basket_count") / baskets.count).alias("support"),
    )
