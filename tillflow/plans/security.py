"""Security audit and fraud detection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import security
from tillflow.sources.tables import read_purchases


def card_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that masked purchases are safe to share by scanning all text columns for card numbers.

    A leak is a sequence of 13 or more digits, optionally separated by single spaces or hyphens.
    Returns one row per affected record and column, without the leaked digits.
    """
    return security.find_card_leaks(read_purchases(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible double charges: the same purchase repeated within 60 seconds.

    Purchases match if they are identical apart from their dates. A duplicate with the same
    timestamp was re-sent; one with a later timestamp was rung up twice.
    """
    return security.double_charges(read_purchases(spark, data_dir))


def card_store_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possibly cloned cards: those used in different stores at most ten minutes apart.

    Each use is compared with the card's previous use. Cards are matched on their digits (at least
    13) and are masked in the output.
    """
    return security.find_store_hops(read_purchases(spark, data_dir))


def employee_refund_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cashiers with unusually high refund rates as candidates for the watch list.

    Returns one row per store and cashier. A cashier is flagged if they have at least three refunds
    and more than three times the refund rate of the rest of the store.
    """
    return security.find_refund_outliers(read_purchases(spark, data_dir))


def refund_sale_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to a sale to detect refunds for goods that were never bought.

    The match is the latest sale for the same customer, item and card at or before the refund, in
    any store. The finding is no_card if the refund lacks a full card number, no_sale if nothing
    matches, above_sale_price if more per unit was refunded than paid, and matched otherwise.
    """
    return security.match_refunds_to_sales(read_purchases(spark, data_dir))


def security_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the watched employee charges less than colleagues for the same items.

    The baseline is the exact lower median of other employees' prices for the item in that UTC
    month, across all stores. Only finite, positive prices are included.
    """
    return security.compute_price_deviations(read_purchases(spark, data_dir))


def security_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Randomly sample twenty purchases per cashier for spot checks.

    Dated records with a card are sampled uniformly, regardless of duplicate deliveries. The sample
    is deterministic for a given seed.
    """
    return security.draw_audit_sample(read_purchases(spark, data_dir), seed=seed)
