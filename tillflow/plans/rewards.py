"""Reward programme jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import rewards
from tillflow.operators.households import resolve_households
from tillflow.session import resolve_output_dir
from tillflow.sinks.tables import store
from tillflow.sources.tables import read_purchases


def reward_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's total points and purchase date range.

    Accounts are keyed by "last name,first name". Each deduplicated record with a card earns its
    amount truncated to whole points, and refunds deduct points.
    """
    return rewards.compute_account_totals(read_purchases(spark, data_dir))


def reward_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build account statements listing each purchase with the running points total at its date.

    Records with the same timestamp share a total, and null dates sort first.
    """
    return rewards.compute_running_totals(read_purchases(spark, data_dir))


def reward_days_since_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since the account's previous checkout for each reward record.

    Days are whole 24-hour periods. A first or an undated purchase has no previous date and 0 days.
    """
    return rewards.compute_days_since_last_purchase(read_purchases(spark, data_dir))


def reward_monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top ten accounts by points earned, for customer recognition.

    Months are based on the purchase date in UTC. Ties are broken by account name.
    """
    return rewards.get_monthly_top_accounts(read_purchases(spark, data_dir))


def reward_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who share an account because their names match, and the points each earned.

    Returns one row per shared account and customer id, along with the account-level totals.
    """
    return rewards.find_shared_accounts(read_purchases(spark, data_dir))


def reward_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new accounts.

    Months are based on arrival time, which is unaffected by till clock skew. Returns one row per
    cohort and subsequent month in which any of its accounts made a purchase.
    """
    return rewards.compute_cohort_retention(read_purchases(spark, data_dir))


def customer_name_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's name history (SCD Type 2), since a new name means a new account.

    A version is valid from the arrival of its first record until the next version starts; the
    current version is open-ended. Reverting to an earlier name starts a new version.
    """
    history = rewards.build_name_history(read_purchases(spark, data_dir))
    return store(history, f"{resolve_output_dir(spark, output_dir)}/name_history")


def shared_card_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into households by shared payment cards, as a basis for family accounts.

    Cards are matched on their digits (at least 13), ignoring separators, and links are transitive.
    A household is identified by its lowest customer id. Card numbers are omitted from the output.
    """
    return resolve_households(read_purchases(spark, data_dir))
