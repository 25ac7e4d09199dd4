"""Reward account totals, history, and identity issues caused by name-based account IDs.

Only purchases with a card earn points, and duplicate deliveries are counted once. Sums use 64-bit
integers and never wrap around.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import money, rules
from tillflow.functions.times import utc_month, whole_days_between
from tillflow.scale import ordered
from tillflow.scale.groups import (
    get_top_n_per_key,
    get_latest_per_key,
    deduplicate_deliveries,
)
from tillflow.scale.joins import with_group_aggregates
from tillflow.session import checkpoint


def reward_columns() -> list[Column]:
    """Return column expressions for a purchase's ``reward_id`` and earned ``points``."""
    return [
        rules.reward_id().alias("reward_id"),
        money.points(money.line_amount()).alias("points"),
    ]


def _select_credits(purchases: DataFrame, *columns: Column | str) -> DataFrame:
    return purchases.where(rules.has_card()).select(
        "record_id", *reward_columns(), *columns
    )


def compute_earned_points(purchases: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the record ID, account, points and ``columns`` of each deduplicated card purchase."""
    return deduplicate_deliveries(_select_credits(purchases, *columns))


def compute_account_totals(purchases: DataFrame) -> DataFrame:
    """Compute each account's purchase count, total points, and first and last purchase dates."""
    return (
        compute_earned_points(purchases, "purchase_date")
        .groupBy("reward_id")
        .agg(
            F.count("*").alias("purchase_count"),
            F.sum("points").alias("total_points"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
        )
    )


def compute_running_totals(purchases: DataFrame) -> DataFrame:
    """Compute each account's running points total by purchase date, with null dates first."""
    deliveries = _select_credits(purchases, "purchase_date")
    points = F.col("points")
    window = ordered.SlicedWindow(deliveries, ["reward_id"], ["purchase_date"])
    return window.scan(
        deduplicate_deliveries(deliveries), total=ordered.running_sum(points)
    ).select(
        "record_id",
        "reward_id",
        "purchase_date",
        points.alias("current_reward_points"),
        F.col("total").alias("total_reward_points"),
    )


def compute_days_since_last_purchase(purchases: DataFrame) -> DataFrame:
    """Return each record with its account's previous purchase date and the whole days elapsed.

    The previous purchase is the latest one with a strictly earlier timestamp.
    """
    deliveries = _select_credits(
        purchases, F.unix_micros("purchase_date").alias("time")
    ).drop("points")
    window = ordered.SlicedWindow(deliveries, ["reward_id"], ["time"])
    records = window.scan(
        deduplicate_deliveries(deliveries),
        before=ordered.exclusive_running_max(F.col("time")),
    )
    date = F.timestamp_micros("time")
    previous_date = F.timestamp_micros("before")
    days = F.coalesce(whole_days_between(previous_date, date), F.lit(0))
    return records.select(
        "record_id",
        "reward_id",
        date.alias("purchase_date"),
        previous_date.alias("previous_purchase_date"),
        days.alias("days_from_last_purchase"),
    )


def get_monthly_top_accounts(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` accounts by points per purchase month, breaking ties by account ID."""
    month = utc_month("purchase_date").alias("month_start")
    totals = (
        compute_earned_points(purchases.where(rules.has_date()), month)
        .groupBy("month_start", "reward_id")
        .agg(F.sum("points").alias("points"), F.count("*").alias("purchase_count"))
    )
    top_accounts = get_top_n_per_key(
        totals, ["month_start"], [F.desc("points"), "reward_id"], n
    )
    return top_accounts.select(
        "month_start", "place", "reward_id", "points", "purchase_count"
    )


def find_shared_accounts(purchases: DataFrame) -> DataFrame:
    """Find accounts used by multiple customer IDs, with purchase count and points per customer."""
    customer_totals = (
        compute_earned_points(
            purchases.where(F.col("customer_id") != ""), "customer_id"
        )
        .groupBy("reward_id", "customer_id")
        .agg(F.count("*").alias("purchase_count"), F.sum("points").alias("points"))
    )
    return with_group_aggregates(
        customer_totals,
        ["reward_id"],
        ["customer_id"],
        account_customers=F.count("*"),
        account_points=F.sum("points"),
    ).where(F.col("account_customers") > 1)


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention by arrival time, with accounts grouped by the month first seen."""
    active_months = (
        purchases.where(rules.has_card())
        .select(
            rules.reward_id().alias("reward_id"), utc_month("arrived_at").alias("month")
        )
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("reward_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every account is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_accounts"))
        .withColumn("cohort_accounts", cohort_size)
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_accounts"))
    )


def build_name_history(purchases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name changes, in arrival order."""
    identified = purchases.where(F.isnotnull("customer_id"))
    deliveries = _select_credits(identified, "customer_id", "arrived_at").drop("points")
    window = ordered.SlicedWindow(
        deliveries, ["customer_id"], ["arrived_at", "record_id"]
    )
    records = window.scan(
        deduplicate_deliveries(deliveries),
        position=ordered.running_sum(F.lit(1)),
        last_position=ordered.group_sum(F.lit(1)),
        before=ordered.lag_row("reward_id"),
    )
    version_starts = records.where(
        ~F.col("before.reward_id").eqNullSafe(F.col("reward_id"))
    )
    versions = window.scan(
        checkpoint(version_starts.drop("before")),
        version_no=ordered.running_sum(F.lit(1)),
        next=ordered.lead_row("position", "arrived_at"),
    )
    end_position = F.coalesce("next.position", F.col("last_position") + 1)
    return versions.select(
        "customer_id",
        "version_no",
        "reward_id",
        F.col("arrived_at").alias("valid_from"),
        F.col("next.arrived_at").alias("valid_until"),
        (end_position - F.col("position")).alias("record_count"),
    )


def get_snapshot_balances(snapshots: DataFrame) -> DataFrame:
    """Return the total from each account's latest snapshot as ``previous_points``."""
    latest = get_latest_per_key(snapshots, ["reward_id"], ["saved_at", "snapshot_id"])
    return latest.select(
        "reward_id",
        F.col("total_reward_points").cast("bigint").alias("previous_points"),
    )
