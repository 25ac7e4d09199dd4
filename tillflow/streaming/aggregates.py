"""Streaming aggregations over purchases, upserted into tables after each micro-batch.

None of them sets a watermark on the purchase date: point-of-sale clocks may run years ahead, and a
single future-dated record would cause all subsequent records to be dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import money, rules
from tillflow.functions.times import DAY, HOUR, micros_between, period_start
from tillflow.operators import sketches
from tillflow.operators.outputs import get_masked_purchases
from tillflow.operators.rewards import reward_columns, get_snapshot_balances
from tillflow.schemas import MASKED_PURCHASE
from tillflow.session import resolve_output_dir, checkpoint_to_parquet
from tillflow.sinks.tables import KeyedTable, Table
from tillflow.sources.tables import read_table, stream_table
from tillflow.streaming.deduplication import deduplicate_records
from tillflow.streaming.runner import run_stream

ALLOWED_LATENESS = DAY
_BALANCE_SCHEMA = "reward_id string, purchase_count bigint, total_reward_points bigint, current_reward_points int"
_HOURLY_REVENUE_SCHEMA = (
    "topic string, hour_start timestamp, purchase_count bigint, late_count bigint, "
    "sold_amount double, refunded_amount double"
)
_LATE_SCHEMA = (
    f"record_id bigint, topic string, arrived_at timestamp, {MASKED_PURCHASE.schema}"
)


def aggregate_reward_points(purchases: DataFrame) -> DataFrame:
    """Return each account's purchase count, total ``earned`` points and latest record's points."""
    rewards = deduplicate_records(
        purchases.where(rules.has_card()), "arrived_at", *reward_columns()
    )
    latest = F.max(F.struct("arrived_at", "record_id", "points"))
    return rewards.groupBy("reward_id").agg(
        F.count("*").alias("purchase_count"),
        F.sum("points").alias("earned"),
        latest["points"].alias("current_reward_points"),
    )


def reward_accumulator_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running reward points balance for each account.

    Each account starts from its latest snapshot balance, and redelivered records are credited only
    once. Returns one row per account with purchases, including the points of its last record by
    arrival time.
    """
    root = f"{resolve_output_dir(spark, output_dir)}/reward_accumulator"
    balances = KeyedTable(spark, f"{root}/balances", _BALANCE_SCHEMA, ["reward_id"])
    opening_balances = checkpoint_to_parquet(
        get_snapshot_balances(read_table(spark, data_dir, "reward_balances"))
    )

    def upsert_balances(updates: DataFrame, load_id: str) -> None:
        total = F.zeroifnull("previous_points") + F.col("earned")
        joined = updates.join(opening_balances, "reward_id", "left")
        balances.upsert(joined.withColumn("total_reward_points", total), load_id)

    reward_totals = aggregate_reward_points(
        stream_table(spark, data_dir, "purchase_records")
    )
    run_stream(reward_totals, [upsert_balances], root, output_mode="update")
    return balances.read()


def aggregate_sliding_demand(
    purchases: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Aggregate purchase counts and revenue per zip code over sliding event-time windows."""
    patterns = deduplicate_records(
        purchases.where(rules.has_card() & rules.has_date()),
        "zip_code",
        "purchase_date",
        money.line_amount().alias("amount"),
    )
    return (
        patterns.groupBy(
            "zip_code",
            F.window("purchase_date", window_duration, slide_duration).alias(
                "window_start"
            ),
        )
        .agg(
            F.count("*").alias("purchase_count"),
            *money.sales_and_refund_totals(F.col("amount")),
        )
        .withColumn("window_start", F.col("window_start.start"))
    )


def zip_demand_sliding_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain purchase counts and revenue per zip code over sliding windows.

    Windows are 24 hours long and slide every six hours, aligned to midnight UTC. Each record with a
    date and a card counts once in each of its four windows, regardless of lateness. Updated windows
    are upserted.
    """
    root = f"{resolve_output_dir(spark, output_dir)}/zip_demand"
    updates = aggregate_sliding_demand(
        stream_table(spark, data_dir, "purchase_records")
    )
    windows = KeyedTable(
        spark, f"{root}/windows", updates.schema, ["zip_code", "window_start"]
    )
    run_stream(updates, [windows.upsert], root, output_mode="update")
    return windows.read()


def select_branch_records(purchases: DataFrame) -> DataFrame:
    """Return deduplicated coffee and electronics records that have a purchase date.

    The ``late`` struct holds the full masked purchase for late records and is null otherwise.
    """
    is_late = micros_between("purchase_date", "arrived_at") > ALLOWED_LATENESS
    return deduplicate_records(
        get_masked_purchases(purchases).where(
            rules.has_date() & rules.branch().isNotNull()
        ),
        rules.branch().alias("topic"),
        period_start("purchase_date", HOUR).alias("hour_start"),
        money.line_amount().alias("amount"),
        F.when(is_late, F.struct("arrived_at", *MASKED_PURCHASE.columns)).alias("late"),
    )


def aggregate_hourly_revenue(records: DataFrame) -> DataFrame:
    """Count on-time and late records and sum on-time revenue per branch and hour."""
    is_on_time = F.isnull("late")
    return records.groupBy("topic", "hour_start").agg(
        F.count_if(is_on_time).alias("purchase_count"),
        F.count_if(~is_on_time).alias("late_count"),
        *money.sales_and_refund_totals(F.when(is_on_time, F.col("amount"))),
    )


def department_hourly_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly coffee and electronics revenue, excluding records more than a day late.

    Lateness is measured per record from purchase to arrival, so it does not depend on other records
    or on batch boundaries. Late records are counted per hour but excluded from revenue.
    """
    root = f"{resolve_output_dir(spark, output_dir)}/department_takings"
    hourly_table = KeyedTable(
        spark, f"{root}/hours", _HOURLY_REVENUE_SCHEMA, ["topic", "hour_start"]
    )
    late_table = Table(spark, f"{root}/late_purchases", _LATE_SCHEMA)

    def merge_hourly_revenue(batch: DataFrame, load_id: str) -> None:
        batch_totals = aggregate_hourly_revenue(batch)
        metric_cols = [
            name for name in batch_totals.columns if name not in hourly_table.keys
        ]
        hourly_table.merge(
            batch_totals, [F.sum(name).alias(name) for name in metric_cols], load_id
        )

    def append_late_records(batch: DataFrame, load_id: str) -> None:
        late_table.append(
            batch.where(F.isnotnull("late")).select("*", "late.*"), load_id
        )

    records = select_branch_records(stream_table(spark, data_dir, "purchase_records"))
    run_stream(records, [merge_hourly_revenue, append_late_records], root)
    return hourly_table.read()


def approx_frequent_patterns_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    counters: int = 20_000,
) -> DataFrame:
    """Estimate the most frequent (zip code, item) pairs with a fixed-size heavy hitters sketch.

    For N rows, every pair occurring more than 2N / ``counters`` times is returned, and each
    estimate undercounts by less than N / ``counters``.
    """
    root = f"{resolve_output_dir(spark, output_dir)}/frequent_patterns"
    key_cols = ["zip_code", "item"]
    summary = Table(
        spark, f"{root}/summary", "zip_code string, item string, tally bigint"
    )

    def update_summary(batch: DataFrame, load_id: str) -> None:
        summary.replace(
            sketches.update_frequency_summary(
                summary.read(), batch, key_cols, counters
            ),
            load_id,
        )

    purchases = stream_table(spark, data_dir, "purchase_records").where(
        rules.has_card()
    )
    patterns = purchases.select(
        "zip_code", F.col("item_purchased").alias("item")
    ).dropna()
    run_stream(patterns, [update_summary], root)
    return sketches.get_heavy_hitters(summary.read(), key_cols, counters)
