"""Incremental merges of purchase loads into persistent tables.

Loads may be replayed, overlap, arrive out of order or be interrupted. For aggregate tables, new
records are first appended to a journal, from which the aggregates are then computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import utc_day
from tillflow.operators import rewards
from tillflow.operators.outputs import get_masked_purchases, select_output_records
from tillflow.scale.groups import select_unique_records
from tillflow.schemas import MASKED_PURCHASE, SECURITY_ENTRY
from tillflow.session import resolve_output_dir, checkpoint_to_parquet
from tillflow.sinks.tables import (
    KeyedTable,
    Table,
    collect_partition_days,
    null_safe_filter_join,
)
from tillflow.sources.tables import read_purchases, read_table

OPENING_LOAD = "opening"
DAY_COLUMN = "purchase_day"


def merge_balances(purchases: DataFrame, snapshots: DataFrame, root: str) -> DataFrame:
    """Credit a load to the balance table, which is initialized from the latest snapshots."""
    spark = purchases.sparkSession
    point_cols = ["previous_points", "earned_points"]
    balances = KeyedTable(
        spark,
        f"{root}/balances",
        "reward_id string, previous_points bigint, earned_points bigint",
        ["reward_id"],
    )
    null_points = F.lit(None).cast("bigint")
    if balances.is_new():
        opening_balances = rewards.get_snapshot_balances(snapshots).withColumn(
            "earned_points", null_points
        )
        balances.upsert(opening_balances, OPENING_LOAD)

    credits = rewards.compute_earned_points(purchases, "arrived_at")
    journal = Table(spark, f"{root}/balance_credits", credits.schema, keeps_loads=True)
    journal.insert_missing(credits, ["record_id"], "arrived_at")

    def apply_credits(new_credits: DataFrame) -> DataFrame:
        deltas = new_credits.groupBy("reward_id").agg(
            null_points.alias("previous_points"), F.sum("points").alias("earned_points")
        )
        return balances.combined(
            deltas, [F.sum(name).alias(name) for name in point_cols]
        )

    balances.catch_up(journal, apply_credits)
    journal.fold()

    previous_points, earned_points = (F.coalesce(name, F.lit(0)) for name in point_cols)
    merge_action = (
        F.when(F.isnull("previous_points"), "inserted")
        .when(F.isnull("earned_points"), "kept")
        .otherwise("updated")
    )
    return balances.read().select(
        "reward_id",
        previous_points.alias("previous_points"),
        earned_points.alias("earned_points"),
        (previous_points + earned_points).alias("total_reward_points"),
        merge_action.alias("merge_action"),
    )


def merge_security_entries(
    purchases: DataFrame, existing: DataFrame, root: str
) -> DataFrame:
    """Insert the watched employee's entries that are missing from the security table.

    The table is partitioned by purchase day, and a load reads only the partitions it affects.
    """
    schema = f"{SECURITY_ENTRY.schema}, origin string, {DAY_COLUMN} date"
    table = Table(
        purchases.sparkSession, f"{root}/security_entries", schema, [DAY_COLUMN]
    )

    def deduplicate_and_tag(entries: DataFrame, origin: str) -> DataFrame:
        extra_cols = {"origin": F.lit(origin), DAY_COLUMN: utc_day("purchase_date")}
        return entries.distinct().withColumns(extra_cols)

    table.append(
        deduplicate_and_tag(existing, "existing").hint("rebalance", DAY_COLUMN),
        OPENING_LOAD,
    )
    entries = select_output_records(get_masked_purchases(purchases), "security")
    table.insert_missing(
        deduplicate_and_tag(entries, "inserted"), SECURITY_ENTRY.columns, DAY_COLUMN
    )
    return table.read().drop(DAY_COLUMN)


def merge_by_time_key(purchases: DataFrame, root: str) -> DataFrame:
    """Upsert a load into the table holding the latest arrival and record count per time key.

    A separate journal stores only the ids of all records. Both tables are partitioned by purchase
    day, and a load reads only the partitions it affects.
    """
    spark = purchases.sparkSession
    keyed = select_output_records(
        get_masked_purchases(purchases), "purchases", "record_id", "arrived_at"
    )
    # Structs compare field by field, so the max is the latest arrival, then the highest record id.
    purchase = F.struct("arrived_at", "record_id", *MASKED_PURCHASE.columns).alias(
        "purchase"
    )
    records = checkpoint_to_parquet(
        keyed.select(
            "record_id",
            "time_key",
            purchase,
            utc_day("purchase_date").alias(DAY_COLUMN),
        )
    )
    record_ids = select_unique_records(records, "time_key", DAY_COLUMN)
    journal = Table(spark, f"{root}/time_keyed_ids", record_ids.schema, [DAY_COLUMN])
    journal.insert_missing(record_ids, ["record_id"], DAY_COLUMN)

    schema = records.drop("record_id").schema.add("record_count", "long")
    table = KeyedTable(
        spark, f"{root}/latest_by_time_key", schema, ["time_key"], day=DAY_COLUMN
    )
    existing = table.matching(records)
    counts = (
        journal.read(collect_partition_days(records, DAY_COLUMN))
        .groupBy("time_key")
        .count()
    )
    latest_records = (
        records.unionByName(existing, allowMissingColumns=True)
        .groupBy("time_key")
        .agg(F.max("purchase").alias("purchase"), F.first(DAY_COLUMN).alias(DAY_COLUMN))
        .join(counts.withColumnRenamed("count", "record_count"), "time_key")
    )
    comparison_cols = ["time_key", "record_count", "purchase.record_id"]
    table.upsert(
        null_safe_filter_join(latest_records, existing, comparison_cols, "left_anti")
    )
    replaced_count = (F.col("record_count") - 1).alias("replaced_count")
    return table.read().select("time_key", "purchase.*", replaced_count)


def reward_balance_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Credit a load of purchases to the saved balances; no record is ever credited twice.

    Returns one row per account, marked "inserted" if it had no saved balance, "kept" if it had no
    purchases, and "updated" otherwise.
    """
    return merge_balances(
        read_purchases(spark, data_dir),
        read_table(spark, data_dir, "reward_balances"),
        resolve_output_dir(spark, output_dir),
    )


def security_table_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing entries in the security table from a load of purchases.

    An entry consists of a date, an employee and an item. ``origin`` indicates whether it came from
    the existing table or was inserted by a merge.
    """
    return merge_security_entries(
        read_purchases(spark, data_dir),
        read_table(spark, data_dir, "security_records"),
        resolve_output_dir(spark, output_dir),
    )


def purchases_latest_by_time_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest purchase per time key, and count those a key-value store would overwrite.

    Line items from one checkout share a millisecond timestamp, so their keys collide. The latest
    arrival is kept, with ties broken by the highest record id, regardless of load order.
    """
    latest = merge_by_time_key(
        read_purchases(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    output_cols = ["masked_card", "item_purchased", "quantity", "price", "store_id"]
    return latest.select("time_key", "record_id", *output_cols, "replaced_count")
