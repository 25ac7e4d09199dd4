"""Incremental updates to customer shopping sessions and follow-up purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import (
    MILLISECOND,
    MINUTE,
    micros_between,
    period_number,
    floor_divide,
)
from tillflow.scale.ordered import SlicedWindow, running_max

SESSION_GAP = 30 * MINUTE
SESSION_SCHEMA = (
    "customer_id string, session_start timestamp, session_end timestamp, "
    "purchase_count bigint, points bigint"
)

FOLLOW_UP_WINDOW = 20 * MINUTE
FOLLOW_UP_SCHEMA = "electronics_record_id bigint, customer_id string, coffee_record_id bigint, gap_ms bigint"


def compute_session_changes(
    stored_sessions: DataFrame, new_records: DataFrame
) -> DataFrame:
    """Return new or updated sessions, plus ``deleted`` rows for stored sessions merged into them.

    A customer's records in the same 30-minute bucket always share a session, so they are
    pre-aggregated. Even a hot key like the house account then has at most 48 buckets a day to sort.
    """
    partial_sessions = (
        new_records.groupBy(
            "customer_id", period_number("purchase_date", SESSION_GAP).alias("slot")
        )
        .agg(
            F.min("purchase_date").alias("session_start"),
            F.max("purchase_date").alias("session_end"),
            F.count("*").alias("purchase_count"),
            F.sum("points").alias("points"),
            F.lit(True).alias("is_new"),
        )
        .drop("slot")
        .unionByName(stored_sessions.withColumn("is_new", F.lit(False)))
    )
    window = Window.partitionBy("customer_id").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = F.coalesce(
        micros_between(max_prev_end, "session_start") > SESSION_GAP, F.lit(True)
    )
    sessionized = partial_sessions.withColumn(
        "opening", F.when(is_start, F.col("session_start"))
    ).withColumn("joint_start", F.max("opening").over(window))
    # Emit a superseded stored session twice: as part of the merged session and as a delete marker.
    is_superseded = ~F.col("is_new") & (F.col("session_start") != F.col("joint_start"))
    delete_flags = F.when(is_superseded, F.lit([False, True])).otherwise(F.lit([False]))
    start = F.when(F.col("deleted"), F.col("session_start")).otherwise(
        F.col("joint_start")
    )
    return (
        sessionized.withColumn("deleted", F.explode(delete_flags))
        .groupBy("customer_id", start.alias("session_start"), "deleted")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("purchase_count").alias("purchase_count"),
            F.sum("points").alias("points"),
            F.max("is_new").alias("is_new"),
        )
        .where(F.col("is_new") | F.col("deleted"))
        .select(*stored_sessions.columns, "deleted")
    )


def find_new_follow_ups(records: DataFrame) -> DataFrame:
    """Match electronics purchases to the customer's latest coffee purchase in the prior 20 minutes.

    Only pairs with a record marked ``is_new`` are returned. The input may contain duplicates. This
    as-of join forward-fills the latest coffee purchase over a combined timeline of both
    departments, so no other candidate pairs are generated.
    """
    order_cols = ["purchase_date", "is_electronics", "record_id"]
    timeline = records.withColumn("is_electronics", F.col("topic") == "electronics")
    deduplicated = timeline.groupBy("customer_id", *order_cols).agg(
        F.max("is_new").alias("is_new")
    )
    coffee = F.when(
        ~F.col("is_electronics"), F.struct("purchase_date", "record_id", "is_new")
    )
    matched = SlicedWindow(timeline, ["customer_id"], order_cols).scan(
        deduplicated, coffee=running_max(coffee)
    )
    gap = micros_between("coffee.purchase_date", "purchase_date")
    is_new_pair = F.col("is_new") | F.col("coffee.is_new")
    return matched.where(
        F.col("is_electronics") & (gap <= FOLLOW_UP_WINDOW) & is_new_pair
    ).select(
        F.col("record_id").alias("electronics_record_id"),
        "customer_id",
        F.col("coffee.record_id").alias("coffee_record_id"),
        floor_divide(gap, MILLISECOND).alias("gap_ms"),
    )
