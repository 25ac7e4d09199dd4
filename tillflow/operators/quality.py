"""Input data quality metrics: payload profiling, count reconciliation and arrival latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import rules
from tillflow.functions.times import (
    HOUR,
    MILLISECOND,
    micros_between,
    period_number,
    floor_divide,
)
from tillflow.operators import decoding
from tillflow.operators.outputs import OUTPUTS
from tillflow.scale import ordered
from tillflow.scale.groups import select_unique_records
from tillflow.scale.joins import lookup_join
from tillflow.schemas import MESSAGE_ID
from tillflow.session import checkpoint

LATE_AFTER_MS = HOUR // MILLISECOND


def find_partition_halts(messages: DataFrame) -> DataFrame:
    """Find each partition's first malformed offset and count the messages a halt there would block.

    Values are decoded only once, since every non-null value before that offset is well-formed.
    """
    malformed = decoding.decode_values(messages).where(
        F.col("status") == decoding.MALFORMED
    )
    stop_offsets = malformed.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("stop_offset"), F.count("*").alias("malformed_count")
    )
    offsets = messages.select(*MESSAGE_ID, F.isnull("msg_value").alias("is_null"))
    is_blocked = F.coalesce(F.col("msg_offset") >= F.col("stop_offset"), F.lit(False))
    return (
        lookup_join(
            offsets, checkpoint(stop_offsets), ["msg_partition"], ["msg_offset"], "left"
        )
        .groupBy("msg_partition", "stop_offset")
        .agg(
            F.count_if(~is_blocked & ~F.col("is_null")).alias("decoded_count"),
            F.count_if(~is_blocked & F.col("is_null")).alias("null_count"),
            F.count_if(is_blocked).alias("held_count"),
            F.coalesce(F.max("malformed_count"), F.lit(0)).alias("malformed_count"),
        )
    )


def reconcile_message_counts(messages: DataFrame) -> DataFrame:
    """Count the messages rejected, filtered out or delivered to each output, per partition."""
    status = F.col("status")
    # Only well-formed messages have a card, so no separate status check is needed.
    is_accepted = rules.has_card()
    passes_threshold = rules.passes_price_threshold()
    output_filters = {
        name: is_accepted & output.takes() for name, output in OUTPUTS.items()
    }
    conditions = {
        "message": F.lit(True),
        "null": status == decoding.NULL_VALUE,
        "malformed": status == decoding.MALFORMED,
        "cardless": (status == decoding.OK) & ~is_accepted,
        "accepted": is_accepted,
        "purchases": output_filters["purchases"],
        "undated": is_accepted & passes_threshold & ~rules.has_date(),
        "low_price": is_accepted & ~passes_threshold,
        **{name: output_filters[name] for name in rules.BRANCHES},
        "unrouted": is_accepted & rules.branch().isNull(),
        "security": output_filters["security"],
    }
    counts = [
        F.count_if(cond).alias(f"{name}_count") for name, cond in conditions.items()
    ]
    return decoding.decode_values(messages).groupBy("msg_partition").agg(*counts)


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count messages by top-level field name and JSON type, with first and last seen times."""
    return (
        decoding.explode_payload_fields(messages, "arrived_at")
        .groupBy("field_name", "json_type")
        .agg(
            F.col("field_name").isin(decoding.KNOWN_FIELD_NAMES).alias("known"),
            F.count("*").alias("message_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def profile_date_formats(messages: DataFrame) -> DataFrame:
    """Count well-formed messages by store and date format, with their purchase date range."""
    return (
        decoding.decode_values(messages)
        .where(F.col("status") == decoding.OK)
        .groupBy("store_id", "date_form")
        .agg(
            F.count("*").alias("message_count"),
            F.max("arrived_at").alias("last_seen"),
            F.min("purchase_date").alias("earliest_date"),
            F.max("purchase_date").alias("latest_date"),
        )
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Compute each partition's size, offset gaps, out-of-order timestamps and key skew."""
    offset = F.col("msg_offset")
    arrivals = messages.select(*MESSAGE_ID, "arrived_at")
    is_out_of_order = F.col("arrived_at") < F.col("previous.arrived_at")
    offset_stats = (
        ordered.SlicedWindow(arrivals, ["msg_partition"], ["msg_offset"])
        .scan(arrivals, previous=ordered.lag_row("msg_offset", "arrived_at"))
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("message_count"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.count_if(offset > F.col("previous.msg_offset") + 1).alias("gap_count"),
            (F.max(offset) - F.min(offset) - (F.count("*") - 1)).alias(
                "missing_offsets"
            ),
            F.count_if(is_out_of_order).alias("out_of_order_count"),
        )
    )
    is_null_key = F.isnull("msg_key")
    key_count = F.col("uses")
    content_stats = (
        messages.groupBy("msg_partition", "msg_key")
        .agg(
            F.count("*").alias("uses"),
            F.sum(F.octet_length("msg_value")).alias("bytes"),
        )
        .groupBy("msg_partition")
        .agg(
            F.sum(F.when(is_null_key, key_count).otherwise(0)).alias("null_key_count"),
            F.max(F.when(~is_null_key, key_count).otherwise(0)).alias("top_key_count"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("value_bytes"),
        )
    )
    return offset_stats.join(content_stats, "msg_partition")


def compute_arrival_delays(purchases: DataFrame) -> DataFrame:
    """Compute exact percentiles of purchase-to-arrival delay per store, in milliseconds."""
    delay = floor_divide(micros_between("purchase_date", "arrived_at"), MILLISECOND)
    with_delay = purchases.where(rules.has_date()).withColumn("delay", delay)
    delay = F.col("delay")
    frequency = F.col("frequency")
    return (
        ordered.SlicedWindow(with_delay, ["store_id"], ["delay"])
        .ranks(select_unique_records(with_delay, "store_id", "delay"))
        .groupBy("store_id")
        .agg(
            F.sum(frequency).alias("record_count"),
            F.sum(F.when(delay < 0, frequency).otherwise(0)).alias("ahead_count"),
            F.sum(F.when(delay > LATE_AFTER_MS, frequency).otherwise(0)).alias(
                "late_count"
            ),
            ordered.exact_percentile("delay", 50).alias("median_delay_ms"),
            ordered.exact_percentile("delay", 99).alias("p99_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
    )


def find_feed_gaps(purchases: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Find gaps longer than ``threshold_hours`` between a store's arrivals or since its last one.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last arrival
    in each bucket need to be sorted.
    """
    buckets = (
        purchases.where(F.isnotnull("store_id"))
        .groupBy("store_id", period_number("arrived_at", threshold_hours * HOUR))
        .agg(
            F.min("arrived_at").alias("first"), F.max("arrived_at").alias("silent_from")
        )
    )
    next_arrival = F.lead("first").over(Window.partitionBy("store_id").orderBy("first"))
    latest_arrival = buckets.agg(F.max("silent_from")).scalar()
    gap_micros = micros_between(
        "silent_from", F.coalesce("silent_until", latest_arrival)
    )
    return (
        buckets.withColumn("silent_until", next_arrival)
        .withColumn("silent_hours", gap_micros / HOUR)
        .where(F.col("silent_hours") > threshold_hours)
        .select("store_id", "silent_from", "silent_until", "silent_hours")
    )
