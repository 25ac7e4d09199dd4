"""Batch jobs that decode the input topic and check its data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import decoding, quality
from tillflow.scale.partitions import use_all_cores
from tillflow.schemas import MESSAGE_ID, PURCHASE
from tillflow.sources.tables import read_messages, read_purchases


def _read_repartitioned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return use_all_cores(read_messages(spark, data_dir))


def decode_transactions(
    spark: SparkSession, data_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Decode every message into a typed purchase and a status.

    The status is ok, null_value or malformed_json. A missing quantity or price defaults to 0,
    quoted numbers are accepted, and a date may be epoch milliseconds, ISO text or English text.
    Cards are not masked yet. A malformed value fails the run only if ``fail_fast`` is set.
    """
    decode = decoding.decode_or_fail if fail_fast else decoding.decode_messages
    decoded = decode(_read_repartitioned_messages(spark, data_dir))
    return decoded.select(*MESSAGE_ID, "msg_key", "status", *PURCHASE.columns)


def decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which messages a strict decoder would reject, and why.

    Besides null and malformed values, it rejects English dates, objects or arrays in string
    fields, and unknown fields, which it lists. Run it before making a consumer stricter.
    """
    return decoding.validate_strict(_read_repartitioned_messages(spark, data_dir))


def decode_fail_fast(
    spark: SparkSession, data_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Report where a malformed value would stop a fail-fast decoder in each partition.

    Returns one row per partition, counting messages decoded before that offset and blocked behind
    it. With ``fail_fast``, the run fails there and the error reports the partition and offset.
    """
    stop_offsets = quality.find_partition_halts(
        _read_repartitioned_messages(spark, data_dir)
    )
    return (
        decoding.fail_at_offset(stop_offsets, "stop_offset")
        if fail_fast
        else stop_offsets
    )


def output_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each partition's message counts by outcome, to detect silent data loss.

    Messages are classified as null, malformed, missing a card or accepted. Accepted messages are
    broken down separately by price and by department, and each breakdown sums to its total.
    """
    return quality.reconcile_message_counts(
        _read_repartitioned_messages(spark, data_dir)
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload field names and JSON types, to detect schema drift from producers.

    Includes every value that is a JSON object, even if its fields cannot be parsed. Returns one
    row per top-level field name and type, with its first and last arrival times.
    """
    return quality.profile_fields(_read_repartitioned_messages(spark, data_dir))


def date_format_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date formats used by each store, to plan the deprecation of legacy formats.

    Returns one row per store and format (epoch, iso, english or none) for well-formed messages.
    """
    return quality.profile_date_formats(_read_repartitioned_messages(spark, data_dir))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition for offset gaps, out-of-order timestamps and key skew.

    Each message is compared with the previous one by offset. Values are measured, not decoded.
    """
    return quality.compute_partition_health(read_messages(spark, data_dir))


def arrival_delay_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per store, to detect slow links or point-of-sale clock skew.

    Returns the exact median, 99th percentile and maximum delay from purchase to arrival, and
    counts the records that arrived before their purchase date or more than an hour after it.
    """
    return quality.compute_arrival_delays(read_purchases(spark, data_dir))


def store_feed_silences(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Find gaps in each store's feed, which may indicate an outage.

    Returns one row per gap longer than ``hours``. An ongoing gap is measured up to the latest
    arrival from any store.
    """
    return quality.find_feed_gaps(read_purchases(spark, data_dir), hours)
