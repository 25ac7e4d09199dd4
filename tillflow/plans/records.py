"""Batch jobs that derive, encode, format, deduplicate, archive and route application records.

Purchases without a card produce no records, and duplicate deliveries produce duplicate records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import rules
from tillflow.operators import encoding, equality, outputs, routing
from tillflow.operators.validation import NULL_CARD
from tillflow.scale.partitions import use_all_cores
from tillflow.schemas import MASKED_PURCHASE
from tillflow.session import resolve_output_dir
from tillflow.sinks.tables import store
from tillflow.sources.tables import read_purchases, read_table


def _read_masked_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return outputs.get_masked_purchases(read_purchases(spark, data_dir))


def _read_repartitioned_masked_purchases(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return outputs.get_masked_purchases(use_all_cores(read_purchases(spark, data_dir)))


def purchase_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zip code, item, date and amount of each purchase."""
    return outputs.select_output_records(
        _read_masked_purchases(spark, data_dir), "patterns", "record_id"
    )


def purchase_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reward account, total and earned points of each purchase."""
    return outputs.select_output_records(
        _read_masked_purchases(spark, data_dir), "rewards", "record_id"
    )


def time_keyed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the masked purchases above the price threshold, keyed by purchase time."""
    return outputs.select_output_records(
        _read_masked_purchases(spark, data_dir), "purchases", "record_id"
    )


def department_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the masked coffee and electronics purchases with their topic and drop the rest."""
    branch_records = outputs.fan_out(
        _read_masked_purchases(spark, data_dir), rules.BRANCHES
    )
    return branch_records.select(
        "record_id", "topic", "msg_key", *MASKED_PURCHASE.columns
    )


def security_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the watched employee's purchases with the log message for each."""
    return encoding.security_notices(
        _read_masked_purchases(spark, data_dir), "record_id"
    )


def encode_topic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize stored purchases as messages for the five topics, with keys shown in hex.

    Payloads use the consumers' wire format: nulls are included, dates are epoch milliseconds, and
    NaN and infinite values are quoted.
    """
    return encoding.encode_topic_messages(
        _read_repartitioned_masked_purchases(spark, data_dir), "record_id"
    ).select(
        "record_id",
        "topic",
        F.hex("key").alias("key_hex"),
        F.col("value").alias("payload"),
    )


def encode_sparse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize records for consumers that expect JSON with English dates and no null fields.

    Each purchase produces three rows. Records with NaN or infinite values have no payload.
    """
    return encoding.encode_sparse_records(
        _read_repartitioned_masked_purchases(spark, data_dir), "record_id"
    )


def record_text_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each purchase, its pattern and its reward as they appear in logs.

    Example: ``PurchasePattern{zipCode='01234', item='Mug', date=null, amount=5.0}``.
    """
    return encoding.format_records(
        _read_repartitioned_masked_purchases(spark, data_dir), "record_id"
    )


def distinct_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchases regardless of date, including those without a card.

    Returns the earliest date and row count of each group. Card numbers are compared and returned
    unmasked.
    """
    return equality.deduplicate_purchases(read_purchases(spark, data_dir))


def distinct_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and earliest date for each zip code, item and amount."""
    return equality.deduplicate_patterns(read_purchases(spark, data_dir))


def distinct_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct reward per account."""
    return equality.deduplicate_rewards(read_purchases(spark, data_dir))


def masked_purchase_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the masked purchase archive. Purchases without a card go to a quarantine table.

    Only the fourth group of a card number is kept; all other columns are copied unchanged.
    """
    root = resolve_output_dir(spark, output_dir)
    purchases = read_purchases(spark, data_dir)
    cardless = purchases.where(~rules.has_card()).drop("card_number")
    store(cardless.withColumn("reason", F.lit(NULL_CARD)), f"{root}/archive_quarantine")
    return store(outputs.get_masked_purchases(purchases), f"{root}/archive")


def route_by_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write masked purchases partitioned by the topic of their first matching rule.

    Rules are evaluated in ascending id order. Each may require a department (case-insensitive)
    and a price above a threshold. Purchases that match no rule are dropped.
    """
    routed = routing.route_by_rules(
        _read_masked_purchases(spark, data_dir),
        read_table(spark, data_dir, "route_rules"),
    )
    stored = store(
        routed,
        f"{resolve_output_dir(spark, output_dir)}/routed",
        partition_by=["topic"],
    )
    # Spark reads an empty-string partition value back as null.
    topic = F.coalesce("topic", F.lit("")).alias("topic")
    return stored.select(
        "record_id", "rule_id", topic, "masked_card", "department", "price"
    )


def unrouted_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List departments that are not routed to any topic, to catch point-of-sale misspellings.

    Returns one row per spelling, counting each record once. A spelling is a near match for a topic
    if the edit distance is at most two.
    """
    return routing.unrouted_departments(read_purchases(spark, data_dir))
