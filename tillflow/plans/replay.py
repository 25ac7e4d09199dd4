"""Convert stored purchases back into an input topic to replay history through the application."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.functions import wire
from tillflow.scale import ordered
from tillflow.scale.groups import deduplicate_deliveries
from tillflow.scale.partitions import estimate_scan_bytes
from tillflow.schemas import MESSAGE_ID, PURCHASE, TABLES
from tillflow.session import resolve_output_dir, checkpoint_to_parquet
from tillflow.sinks.tables import TARGET_FILE_BYTES
from tillflow.sources.tables import read_purchases

PARTITIONS = 12
MIN_OUTPUT_FILES = 8
_ARRIVAL_ORDER = ["arrived_at", "record_id"]


def produce_messages(
    purchases: DataFrame,
    data_dir: str,
    partitions: int = PARTITIONS,
    instalments: int = MIN_OUTPUT_FILES,
) -> DataFrame:
    """Append missing records to the input topic in ``data_dir`` and return the full topic.

    Given enough rows, new messages are written to at least ``instalments`` files, which are
    published sequentially in arrival order. An interrupted run therefore leaves no offset gaps,
    and the next run resumes from there. ``partitions`` must stay the same for a given topic.
    """
    spark = purchases.sparkSession
    topic = f"{data_dir}/txn_messages.parquet"
    existing = _read_topic(spark, topic)
    key = F.col("msg_key")
    partition_hash = F.when(key.isNull(), F.xxhash64("record_id")).otherwise(
        F.xxhash64(key)
    )
    messages = checkpoint_to_parquet(
        deduplicate_deliveries(purchases)
        .join(existing, "record_id", "left_anti")
        .select(
            *_ARRIVAL_ORDER,
            F.pmod(partition_hash, F.lit(partitions)).alias("msg_partition"),
            key.cast("binary"),
            wire.topic_json(PURCHASE).cast("binary").alias("msg_value"),
        )
    )
    if messages.isEmpty():
        return existing

    end_offsets = existing.groupBy("msg_partition").agg(F.count("*").alias("length"))
    with_offsets = (
        ordered.SlicedWindow(messages, ["msg_partition"], _ARRIVAL_ORDER)
        .scan(messages, place=ordered.running_sum(F.lit(1)))
        .join(F.broadcast(end_offsets), "msg_partition", "left")
        .withColumn("msg_offset", F.zeroifnull("length") + F.col("place") - 1)
        .select(*existing.columns)
    )
    num_files = max(
        instalments, math.ceil(estimate_scan_bytes(messages) / TARGET_FILE_BYTES)
    )
    staging_dir = filesystem.create_temp_dir(spark, data_dir)
    partitioned = with_offsets.repartitionByRange(num_files, *_ARRIVAL_ORDER)
    partitioned.sortWithinPartitions(*_ARRIVAL_ORDER).write.mode("append").parquet(
        staging_dir
    )
    file_names = filesystem.glob_names(spark, f"{staging_dir}/part-*")
    for name in sorted(file_names, key=lambda name: int(name.split("-")[1])):
        filesystem.publish(spark, f"{staging_dir}/{name}", f"{topic}/{name}")
    return _read_topic(spark, topic)


def _read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Read the topic's messages, including ``record_id``, which the application ignores."""
    paths = [topic] if filesystem.exists(spark, topic) else []
    return spark.read.schema(f"{TABLES['txn_messages']}, record_id bigint").parquet(
        *paths
    )


def purchase_replay_producer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Write the stored purchases as input messages so that history can be replayed.

    Each record becomes one message, with its card unmasked. Messages are partitioned by key, and
    offsets follow arrival order. The application can read the topic from ``<output-dir>/replay``.
    """
    replay_dir = f"{resolve_output_dir(spark, output_dir)}/replay"
    return produce_messages(
        read_purchases(spark, data_dir), replay_dir, partitions
    ).select(
        "record_id",
        *MESSAGE_ID,
        "arrived_at",
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string").alias("payload"),
    )
