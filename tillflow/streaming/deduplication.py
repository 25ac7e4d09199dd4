"""Streaming deduplication by record id or payload, with no time limit between duplicates."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import decode_utf8
from tillflow.operators.validation import payload_digest
from tillflow.schemas import MESSAGE_ID, TABLES
from tillflow.session import resolve_output_dir
from tillflow.sinks.tables import Table
from tillflow.sources.tables import stream_messages
from tillflow.streaming.runner import run_stream


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per value of ``key``. The state store holds only the keys.

    Streaming deduplication has no partial aggregation before its shuffle, so all duplicates of a
    hot key would go to one task. Each Arrow batch is deduplicated first to limit this skew.
    """

    def deduplicate_arrow_batches(batches):
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        [key]
    )


def deduplicate_records(purchases: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``record_id`` and the given columns from a stream, deduplicated by ``record_id``."""
    return deduplicate_by_key(purchases.select("record_id", *columns), "record_id")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by decoded key and value. Messages with a null value are dropped."""
    payloads = messages.where(F.isnotnull("msg_value")).withColumn(
        "digest", payload_digest()
    )
    return deduplicate_by_key(payloads, "digest").drop("digest")


def resent_message_filter_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate producer retries in the input topic before they are counted as purchases.

    Messages are duplicates if they have the same decoded key and value bytes, regardless of
    partition. Returns the key, id and SHA-256 value hash of each retained message.
    """
    root = f"{resolve_output_dir(spark, output_dir)}/resent_filter"
    output_table = Table(spark, f"{root}/passed_messages", TABLES["txn_messages"])
    run_stream(
        deduplicate_messages(stream_messages(spark, data_dir)),
        [output_table.append],
        root,
    )
    return output_table.read().select(
        decode_utf8(F.col("msg_key")).alias("msg_key"),
        F.sha2("msg_value", 256).alias("value_sha256"),
        *MESSAGE_ID,
    )
