"""Kafka sink for the output topics. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.encoding import encode_topic_messages
from tillflow.operators.validation import get_accepted_purchases
from tillflow.schemas import MESSAGE_ID
from tillflow.sinks.tables import Sink
from tillflow.sources.broker import Broker

PRODUCER_SCHEMA = "topic string, key binary, value string, headers array<struct<key: string, value: binary>>"


def build_producer_records(
    validated_df: DataFrame, topics: Collection[str]
) -> DataFrame:
    """Build the Kafka records for all the given topics so they can be sent in a single write.

    Delivery is at-least-once, since a replayed batch is produced again. The headers hold the
    source partition and offset so that consumers can deduplicate.
    """
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in MESSAGE_ID
    ]
    encoded_df = encode_topic_messages(
        get_accepted_purchases(validated_df), *MESSAGE_ID, topics=topics
    )
    return encoded_df.select(
        "topic", "key", "value", F.array(*headers).alias("headers")
    )


def create_producer_sink(broker: Broker) -> Sink:
    """Create a sink that sends each record to the topic in its ``topic`` column."""

    def produce(records_df: DataFrame, load: str) -> None:
        records_df.write.format(broker.connector).options(**broker.connection).mode(
            "append"
        ).save()

    return produce
