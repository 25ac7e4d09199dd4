"""Kafka source for the input topic. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TOPIC = "transactions"
MESSAGES_PER_CORE = 1_000_000
MESSAGES_PER_TASK = 250_000


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings: bootstrap servers, extra options and data source format."""

    servers: str = "localhost:9092"
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    @property
    def connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def subscribe(
    spark: SparkSession, broker: Broker, topic: str = INPUT_TOPIC
) -> DataFrame:
    """Stream a topic from the earliest offsets in bounded batches, splitting skewed partitions."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        spark.readStream.format(broker.connector)
        .options(
            subscribe=topic,
            startingOffsets="earliest",
            maxRecordsPerPartition=MESSAGES_PER_TASK,
            maxOffsetsPerTrigger=num_cores * MESSAGES_PER_CORE,
        )
        .options(**broker.connection)
        .load()
    )


def as_messages(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the ``txn_messages`` schema."""
    return records_df.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
