"""Batch and streaming readers for the input tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import TABLES

# Config key for the maximum input size of a micro-batch, and its per-core default.
BATCH_BYTES_SETTING = "spark.tillflow.maxBytesPerBatch"
BATCH_BYTES_PER_CORE = 128 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw input topic, one row per message."""
    return read_table(spark, data_dir, "txn_messages")


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read decoded purchases with unmasked card numbers, one row per line item message received."""
    return read_table(spark, data_dir, "purchase_records")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table as files are added, processing any backlog in size-limited micro-batches."""
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(TABLES[name]).option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)),
        )
        # By default, Spark skips files modified more than a week before the newest one.
        .option("maxFileAge", "36500d")
        # The file source treats a plain path as a directory; a brace glob also matches a file.
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw input topic as a stream."""
    return stream_table(spark, data_dir, "txn_messages")
