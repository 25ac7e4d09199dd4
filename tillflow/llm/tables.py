"""Schemas and readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.scale.partitions import MIN_TASK_BYTES, estimate_scan_bytes

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Up to this size a Parquet file is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores; return other inputs unchanged."""
    size = estimate_scan_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size // MIN_TASK_BYTES
    )
    if size <= _ROW_GROUP_BYTES and 0 < 2 * len(df.inputFiles()) <= num_partitions:
        return df.repartition(num_partitions)
    return df
