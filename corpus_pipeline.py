"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its
result is checkpointed to Parquet and read back, so losing an executor never forces more than one
stage to be recomputed. Every stage except the last returns exactly its input columns.

See each stage's operator for edge case handling. In short: the first stage drops null and empty
texts, the second drops duplicate rows, other nulls and extra columns pass through, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.mixing import training_order
from tillflow.llm.quality import drop_low_quality
from tillflow.llm.sharding import assign_shards, stored_order
from tillflow.llm.simhash import drop_near_duplicates
from tillflow.llm.tables import read_table, repartition_small_scan
from tillflow.session import build_session, resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their language's perplexity band."""
    return drop_low_quality(repartition_small_scan(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(repartition_small_scan(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        repartition_small_scan(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to meet each source's target and sort them into training order."""
    return training_order(repartition_small_scan(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, preserving the stored document order."""
    return assign_shards(docs, order=stored_order(), carry=docs.columns)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, and return the sharded corpus.

    Each stage writes a subdirectory of ``output_dir`` (default: a new directory in shared storage).
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("sf_dir", metavar="DATA_DIR", help="folder of the input tables")
    parser.add_argument(
        "output_dir", metavar="OUTPUT_DIR", help="new folder for the stages"
    )
    run(build_session("corpus pipeline"), **vars(parser.parse_args()))
