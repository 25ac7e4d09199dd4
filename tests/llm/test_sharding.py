"""Tests that shards are contiguous, balanced and numbered without gaps."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import collect_dicts, make_document
from tillflow.llm.prefix_sums import with_prefix_sums
from tillflow.llm.queries import shard_manifest
from tillflow.llm.sharding import assign_shards, write_shards
from tillflow.session import using


def assert_shards_balanced(rows, n_shards):
    """Sort rows in place by shard and slot, then check each assignment against the prefix sums."""
    rows.sort(key=lambda row: (row["shard"], row["slot"]))
    total_size = sum(row["size"] for row in rows)
    offset = 0
    row_counts = Counter()
    for row in rows:
        shard = (2 * offset + row["size"]) * n_shards // (2 * total_size)
        assert (row["shard"], row["slot"]) == (shard, row_counts[shard])
        row_counts[shard] += 1
        offset += row["size"]


def test_manifest_assigns_40_shards_in_doc_id_order(
    spark, tmp_path, executors_keep_dying
):
    rng = random.Random(0)
    rows = [
        make_document(n, "é" * rng.randrange(3000)) for n in rng.sample(range(900), 900)
    ]
    rows += corpus.edge_case_documents()
    manifest = collect_dicts(shard_manifest(spark, corpus.write_table(tmp_path, rows)))

    assert_shards_balanced(manifest, 40)
    ids = [row["doc_id"] for row in manifest]
    assert ids[:2] == [None, None] and ids[2:] == sorted(ids[2:])
    encoded_docs = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    assert Counter(
        (r["doc_id"], r["size"], r["text_crc32"]) for r in manifest
    ) == Counter(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded_docs
    )
    assert {(row["law"], row["grown_shard"]) for row in manifest} == {("bytes", None)}


def test_written_shards_preserve_custom_sort_order(spark, tmp_path):
    docs_df = corpus.create_dataframe(
        spark, [make_document(n, "x" * (n % 50)) for n in range(200)]
    )
    sharded_df = assign_shards(docs_df, 2, [-F.col("doc_id")], docs_df.columns)
    write_shards(sharded_df, str(tmp_path / "out"))

    written_rows = pq.read_table(tmp_path / "out").to_pylist()
    assert [(row["doc_id"], len(row["text"])) for row in written_rows] == [
        (n, n % 50) for n in reversed(range(200))
    ]
    assert_shards_balanced(written_rows, 2)
    corpus.assert_extra_columns_preserved(
        written_rows, replaced=["Size", "shard", "slot"]
    )


def test_prefix_sums_spread_skewed_key_across_partitions(spark):
    skewed_df = spark.range(4000).select(
        F.lit("hot").alias("key"), F.lit(3).alias("size")
    )
    with using(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    ):
        result_df = with_prefix_sums(skewed_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        rows = collect_dicts(result_df)
    prefix_sums = [(row["rows_before"], row["size_before"]) for row in rows]
    assert prefix_sums == [(n, 3 * n) for n in range(4000)]
    assert max(Counter(row["task"] for row in rows).values()) < 1200


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(corpus.create_dataframe(spark, []), 0)
