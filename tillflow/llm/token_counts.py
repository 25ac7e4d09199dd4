"""Exact token counts, with large documents split across tasks.

A large document is split into overlapping chunks that are encoded independently. Tokens near a
chunk's edges can be wrong, so adjacent chunks are merged at a *stable boundary*: an offset in their
overlap where both start a word, far enough from either edge to be unaffected by it.

The result is exact because words are split left to right without look-behind and encoded
independently. The first chunk starts where the document does, so its words are correct until the
truncation at its end affects them. A boundary before that point is also a boundary in the full
text, and from there the next chunk splits exactly as the full text does. The remaining chunks
follow by induction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.encoders import ENCODERS, Encoder
from tillflow.llm.rows import (
    decodable_text,
    map_batches,
    pack_columns,
    split_batches,
    text_or_empty,
    unpack_columns,
)
from tillflow.scale.partitions import get_shuffle_partitions
from tillflow.session import checkpoint_to_parquet

CHUNK_CHARS = 32_000
OVERLAP_CHARS = 256
MAX_TOKENIZER_BYTES = 64 * 1024**2

_WIDENING_FACTOR = 8
# Truncating a text can change its last word and, through look-ahead, the one before it.
_UNSTABLE_BOUNDARY_WORDS = 2


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | Path,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks`` for each row.

    ``tokenizer_path`` is a file on the submitting machine. Long texts are chunked and their counts
    merged. If any overlap has no stable boundary, the text is retried with wider overlaps, ending
    with a single chunk if the text is one word.

    Null text is treated as empty: zero bytes and zero tokens. Invalid UTF-8 bytes are encoded as
    U+FFFD. Every input row produces a result, including duplicates and rows with null ids. Empty
    input returns no rows. Output columns overwrite ``carry`` columns of the same name.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    load_encoder = _distribute_tokenizer(documents.sparkSession, Path(tokenizer_path))
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    texts = pack_columns(documents, carry, text=decodable_text(), n_bytes=n_bytes)
    needs_chunking = F.length("text") > chunk_chars + overlap_chars
    results = [_count_unchunked(texts.where(~needs_chunking), load_encoder)]

    row_id = F.monotonically_increasing_id()
    pending = checkpoint_to_parquet(
        texts.where(needs_chunking).withColumn("serial", row_id)
    )
    while True:
        chunks = _split_into_chunks(
            pending, max(chunk_chars, overlap_chars), overlap_chars
        )
        merged = checkpoint_to_parquet(
            _merge_chunk_counts(_encode_chunks(chunks, overlap_chars, load_encoder))
        )
        completed = pending.join(merged.where("aligned"), "serial")
        results.append(completed.select("row", "n_bytes", "n_tokens", "n_chunks"))
        failed = merged.where(~F.col("aligned"))
        if failed.isEmpty():
            return unpack_columns(
                reduce(DataFrame.union, results), "n_bytes", "n_tokens", "n_chunks"
            )
        pending = checkpoint_to_parquet(pending.join(failed, "serial", "left_semi"))
        overlap_chars *= _WIDENING_FACTOR


def _distribute_tokenizer(spark: SparkSession, path: Path) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that loads it on the executors."""
    if path.suffix not in ENCODERS:
        raise ValueError(
            f"a tokenizer file must end in {' or '.join(ENCODERS)}: {path}"
        )
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"too large for a tokenizer file: {path}")
    encoder_cls = ENCODERS[path.suffix]
    definition = spark.sparkContext.broadcast(path.read_bytes())
    return lambda: encoder_cls(definition.value)


def _count_unchunked(
    texts: DataFrame, load_encoder: Callable[[], Encoder]
) -> DataFrame:
    def count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = load_encoder()
        for batch in split_batches(batches):
            yield [
                batch["row"],
                batch["n_bytes"],
                encoder.counts(batch["text"].to_pylist()),
            ]

    token_counts = map_batches(
        texts, count_batch_tokens, ["row", "n_bytes"], "n_tokens bigint"
    )
    return token_counts.withColumn("n_chunks", F.lit(1).cast("long"))


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks every ``stride`` characters and repartition by chunk."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        # Spark's substring rescans from the start for each offset, which is quadratic in length.
        for batch in batches:
            for row_id, value in zip(batch["serial"].to_pylist(), batch["text"]):
                text = value.as_py()
                starts = range(0, max(1, len(text) - overlap), stride)
                chunk_texts = [
                    text[start : start + stride + overlap] for start in starts
                ]
                yield [[row_id] * len(starts), list(starts), chunk_texts]

    added_schema = "start bigint, text string"
    chunks = map_batches(
        texts.select("serial", "text"), chunk_batches, ["serial"], added_schema
    )
    return chunks.repartition(get_shuffle_partitions(texts), "serial", "start")


def _encode_chunks(
    chunks: DataFrame, overlap: int, load_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Count each chunk's ``tokens`` and find the stable boundaries in its overlaps.

    ``head`` and ``tail`` map a document offset to the number of the chunk's tokens before it.
    """

    def encode_chunk(encoder: Encoder, start: int, text: str) -> tuple[int, list, list]:
        offsets, is_word_start = encoder.word_starts(text)
        token_indices = np.flatnonzero(is_word_start)[1:-_UNSTABLE_BOUNDARY_WORDS]
        boundaries = offsets[token_indices]
        is_stable = (boundaries > encoder.reach) & (
            boundaries < len(text) - encoder.reach - 1
        )
        head, tail = (
            list(
                dict(
                    zip(
                        (boundaries[mask] + start).tolist(),
                        token_indices[mask].tolist(),
                    )
                ).items()
            )
            for mask in (
                is_stable & (boundaries < overlap),
                is_stable & (boundaries >= len(text) - overlap),
            )
        )
        return len(offsets), head, tail

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or load_encoder()
            starts, texts = batch["start"].to_pylist(), batch["text"].to_pylist()
            encoded = [encode_chunk(encoder, *chunk) for chunk in zip(starts, texts)]
            yield [batch["serial"], batch["start"], *map(list, zip(*encoded))]

    added_schema = "tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>"
    return map_batches(chunks, encode_batches, ["serial", "start"], added_schema)


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum chunk token counts per document without double-counting the overlaps.

    A total is valid only if ``aligned``, meaning all adjacent chunks share a stable boundary.
    """
    head, tail = F.col("next_head"), F.col("tail")
    boundary = F.array_min(F.array_intersect(F.map_keys(tail), F.map_keys(head)))
    net_tokens = F.when(head.isNull(), F.col("tokens")).otherwise(
        tail[boundary] - head[boundary]
    )
    return (
        encoded.withColumn(
            "next_head",
            F.lead("head").over(Window.partitionBy("serial").orderBy("start")),
        )
        .groupBy("serial")
        .agg(
            F.sum(net_tokens).alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            F.every(net_tokens.isNotNull()).alias("aligned"),
        )
    )
