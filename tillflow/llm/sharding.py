"""Split an ordered corpus into contiguous shards of roughly equal byte size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.prefix_sums import with_prefix_sums
from tillflow.llm.rows import pack_columns, text_or_empty, unpack_columns

SHARDS = 40
# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def assign_shards(
    documents: DataFrame,
    num_shards: int = SHARDS,
    order: Sequence[Column] | None = None,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's byte ``size``, zero-based ``shard`` and zero-based ``slot`` in that shard.

    Documents are sorted by ``order``, which defaults to ``doc_id`` and then a hash of the text. The
    cumulative byte range is split evenly, and each document goes to the shard containing its
    midpoint. Shard sizes therefore differ from the mean by at most the largest document's size,
    and reading by shard and slot reproduces the sort order.

    Null text counts as zero bytes, and null keys sort first. Ties and duplicate rows get distinct
    slots. Texts are never split, so a very long text or a small table may leave shards empty. Empty
    input returns no rows. Output columns replace passthrough columns of the same name.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    order = order or [F.col("doc_id"), F.xxhash64(text_or_empty())]
    keys = {f"key_{index}": key for index, key in enumerate(order)}
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    prefix_sums = with_prefix_sums(
        pack_columns(documents, carry, size=size, **keys), list(keys)
    )

    # Use DECIMAL because the product can overflow 64 bits.
    shard_expr = f"CAST(2 * size_before + size AS DECIMAL(20)) * {num_shards:d} DIV (2 * total_size)"
    sharded = prefix_sums.withColumn("shard", F.expr(shard_expr).cast("int"))
    shard_starts = sharded.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    slot = F.col("rows_before") - F.col("first_row")
    return unpack_columns(
        sharded.join(F.broadcast(shard_starts), "shard", "left"),
        "size",
        "shard",
        slot.alias("slot"),
    )


def stored_order() -> list[Column]:
    """Return sort keys for a scan's part-file row order, or another DataFrame's current order."""
    path = F.input_file_name()
    return [
        F.length(path),
        path,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, as ``shard=<number>/``.

    Each task holding part of a shard writes its own files. Reading a shard's files in name order
    yields its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
