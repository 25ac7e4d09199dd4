"""Passthrough column and Arrow batching helpers for the corpus operators.

Each operator takes ``carry``, the input columns to pass through. It packs them into a single
``row`` struct to avoid name collisions with its intermediate columns, and unpacks them at the end.
An output column replaces a passthrough column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum bytes of text a task processes at once. A larger text gets its own batch.
MAX_BATCH_BYTES = 3 * 1024**2
# Spark's default of 64 MB is too high, as several copies of each batch are held off-heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12 * 1024**2


def pack_columns(df: DataFrame, carry: Sequence[str], **inputs: Column) -> DataFrame:
    """Pack the ``carry`` columns into a ``row`` struct and select it with the operator's inputs."""
    passthrough = [F.col("`{}`".format(name.replace("`", "``"))) for name in carry]
    return df.select(
        F.struct(*passthrough).alias("row"),
        *[value.alias(name) for name, value in inputs.items()],
    )


def unpack_columns(df: DataFrame, *outputs: Column | str) -> DataFrame:
    """Select the passthrough columns from the ``row`` struct, followed by the output columns."""
    reserved = {name.lower() for name in df.select(*outputs).columns}
    passthrough = [
        name for name in df.schema["row"].dataType.names if name.lower() not in reserved
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in passthrough], *outputs
    )


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def decodable_text(name: str = "text") -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(name))


def content_hash(text: Column) -> Column:
    """Return a text's 32-byte SHA-256 digest, for use as a join key."""
    return F.unhex(F.sha2(text, 256))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices weighing at most ``limit``; a heavier element gets its own slice."""
    prefix_sums = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(prefix_sums):
        upper_bound = prefix_sums[start] - weights[start] + limit
        stop = max(
            start + 1, int(np.searchsorted(prefix_sums, upper_bound, side="right"))
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their text column to bound memory usage."""
    for batch in batches:
        for bounds in slice_by_weight(
            pc.binary_length(batch[text_col]).to_numpy(), MAX_BATCH_BYTES
        ):
            yield batch[bounds]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to bytes, so ``split`` and ``lower`` only see ASCII whitespace and letters."""
    return texts.cast(pa.large_binary()).to_pylist()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    keep_cols: Sequence[str],
    added_schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition.

    ``func`` yields lists of columns: those in ``keep_cols``, then those in the DDL string
    ``added_schema``. If the session has no batch byte limit, this sets one suited to long texts.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, str(_BATCH_BYTES)))
    schema = StructType(
        [*df.select(*keep_cols).schema, *StructType.fromDDL(added_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # The Python worker stays alive while idle, so release memory that other tasks need.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)
