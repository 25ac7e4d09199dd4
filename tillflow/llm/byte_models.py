"""Byte-level n-gram language models: counting, storage and text scoring.

Byte models need no vocabulary or word segmentation, so the same structure works for every language.
An n-gram of up to seven bytes is packed into a big-endian integer. Its *context* is all but the
last byte, and its *suffix* is all but the first. Each text is left-padded and terminated with bytes
that never occur in UTF-8, so every byte, and the end marker, has a full-order n-gram.

A model assigns a probability to each n-gram and a backoff weight to each context. It is stored as a
table of 64-bit hashes and values, and queried by binary search over sorted arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.llm.rows import MAX_BATCH_BYTES, map_batches, split_batches
from tillflow.scale.joins import salted_join
from tillflow.session import checkpoint_to_parquet

MAX_ORDER = 7
# Models with up to this many entries (16 bytes each) are broadcast in full.
MAX_BROADCAST_ENTRIES = 8_000_000
# For larger models, each text block of about this size is joined to the entries it needs.
BLOCK_BYTES = 16 * 1024**2

_START, _END = b"\xff", b"\xfe"
_GRAM, _CONTEXT = 0, 1


def language_key(name: Column) -> Column:
    """Hash a language name to its model key. Null is treated as a language of its own."""
    return F.xxhash64(name.cast("string"))


def ngram_context(gram: Column) -> Column:
    """Return an n-gram without its last byte."""
    return F.shiftright(gram, 8)


def ngram_suffix(gram: Column, num_bytes: Column) -> Column:
    """Return the last ``num_bytes`` bytes of an n-gram."""
    return gram % F.pow(256, num_bytes).cast("long")


def count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each full-order ``gram`` per ``language``, over untruncated ``text``."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"grams must have 1 to {MAX_ORDER} bytes")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for language, indices in _rows_by_language(batch):
                for sub_batch in split_batches([batch.take(indices)]):
                    for chunk, _ in _iter_ngram_chunks(sub_batch["text"], order):
                        grams, counts = np.unique(chunk, return_counts=True)
                        yield [np.full(len(grams), language), grams, counts]

    schema = "language bigint, gram bigint, count bigint"
    partial_df = map_batches(
        texts_df.select("language", "text"), count_partition, [], schema
    )
    return partial_df.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def with_all_orders(counts_df: DataFrame, order: int) -> DataFrame:
    """Explode full-order counts to every ``order`` from 1, keeping that many bytes of ``gram``.

    ``extended`` is the truncated n-gram plus its preceding byte, if there is one.
    """
    orders_df = counts_df.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.lit(order)))
    )
    gram, length = F.col("gram"), F.col("order")
    extended = ngram_suffix(gram, F.least(length + 1, F.lit(order)))
    return orders_df.withColumns(
        {"gram": ngram_suffix(gram, length), "extended": extended}
    )


class TextMetrics(NamedTuple):
    """Extra columns to compute during scoring, while the texts are already in the Python worker."""

    declarations: Sequence[str] = ()
    take: Callable[[pa.Array], Sequence] = lambda texts: ()


@dataclass(frozen=True)
class ByteModel:
    """A fitted n-gram model, stored as a ``table`` with ``key`` and ``value`` columns.

    An ``interpolated`` model always adds the weighted lower-order probability to an n-gram's own.
    Otherwise the model backs off to the lower order only for unseen n-grams.
    """

    table: DataFrame
    order: int
    interpolated: bool

    @classmethod
    def from_estimates(
        cls, estimates_df: DataFrame, order: int, interpolated: bool
    ) -> ByteModel:
        """Build a model by hashing the n-grams and contexts and checkpointing the table.

        ``estimates_df`` has a ``probability`` for each ``language``, ``order`` and ``gram``. Each
        context's ``backoff`` weight is set on one of its n-grams and is null on the others.
        """

        def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                language, orders, grams = (
                    column.to_numpy() for column in batch.columns[:3]
                )
                yield [_hash_keys(language, orders, _GRAM, grams), batch["probability"]]
                contexts = pa.array(_hash_keys(language, orders, _CONTEXT, grams >> 8))
                yield [
                    contexts.filter(batch["backoff"].is_valid()),
                    batch["backoff"].drop_null(),
                ]

        input_df = estimates_df.select(
            "language", "order", "gram", "probability", "backoff"
        )
        entries_df = map_batches(
            input_df, build_entries, [], "key bigint, value double"
        )
        return cls(checkpoint_to_parquet(entries_df), order, interpolated)

    def with_code_lengths(
        self,
        texts_df: DataFrame,
        languages: Sequence[int] | None = None,
        also: TextMetrics = TextMetrics(),
        max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Replace ``text`` with ``bits``, its code length per language, including the end marker.

        If ``languages`` is omitted, the array has one element, for the row's own ``language``.
        Models too large to broadcast are not pruned. Instead, each block of texts is joined to
        only the entries it may look up, which gives the same result.
        """
        scorer = _ByteScorer(self.order, self.interpolated, languages, also)
        keep_cols = [name for name in texts_df.columns if name != "text"]
        num_entries = self.table.count()
        if num_entries > max_broadcast_entries:
            return self._measured_in_blocks(texts_df, keep_cols, scorer)
        model_bc = texts_df.sparkSession.sparkContext.broadcast(
            self._whole_arrays(num_entries)
        )

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                yield from scorer.measured(batch, keep_cols, *model_bc.value)

        return map_batches(texts_df, score_partition, keep_cols, scorer.added)

    def _whole_arrays(self, num_entries: int) -> tuple[np.ndarray, np.ndarray]:
        """Collect the table into sorted arrays, one partition at a time to avoid a second copy."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                yield [[column.to_numpy().tobytes()] for column in batch.columns]

        packed_df = map_batches(
            self.table, pack_batches, [], "keys binary, values binary"
        )
        keys = np.empty(num_entries, np.int64)
        values = np.empty(num_entries)
        end = 0
        for key_bytes, value_bytes in packed_df.toLocalIterator():
            start = end
            end = end + len(key_bytes) // keys.itemsize
            keys[start:end] = np.frombuffer(key_bytes, np.int64)
            values[start:end] = np.frombuffer(value_bytes)
        return _sort_by_key(keys, values)

    def _measured_in_blocks(
        self, texts_df: DataFrame, keep_cols: list[str], scorer: _ByteScorer
    ) -> DataFrame:
        size = texts_df.agg(F.sum(F.octet_length("text") + self.order)).first()[0] or 0
        block = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(size // BLOCK_BYTES + 1)
        )
        blocks_df = checkpoint_to_parquet(texts_df.withColumn("block", block))
        schema = StructType(
            [*texts_df.select(*keep_cols).schema, *StructType.fromDDL(scorer.added)]
        )

        def get_lookup_keys(rows: pa.Table) -> pa.Table:
            keys = np.unique(
                np.concatenate(list(scorer.wanted_keys(rows.to_batches())))
            )
            return pa.table(
                {"block": pa.repeat(rows["block"][0], len(keys)), "key": keys}
            )

        def score_block(rows: pa.Table, entries: pa.Table) -> pa.Table:
            arrays = _sort_by_key(
                entries["key"].to_numpy().copy(), entries["value"].to_numpy()
            )
            return pa.concat_tables(
                pa.table(columns, schema=to_arrow_schema(schema))
                for batch in rows.to_batches()
                for columns in scorer.measured(batch, keep_cols, *arrays)
            )

        keys_df = checkpoint_to_parquet(
            blocks_df.groupBy("block").applyInArrow(
                get_lookup_keys, "block long, key long"
            )
        )
        block_entries = salted_join(keys_df, self.table, ["key"], ["block"]).groupBy(
            "block"
        )
        return (
            blocks_df.groupBy("block")
            .cogroup(block_entries)
            .applyInArrow(score_block, schema)
        )


@dataclass(frozen=True)
class _ByteScorer:
    """Executor-side scoring logic for a :class:`ByteModel`."""

    order: int
    interpolated: bool
    languages: Sequence[int] | None
    also: TextMetrics

    @property
    def added(self) -> str:
        """DDL schema of the columns appended after the passthrough columns."""
        return ", ".join(["bits array<double>", *self.also.declarations])

    def measured(
        self,
        batch: pa.RecordBatch,
        keep_cols: list[str],
        keys: np.ndarray,
        values: np.ndarray,
    ) -> Iterator[list]:
        """Yield ``keep_cols``, code lengths and metrics, looking up each n-gram once per chunk."""
        for sub_batch, languages in self._pieces(batch):
            bits = np.zeros((len(sub_batch), len(languages)))
            for grams, starts in _iter_ngram_chunks(sub_batch["text"], self.order):
                gram_indices, unique_grams = pd.factorize(grams)
                levels = self._levels(unique_grams)
                for column, language in enumerate(languages):
                    gram_bits = -np.log2(
                        self._probabilities(language, levels, keys, values)
                    )
                    bits[:, column] += np.add.reduceat(gram_bits[gram_indices], starts)
            rows = pa.ListArray.from_arrays(
                np.arange(len(bits) + 1) * len(languages), bits.ravel()
            )
            yield [
                *sub_batch.select(keep_cols).columns,
                rows,
                *self.also.take(sub_batch["text"]),
            ]

    def wanted_keys(self, batches: Sequence[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield all model keys needed to score these batches."""
        for batch in batches:
            for sub_batch, languages in self._pieces(batch):
                chunks = [
                    pd.unique(chunk)
                    for chunk, _ in _iter_ngram_chunks(sub_batch["text"], self.order)
                ]
                for order, grams, _ in self._levels(pd.unique(np.concatenate(chunks))):
                    for language in languages:
                        yield _hash_keys(language, order, _GRAM, grams)
                        yield _hash_keys(
                            language, order, _CONTEXT, pd.unique(grams >> 8)
                        )

    def _pieces(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, Sequence[int]]]:
        """Yield size-limited sub-batches, each with the languages to score it against."""
        if self.languages is not None:
            yield from (
                (sub_batch, self.languages) for sub_batch in split_batches([batch])
            )
            return
        for language, indices in _rows_by_language(batch):
            yield from (
                (sub_batch, [language])
                for sub_batch in split_batches([batch.take(indices)])
            )

    def _levels(self, grams: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return (order, distinct n-grams, suffix indices into the level below) from order 1 up."""
        levels = []
        for order in range(self.order, 0, -1):
            suffix_indices, suffixes = pd.factorize(grams & (256 ** (order - 1) - 1))
            levels.insert(0, (order, grams, suffix_indices))
            grams = suffixes
        return levels

    def _probabilities(
        self, language: int, levels: list, keys: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        probs = np.array([1 / 256])
        for order, grams, suffix_indices in levels:
            level_probs = _lookup(
                keys, values, _hash_keys(language, order, _GRAM, grams), 0.0
            )
            backoff_mask = slice(None) if self.interpolated else level_probs == 0
            contexts = _hash_keys(language, order, _CONTEXT, grams[backoff_mask] >> 8)
            level_probs[backoff_mask] += (
                _lookup(keys, values, contexts, 1.0)
                * probs[suffix_indices[backoff_mask]]
            )
            probs = level_probs
        return probs


def _rows_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    languages = batch["language"].to_numpy()
    return (
        (language, np.flatnonzero(languages == language))
        for language in np.unique(languages)
    )


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams ending at each byte and end marker, with each text's start offset.

    N-grams use several times the memory of their text, so a single text larger than
    ``MAX_BATCH_BYTES`` is yielded in multiple chunks.
    """
    padding, end_marker, separator = (
        pa.scalar(part, pa.large_binary()) for part in (_START * MAX_ORDER, _END, b"")
    )
    padded = pc.binary_join_element_wise(
        padding, texts.cast(pa.large_binary()), end_marker, separator
    )
    offsets = np.frombuffer(padded.buffers()[1], np.int64, len(texts) + 1)
    # Take the eight-byte window ending at each position, then drop those that end in padding.
    windows = np.ndarray(offsets[-1] - MAX_ORDER, ">i8", padded.buffers()[2], strides=1)
    pad_indices = (offsets[1:-1, None] - np.arange(1, MAX_ORDER + 1)).ravel()
    starts = offsets[:-1] - MAX_ORDER * np.arange(len(texts))
    step = MAX_BATCH_BYTES + 1 if len(texts) == 1 else len(windows)
    for first in range(0, len(windows), step):
        yield np.delete(
            windows[first : first + step] & (256**order - 1), pad_indices
        ), starts


def _hash_keys(
    language: int | np.ndarray, order: int | np.ndarray, kind: int, grams: np.ndarray
) -> np.ndarray:
    return _splitmix64(_splitmix64(grams << 4 | order << 1 | kind) ^ language)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, using its published constants."""
    bits = values.view(np.uint64)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return (bits ^ bits >> 31).view(np.int64)


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``keys`` in place and return them with the values in matching order."""
    values = values[np.argsort(keys)]
    keys.sort()
    return keys, values


def _lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    result = np.full(len(query_keys), default)
    if len(keys):
        # Search in sorted order for CPU cache locality.
        order = np.argsort(query_keys)
        indices = np.searchsorted(keys, query_keys[order]).clip(max=len(keys) - 1)
        result[order] = np.where(
            keys[indices] == query_keys[order], values[indices], default
        )
    return result
