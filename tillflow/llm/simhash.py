"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

If two fingerprints that differ in at most ``d`` bits are split into ``d + k`` blocks, at least
``k`` blocks are equal. Each combination of ``k`` blocks therefore forms a bucket key, and only
fingerprints that share a bucket need to be compared. ``k`` grows with the corpus to keep random
collisions rare; it does not affect which matches are found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillflow.llm.rows import (
    map_batches,
    pack_columns,
    split_batches,
    slice_by_weight,
    text_or_empty,
    unpack_columns,
    to_utf8_bytes,
)
from tillflow.scale.components import connected_components, find_min_roots
from tillflow.scale.groups import get_top_n_per_key
from tillflow.scale.joins import lookup_join, salted_join, with_group_aggregates
from tillflow.scale.partitions import get_shuffle_partitions
from tillflow.session import checkpoint_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# A hot bucket, one with more fingerprints than this, is split into slices of about this size.
SLICE_SIZE = 256

# Size keys for about 2**3 unrelated fingerprints per bucket, using at most five blocks.
_BUCKET_MARGIN_BITS = 3
_MIN_KEY_BLOCKS, _MAX_KEY_BLOCKS = 2, 5
_PAIR_BATCH_SIZE = 500_000
# Each hash takes 64 bytes once unpacked. Bit counts for a batch this size fit in uint16.
_HASH_BATCH_SIZE = 16_384


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``fingerprint`` and near-duplicate group.

    Fingerprints match within Hamming distance ``max_distance``, and a group is a connected
    component of matches. ``component_id`` is its smallest ``doc_id`` and ``group`` its smallest
    fingerprint.

    Null and blank texts have fingerprint 0, which matches like any other. Long texts are not
    truncated. Every row gets a result, including duplicates; sharing an id does not make a match.
    Null ids are ignored, so ``component_id`` is null only if every id in the group is null.
    Empty input returns no rows. Output columns replace passthrough columns of the same name.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches):
            hashes = [
                compute_simhash(text, shingle_words)
                for text in to_utf8_bytes(batch["text"])
            ]
            yield [batch["row"], batch["id"], hashes]

    texts = pack_columns(documents, carry, id=F.col("doc_id"), text=text_or_empty())
    hashed = checkpoint_to_parquet(
        map_batches(texts, hash_batches, ["row", "id"], "fingerprint bigint")
    )
    fingerprints = checkpoint_to_parquet(
        hashed.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    components = cluster_fingerprints(fingerprints, max_distance).toDF(
        "fingerprint", "component"
    )
    clustered = with_group_aggregates(
        checkpoint_to_parquet(components.join(fingerprints, "fingerprint")),
        ["component"],
        ["fingerprint"],
        component_id=F.min("id"),
        group=F.min("fingerprint"),
    )
    group_lookup = fingerprints.join(
        clustered.drop("id"), "fingerprint", "left"
    ).select(
        "fingerprint",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("group", "fingerprint").alias("group"),
    )
    grouped = salted_join(hashed, group_lookup, ["fingerprint"], ["id"])
    return unpack_columns(grouped, "fingerprint", "component_id", "group")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per :func:`near_duplicate_groups` group, keeping all columns.

    The row with the smallest id is kept; null ids sort last, and a hash of the text breaks ties.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    row_key = F.unhex(
        F.sha2(F.concat_ws(":", F.isnull("doc_id"), "doc_id", text_or_empty()), 256)
    )
    keyed = documents.select("doc_id", "text", row_key.alias("identity"))
    groups = near_duplicate_groups(
        keyed, shingle_words, max_distance, ["doc_id", "identity"]
    )
    members = checkpoint_to_parquet(
        groups.groupBy("group", "doc_id", "identity").count()
    )
    canonical = get_top_n_per_key(
        members, ["group"], [F.asc_nulls_last("doc_id"), "identity"], 1
    )
    # Most rows are singletons or their group's only canonical row, so they need no entry here.
    duplicate_keys = checkpoint_to_parquet(
        members.join(
            canonical.select("identity", F.lit(True).alias("wins")), "identity", "left"
        )
        .where(F.col("wins").isNull() | (F.col("count") > 1))
        .select("identity", F.col("wins").isNotNull().alias("wins"))
    )

    packed = pack_columns(documents, documents.columns, identity=row_key)
    deduped = lookup_join(
        packed, duplicate_keys, ["identity"], ["identity"], "left_anti"
    ).select("row")
    tied_keys = duplicate_keys.where("wins")
    if not tied_keys.isEmpty():
        ties = lookup_join(packed, tied_keys, ["identity"], ["identity"])
        deduped = deduped.union(
            get_top_n_per_key(ties, ["identity"], ["identity"], 1).select("row")
        )
    return unpack_columns(deduped)


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks; any two matching fingerprints are equal under at least one."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    target_bits = num_fingerprints.bit_length() - _BUCKET_MARGIN_BITS
    key_blocks = _MIN_KEY_BLOCKS
    while (
        key_blocks < _MAX_KEY_BLOCKS
        and 64 * key_blocks // (max_distance + key_blocks) < target_bits
    ):
        key_blocks += 1
    num_blocks = max_distance + key_blocks
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Map each distinct ``fingerprint`` that has a match, as ``vertex``, to its ``component``.

    Fingerprints are first compared within each bucket slice. This connects most of a large cluster
    of near duplicates, whose members need no further comparison with each other. Only fingerprints
    outside a hot bucket's largest component are then compared against its other slices.
    """
    fingerprint = F.col("fingerprint")
    masks = [
        F.lit(mask).cast("long")
        for mask in bucket_masks(fingerprints.count(), max_distance)
    ]
    buckets = F.array(
        *[F.xxhash64(mask, fingerprint.bitwiseAND(mask)) for mask in masks]
    )
    bucketed = fingerprints.select(fingerprint, F.explode(buckets).alias("bucket"))
    hot_buckets = checkpoint_to_parquet(
        bucketed.groupBy("bucket")
        .agg(F.ceil(F.count("*") / slice_size).alias("slices"))
        .where(F.col("slices") > 1)
    )
    members = lookup_join(
        bucketed, hot_buckets, ["bucket"], ["fingerprint"], "left"
    ).withColumn(
        "slice",
        F.pmod(F.xxhash64("bucket", fingerprint), F.coalesce("slices", F.lit(1))),
    )
    intra_slice_candidates = (
        members.repartition(get_shuffle_partitions(fingerprints), "bucket", "slice")
        .groupBy("bucket", "slice")
        .agg(F.collect_list(fingerprint).alias("left"))
        .where(F.size("left") > 1)
        .withColumn("right", F.col("left"))
    )
    components = connected_components(
        _verify_candidate_edges(intra_slice_candidates, max_distance)
    )
    if hot_buckets.isEmpty():
        return components

    components = checkpoint_to_parquet(components)
    hot_members = checkpoint_to_parquet(
        members.dropna(subset="slices")
        .join(components.toDF("fingerprint", "component"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    cross_slice_edges = _verify_candidate_edges(
        _join_unmatched_to_slices(hot_members), max_distance
    )
    return connected_components(cross_slice_edges.union(components))


def _join_unmatched_to_slices(hot_members: DataFrame) -> DataFrame:
    """Join each slice's unmatched fingerprints (``left``) to every slice in its bucket (``right``).

    A fingerprint is unmatched if it is outside its bucket's largest component.
    """
    largest_components = (
        hot_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    )
    unmatched = F.when(F.col("component") != F.col("largest"), F.col("fingerprint"))
    slices = (
        lookup_join(hot_members, largest_components, ["bucket"], ["slice"])
        .groupBy("bucket", "slice", "slices")
        .agg(
            F.collect_list(unmatched).alias("left"),
            F.collect_list("fingerprint").alias("right"),
        )
    )
    target_slice = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    replicated = slices.where(F.size("left") > 0).select("bucket", target_slice, "left")
    return replicated.join(
        slices.select("bucket", "slice", "right"), ["bucket", "slice"]
    )


def _verify_candidate_edges(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Check the Hamming distances between each row's ``left`` and ``right`` arrays.

    Returns the edges (``a``, ``b``) of a spanning forest rather than every matching pair. This
    preserves connectivity with fewer edges than fingerprints.
    """

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            left_sizes, right_sizes = (
                side.value_lengths().to_numpy() for side in batch.columns
            )
            for bounds in slice_by_weight(left_sizes * right_sizes, _PAIR_BATCH_SIZE):
                a, b = _pairs(batch["left"][bounds], batch["right"][bounds])
                is_match = (
                    np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
                ) & (a != b)
                vertices, endpoints = np.unique(
                    [a[is_match], b[is_match]], return_inverse=True
                )
                roots = vertices[
                    find_min_roots(endpoints.reshape(2, -1), len(vertices))
                ]
                yield [vertices[vertices != roots], roots[vertices != roots]]

    return map_batches(
        candidates.select("left", "right"), build_forests, [], "a bigint, b bigint"
    )


def _pairs(left: pa.ListArray, right: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise Cartesian product of ``left`` and ``right`` as two aligned arrays."""
    repeated_right = right.take(np.repeat(np.arange(len(left)), left.value_lengths()))
    left_values = np.repeat(left.flatten().to_numpy(), repeated_right.value_lengths())
    return left_values, repeated_right.flatten().to_numpy()
