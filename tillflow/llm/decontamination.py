"""Detect benchmark contamination in documents using SimHash over item-length sliding windows.

Texts are lowercased and tokenized into runs of letters and digits. A passage is represented as a
bag of word shingles with IDF weights, so wording shared by many benchmark items contributes little.
A window *leaks* an item of the same length if their fingerprints are within a Hamming radius and
their weighted Jaccard similarity meets a threshold.

1. Prefilter: a window can reach similarity ``s`` only if at least that fraction of its shingles
   occurs in items of its length. Other windows are dropped before fingerprinting, with no false
   negatives.
2. Candidate generation: the remaining windows are fingerprinted. When split into ``m`` blocks, two
   fingerprints within radius ``r`` differ by at most ``r // m`` bits in some block. Each item is
   indexed under all such variants of each block, so an equi-join finds every item within the
   radius.
3. Verification: each candidate's exact similarity is checked against the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.rows import content_hash, pack_columns, text_or_empty, unpack_columns
from tillflow.scale.groups import get_top_n_per_key
from tillflow.scale.joins import lookup_join
from tillflow.scale.partitions import with_pushdown_barrier
from tillflow.session import checkpoint_to_parquet

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Weights are scaled to integers so that their sums do not depend on row order.
WEIGHT_UNIT = 1000
# Maximum number of 64-bit rows in the shingle Bloom filter, regardless of benchmark size.
_BLOOM_FILTER_ROWS = 1 << 21


@dataclass(frozen=True)
class LeakCriteria:
    """Criteria for matching a document window to a benchmark item.

    At a similarity of 0.8, fingerprints differ by 10 bits on average, and by more than 17 bits in
    under 1% of cases. ``blocks`` affects only the index layout, not the results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and the similarity must be in (0, 1]"
            )
        if self.radius < 0 or not 2 <= self.blocks <= 64:
            raise ValueError(
                "the radius cannot be negative, and there must be 2 to 64 blocks"
            )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return a ``contaminated`` flag and a ``leaks`` array, most similar first, for each row.

    Each leak contains the ``similarity`` of the item's best window, the ``item_id``, and that
    window's ``first_word`` (zero-based; earliest on ties) and length in ``words``. A text shorter
    than an item is compared as a single window.

    Texts and items that are null or shorter than a shingle never match. Long texts are not
    truncated. Every row gets a result, including duplicates and rows with null IDs; duplicate texts
    are compared once. Items are deduplicated, and items with null IDs match normally. An empty
    ``docs_df`` yields no rows, and an empty benchmark yields no leaks. Result columns replace any
    ``keep_cols`` of the same name.
    """
    leaks_df = _leaks_by_blob(docs_df, benchmark_df, criteria)
    packed_df = pack_columns(
        docs_df, keep_cols, id=F.col("doc_id"), blob=content_hash(text_or_empty())
    )
    return unpack_columns(
        lookup_join(packed_df, leaks_df, ["blob"], ["id"], "left"),
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving all input columns."""
    packed_df = pack_columns(
        docs_df, docs_df.columns, doc_id=F.col("doc_id"), text=F.col("text")
    )
    return unpack_columns(
        find_leaks(packed_df, benchmark_df, criteria, ["row"]).where(
            ~F.col("contaminated")
        )
    )


def _leaks_by_blob(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Return the ``leaks`` of each distinct contaminated text, keyed by content hash (``blob``)."""
    shingle_size = criteria.shingle_words
    distinct_items_df = benchmark_df.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    item_shingles_df = checkpoint_to_parquet(
        _explode_shingles(
            _with_words(distinct_items_df, shingle_size),
            F.lit(0),
            F.col("count"),
            shingle_size,
        ).select(
            "item_id",
            F.xxhash64("item_id", "text").alias("item"),
            F.col("count").alias("length"),
            "shingle",
        )
    )
    item_count = item_shingles_df.select("item").distinct().count()
    idf = F.log1p(item_count / F.count_distinct("item"))
    vocab_df = checkpoint_to_parquet(
        item_shingles_df.groupBy("shingle").agg(
            F.ceil(idf * WEIGHT_UNIT).alias("weight"),
            F.collect_set("length").alias("lengths"),
        )
    )
    # Out-of-vocabulary shingles get the same weight as those that occur in exactly one item.
    oov_weight = math.ceil(math.log1p(item_count) * WEIGHT_UNIT)
    items_df = checkpoint_to_parquet(
        _build_profiles(item_shingles_df, vocab_df, oov_weight)
    )

    texts_df = docs_df.select(text_or_empty().alias("text"), "doc_id")
    texts_df = with_pushdown_barrier(texts_df, "blob", content_hash(F.col("text")))
    window_starts_df = checkpoint_to_parquet(
        _candidate_windows(texts_df, vocab_df, criteria)
    )
    windows_df = _build_profiles(
        _window_shingles(texts_df, window_starts_df, shingle_size), vocab_df, oov_weight
    )
    candidates_df = _join_within_hamming_radius(
        checkpoint_to_parquet(windows_df), items_df, criteria
    )
    return checkpoint_to_parquet(_verify_candidates(candidates_df, items_df, criteria))


def _with_words(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Add ``words`` and the shingle ``count``, dropping texts shorter than one shingle."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    return (
        with_pushdown_barrier(texts_df, "words", words)
        .withColumn("count", F.size("words") - shingle_size + 1)
        .where(F.col("count") > 0)
    )


def _explode_shingles(
    texts_df: DataFrame, start: Column, count: Column, shingle_size: int
) -> DataFrame:
    """Explode ``count`` shingles from ``start`` into rows with a position (``place``) and hash."""
    shingle = F.xxhash64(
        *[F.col("words")[F.col("place") + i] for i in range(shingle_size)]
    )
    positions_df = texts_df.withColumn(
        "place", F.explode(F.sequence(start, start + count - 1))
    )
    return positions_df.withColumn("shingle", shingle)


def _known_shingles(
    texts_df: DataFrame, vocab_df: DataFrame, shingle_size: int
) -> DataFrame:
    """Return the positions of shingles found in the benchmark, once per matching item ``length``.

    A size-limited Bloom filter drops nearly all other shingles map-side, even if the vocabulary
    itself is too large to broadcast.
    """
    bucket = F.pmod(F.shiftright("shingle", 6), F.lit(_BLOOM_FILTER_ROWS)).alias("cell")
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    bloom_filter_df = vocab_df.groupBy(bucket).agg(F.bit_or(bit_mask).alias("bits"))
    filtered_df = (
        _explode_shingles(
            _with_words(texts_df, shingle_size), F.lit(0), F.col("count"), shingle_size
        )
        .select("doc_id", "blob", "count", "place", "shingle", bucket)
        .join(F.broadcast(bloom_filter_df), "cell", "left")
        .where(F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0)
    )
    matched_df = lookup_join(
        filtered_df, vocab_df.drop("weight"), ["shingle"], ["doc_id", "blob"]
    )
    return matched_df.select(
        "blob", "count", "place", F.explode("lengths").alias("length")
    )


def _candidate_windows(
    texts_df: DataFrame, vocab_df: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Return each blob's ``windows`` (``length``, ``starts``) with enough matching shingles."""
    positions = F.col("places")
    span = F.col("span")
    min_matches = F.col("needed")

    def get_window_starts(position: Column, index: Column) -> Column:
        """Return the starts of windows with enough matches whose first match is at ``position``."""
        last_required = F.get(positions, index + min_matches - 1)
        min_start = F.greatest(
            F.get(positions, index - 1) + 1, last_required - span + 1, F.lit(0)
        )
        max_start = F.least(position, F.col("count") - span)
        has_window = last_required.isNotNull() & (min_start <= max_start)
        return F.when(has_window, F.sequence(min_start, max_start)).otherwise(F.array())

    matches_df = (
        _known_shingles(texts_df, vocab_df, criteria.shingle_words)
        .groupBy("blob", "count", "length")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
        .withColumn("span", F.least("length", "count"))
        .withColumn(
            "needed", F.ceil(F.round(span * criteria.min_similarity, 9)).cast("int")
        )
        .where(F.size(positions) >= min_matches)
    )
    return (
        with_pushdown_barrier(
            matches_df, "starts", F.flatten(F.transform(positions, get_window_starts))
        )
        .where(F.size("starts") > 0)
        .groupBy("blob")
        .agg(F.collect_list(F.struct("length", "starts")).alias("windows"))
    )


def _window_shingles(
    texts_df: DataFrame, window_starts_df: DataFrame, shingle_size: int
) -> DataFrame:
    """Return the shingles of each candidate window, deduplicating texts by content hash."""
    joined_df = lookup_join(texts_df, window_starts_df, ["blob"], ["doc_id"])
    windows_df = (
        _with_words(get_top_n_per_key(joined_df, ["blob"], ["blob"], 1), shingle_size)
        .select("blob", "words", "count", F.inline("windows"))
        .withColumn("span", F.least("length", "count"))
        .withColumn("start", F.explode("starts"))
    )
    shingles_df = _explode_shingles(
        windows_df, F.col("start"), F.col("span"), shingle_size
    )
    return shingles_df.select("blob", "length", "start", "span", "shingle")


def _build_profiles(
    shingles_df: DataFrame, vocab_df: DataFrame, oov_weight: int
) -> DataFrame:
    """Compute each passage's shingle weights (``bag``), their sum (``mass``) and ``fingerprint``.

    All columns except ``shingle`` form the grouping key that identifies a passage.
    """
    key_cols = [name for name in shingles_df.columns if name != "shingle"]
    votes = [f"sum(mass * getbit(shingle, {bit})) * 2 > sum(mass)" for bit in range(64)]
    fingerprint = " | ".join(
        f"shiftleft(bigint({vote}), {bit})" for bit, vote in enumerate(votes)
    )
    return (
        lookup_join(
            shingles_df, vocab_df.drop("lengths"), ["shingle"], key_cols, "left"
        )
        .groupBy(*key_cols, "shingle")
        .agg(F.sum(F.coalesce("weight", F.lit(oov_weight))).alias("mass"))
        .groupBy(*key_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shingle", "mass"))).alias(
                "bag"
            ),
            F.expr(fingerprint).alias("fingerprint"),
            F.sum("mass").alias("mass"),
        )
    )


def _block_widths(num_blocks: int) -> list[int]:
    return [(64 + block) // num_blocks for block in range(num_blocks)]


def _split_fingerprint(fingerprint: Column, num_blocks: int) -> list[Column]:
    widths = _block_widths(num_blocks)
    return [
        F.shiftrightunsigned(fingerprint, sum(widths[:block])).bitwiseAND(
            (1 << width) - 1
        )
        for block, width in enumerate(widths)
    ]


def _bit_flip_masks(width: int, max_flips: int) -> str:
    """Build a SQL array of all XOR masks that flip at most ``max_flips`` of ``width`` bits."""
    bits = [1 << bit for bit in range(width)]
    masks = [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]
    return f"array({', '.join(f'{mask}L' for mask in masks)})"


def _join_within_hamming_radius(
    windows_df: DataFrame, items_df: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Return one row per window and same-length ``item`` within the Hamming radius."""
    block_radius = criteria.radius // criteria.blocks
    fingerprint_blocks = F.array(
        *_split_fingerprint(F.col("fingerprint"), criteria.blocks)
    )
    exploded_blocks = F.posexplode(fingerprint_blocks).alias("block", "value")
    masks_sql = ", ".join(
        _bit_flip_masks(width, block_radius) for width in _block_widths(criteria.blocks)
    )
    index_df = (
        items_df.select(
            "item", "length", F.col("fingerprint").alias("sought"), exploded_blocks
        )
        .withColumn("flip", F.explode(F.expr(f"array({masks_sql})[block]")))
        .withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
        .drop("flip")
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("sought"))
    block_matches = F.array(
        *[
            F.bit_count(part) <= block_radius
            for part in _split_fingerprint(diff_bits, criteria.blocks)
        ]
    )
    return (
        lookup_join(
            windows_df.select("*", exploded_blocks),
            index_df,
            ["length", "block", "value"],
            ["blob"],
        )
        .where(F.bit_count(diff_bits) <= criteria.radius)
        # The join emits a pair once per matching block; deduplicate by keeping the first.
        .where(F.col("block") == F.array_position(block_matches, True) - 1)
        .select(*windows_df.columns, "item")
    )


def _verify_candidates(
    candidates_df: DataFrame, items_df: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Filter by exact similarity, keep the best window per blob and item, and group by blob."""
    item_bags_df = items_df.select(
        "item",
        "item_id",
        F.col("bag").alias("item_bag"),
        F.col("mass").alias("item_mass"),
    )
    min_weights = F.map_zip_with(
        "bag",
        "item_bag",
        lambda _, left, right: F.least(F.zeroifnull(left), F.zeroifnull(right)),
    )
    intersection = F.aggregate(
        F.map_values(min_weights), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    similarity = F.col("shared") / (
        F.col("mass") + F.col("item_mass") - F.col("shared")
    )
    matches_df = (
        with_pushdown_barrier(
            lookup_join(candidates_df, item_bags_df, ["item"], ["blob"]),
            "shared",
            intersection,
        )
        .select(
            "blob", "item", "item_id", "start", "span", similarity.alias("similarity")
        )
        .where(F.col("similarity") >= criteria.min_similarity)
    )
    leak = F.struct(
        "similarity",
        "item_id",
        F.col("start").alias("first_word"),
        (F.col("span") + criteria.shingle_words - 1).alias("words"),
    )
    return (
        get_top_n_per_key(
            matches_df, ["blob", "item"], [F.desc("similarity"), "start"], 1
        )
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(leak), asc=False).alias("leaks"))
    )
