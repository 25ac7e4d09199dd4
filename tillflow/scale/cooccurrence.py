"""Exact item co-occurrence counts that tolerate heavily skewed basket sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.scale.groups import get_top_n_per_key
from tillflow.scale.joins import lookup_join, salted_join, with_group_aggregates
from tillflow.session import checkpoint, checkpoint_to_parquet

PAIR_COLUMNS = ["item_a", "item_b"]
MAX_COLLECTED_LINES = 1_000
# Looking up candidate pairs is cheaper than generating pairs only in an item's few largest baskets.
_MAX_SKIPPED_BASKETS = 8


class Baskets:
    """Baskets built once from (``basket``, ``item``) rows, which may repeat, for all counts.

    A basket of at most ``block_size`` items is collected into one array, so pair generation is
    linear in its row count. Pairs for a larger basket are never generated in a single task.
    """

    def __init__(self, lines: DataFrame, block_size: int = 64) -> None:
        self.block_size = block_size
        self._pieces = checkpoint_to_parquet(_collect_basket_items(lines, block_size))
        self._small = self._pieces.where(F.isnull("basket")).select("items")
        counts = self._pieces.agg(
            F.count_if(F.isnull("basket")), F.count_distinct("basket")
        ).first()
        self.count = sum(counts)
        self._has_large = counts[1] > 0

    def frequent_items(self, min_baskets: int) -> DataFrame:
        """Return each ``item`` in at least ``min_baskets`` baskets, with its basket ``count``."""
        counts = (
            self._pieces.select(F.explode("items").alias("item"))
            .groupBy("item")
            .count()
        )
        return checkpoint(counts.where(F.col("count") >= min_baskets))

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return pairs ``item_a`` < ``item_b`` with a ``pair_baskets`` count >= ``min_baskets``."""
        return self._pairs(self._large_lines(min_baskets), min_baskets)

    def frequent_sets(self, min_baskets: int) -> DataFrame:
        """Return each frequent, sorted ``item_set`` of two or more items with its ``basket_count``.

        This collects each large basket's frequent items into one array. Its length is bounded by
        the mean basket size divided by the minimum support (``min_baskets`` / total baskets).
        """
        large_lines = self._large_lines(min_baskets)
        baskets = self._small
        if large_lines is not None:
            large_baskets = large_lines.groupBy("basket").agg(
                F.sort_array(F.collect_list("item"))
            )
            baskets = baskets.union(large_baskets.drop("basket"))
        return _grow_item_sets(
            baskets, self._pairs(large_lines, min_baskets), min_baskets
        )

    def _large_lines(self, min_baskets: int) -> DataFrame | None:
        """Return the frequent items in large baskets, with their per-basket count as ``size``."""
        if not self._has_large:
            return None
        lines = self._pieces.dropna().select("basket", F.explode("items").alias("item"))
        items = self.frequent_items(min_baskets).select("item")
        frequent = lookup_join(lines, items, ["item"], ["basket"])
        return checkpoint_to_parquet(
            with_group_aggregates(frequent, ["basket"], ["item"], size=F.count("*"))
        )

    def _pairs(self, large_lines: DataFrame | None, min_baskets: int) -> DataFrame:
        pairs = _extend_prefixes(_init_prefixes(self._small)).select(
            F.get("prefix", 0).alias("item_a"), F.explode("rest").alias("item_b")
        )
        if large_lines is None:
            counts = _count_pairs(pairs)
        else:
            counts = _count_with_large_baskets(
                pairs, large_lines, min_baskets, self.block_size
            )
        return counts.where(F.col("pair_baskets") >= min_baskets)


def _collect_basket_items(lines: DataFrame, block_size: int) -> DataFrame:
    """Collect distinct ``items``: one array per small basket, one or more per large ``basket``."""
    lines = lines.withColumn("_hash", F.xxhash64("basket"))
    hot_keys = checkpoint(
        lines.groupBy("_hash").count().where(F.col("count") > MAX_COLLECTED_LINES)
    )
    is_large = F.isnotnull("_piece") | (F.size("items") > block_size)
    return (
        lookup_join(lines, hot_keys, ["_hash"], ["item"], "left")
        .groupBy("basket", F.when(F.isnotnull("count"), F.col("item")).alias("_piece"))
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .select(F.when(is_large, F.col("basket")).alias("basket"), "items")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("pair_baskets"))


def _count_with_large_baskets(
    small_pairs: DataFrame, large_lines: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Count pairs, skipping each item's largest baskets during candidate generation.

    Each item skips fewer than ``min_baskets`` baskets, so a frequent pair is still generated from
    its smallest common basket. Skipped baskets are only probed to complete the candidates' counts.
    """
    keys = ["basket", "item"]
    max_skips = min(min_baskets - 1, _MAX_SKIPPED_BASKETS)
    skipped = get_top_n_per_key(
        large_lines, ["item"], [F.desc("size"), "basket"], max_skips
    ).select(*keys)
    large_pairs = _generate_large_basket_pairs(
        large_lines.join(skipped, keys, "left_anti"), block_size
    )
    may_be_frequent = F.col("pair_baskets") + 2 * max_skips >= min_baskets
    candidates = checkpoint(
        _count_pairs(small_pairs.unionByName(large_pairs)).where(may_be_frequent)
    )

    def find_skipped(item: str, other: str) -> DataFrame:
        probes = salted_join(candidates, skipped.toDF("basket", item), [item], [other])
        matches = probes.join(
            large_lines.select(*keys).toDF("basket", other), ["basket", other]
        )
        return matches.select(*PAIR_COLUMNS, "basket")

    skipped_counts = _count_pairs(
        find_skipped("item_a", "item_b")
        .union(find_skipped("item_b", "item_a"))
        .distinct()
    )
    return (
        candidates.union(skipped_counts)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("pair_baskets").alias("pair_baskets"))
    )


def _generate_large_basket_pairs(lines: DataFrame, block_size: int) -> DataFrame:
    """Split each basket into blocks and self-join them to generate item pairs in parallel."""
    block = F.col("block")
    other_block = F.col("other")
    blocks = (
        lines.withColumn("blocks", F.ceil(F.col("size") / block_size))
        .groupBy(
            "basket", "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("block")
        )
        .agg(F.collect_list("item").alias("items"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    left = blocks.select("basket", block, other_block, F.col("items").alias("left"))
    right = blocks.select(
        "basket",
        other_block.alias("block"),
        block.alias("other"),
        F.col("items").alias("right"),
    )
    return (
        left.join(right, ["basket", "block", "other"])
        .select(F.explode("left").alias("item_a"), "right")
        .select("item_a", F.explode("right").alias("item_b"))
        .where(F.col("item_a") < F.col("item_b"))
    )


def _grow_item_sets(
    baskets: DataFrame, pairs: DataFrame, min_baskets: int
) -> DataFrame:
    """Extend the frequent pairs by one item per iteration until no larger itemset is frequent.

    Each row counts the ``baskets`` that share an itemset ``prefix`` and the same frequent
    extensions (``rest``). Each iteration prunes the baskets further and merges identical rows.
    """
    pairs = pairs.toDF("prefix", "item", "baskets").withColumn(
        "prefix", F.array("prefix")
    )
    levels = [_group_by_prefix(pairs)]
    projected = _init_prefixes(baskets.where(F.size("items") > 2))
    support = F.sum("baskets").alias("baskets")
    while not (extendable := levels[-1].where(F.size("counts") > 1)).isEmpty():
        projected = checkpoint_to_parquet(
            lookup_join(_extend_prefixes(projected), extendable, ["prefix"], ["rest"])
            .withColumn("rest", F.array_intersect("rest", F.map_keys("counts")))
            .where(F.size("rest") > 1)
            .groupBy("prefix", "rest")
            .agg(support)
        )
        candidates = _extend_prefixes(projected).withColumn("item", F.explode("rest"))
        support_counts = candidates.groupBy("prefix", "item").agg(support)
        levels.append(
            _group_by_prefix(support_counts.where(F.col("baskets") >= min_baskets))
        )
    return (
        reduce(DataFrame.union, levels)
        .select("prefix", F.explode("counts").alias("item", "basket_count"))
        .select(
            F.array_append("prefix", F.col("item")).alias("item_set"), "basket_count"
        )
    )


def _group_by_prefix(support_counts: DataFrame) -> DataFrame:
    """Return one row per prefix, with ``counts`` mapping each frequent extension to its support."""
    counts = F.map_from_entries(F.collect_list(F.struct("item", "baskets")))
    return checkpoint(support_counts.groupBy("prefix").agg(counts.alias("counts")))


def _init_prefixes(baskets: DataFrame) -> DataFrame:
    return baskets.toDF("rest").withColumns({"prefix": F.array(), "baskets": F.lit(1)})


def _extend_prefixes(df: DataFrame) -> DataFrame:
    """Explode ``rest``, appending each item to ``prefix`` and keeping only the items after it."""
    return df.select("*", F.posexplode("rest").alias("position", "item")).select(
        "baskets",
        F.concat("prefix", F.array("item")).alias("prefix"),
        F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
    )
