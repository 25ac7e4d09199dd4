"""Tests that compare the data skew utilities with brute-force implementations."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparison import assert_rows, collect_rows
from tillflow.operators import routing
from tillflow.operators.outputs import get_masked_purchases
from tillflow.scale import components, joins
from tillflow.scale.components import connected_components
from tillflow.scale.cooccurrence import Baskets
from tillflow.scale.groups import group_by_exact
from tillflow.scale.partitions import replicate_rows, use_all_cores
from tillflow.session import using
from tillflow.sources.tables import read_purchases


def test_group_by_exact_distinguishes_signed_zeros_but_not_nans(spark):
    df = spark.createDataFrame([0.0, -0.0, -0.0, math.nan, -math.nan, None], "double")
    counts = group_by_exact(df, ["value"], F.count("*"))
    assert_rows(counts, [(0.0, 1), (-0.0, 2), (math.nan, 2), (None, 1)])


@pytest.mark.parametrize(
    "limit", [0, joins.MAX_BROADCAST_BYTES], ids=["salted", "broadcast"]
)
def test_lookup_join_matches_standard_join(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(900).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, nullif(id % 20, 7))")
    )
    lookup = spark.range(-5, 15).selectExpr("id AS key", "-id AS value")
    joined = joins.lookup_join(df, lookup, ["key"], ["id"], "left")
    assert_rows(joined, collect_rows(df.join(lookup, "key", "left")))


@pytest.mark.parametrize("chunk", [100, 100_000])
def test_connected_components_of_long_chain_star_and_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(components, "_EDGES_PER_CHUNK", chunk)
    groups = [
        range(0, 2000),
        range(2000, 3000),
        *[range(n, n + 2) for n in range(3000, 3100, 2)],
    ]
    edges = [(2500, leaf) for leaf in groups[1]]
    edges += [
        edge for group in (groups[0], *groups[2:]) for edge in itertools.pairwise(group)
    ]
    with using(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        actual = collect_rows(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
    vertices_by_component = {}
    for vertex, component in sorted(actual):
        vertices_by_component.setdefault(component, []).append(vertex)
    assert list(vertices_by_component.values()) == [list(group) for group in groups]


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_are_exact_with_oversized_baskets(spark, min_baskets):
    rng = random.Random(0)
    sizes = [120, 90, 90, 40, 20, 9, 8, *rng.choices(range(1, 6), k=200)]
    baskets = [sorted(rng.sample(range(130), size)) for size in sizes]
    counts = Counter(
        pair for items in baskets for pair in itertools.combinations(items, 2)
    )
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    grouped_baskets = Baskets(
        spark.createDataFrame(rows + rows[-1:] * 2000, "basket int, item int"), 8
    )
    assert grouped_baskets.count == len(baskets)
    actual = grouped_baskets.frequent_pairs(min_baskets)
    assert_rows(actual, [(*pair, n) for pair, n in counts.items() if n >= min_baskets])


def test_frequent_itemsets_are_exact_when_one_basket_contains_all_items(spark):
    rng = random.Random(0)
    baskets = [sorted(rng.sample(range(3000), 5)) for _ in range(3000)]
    baskets += [sorted(rng.sample(range(9), rng.randrange(1, 7))) for _ in range(60)]
    counts = Counter(
        subset
        for items in baskets
        for size in range(2, len(items) + 1)
        for subset in itertools.combinations(items, size)
    )
    rows = [
        (n, item) for n, items in enumerate([*baskets, range(3000)]) for item in items
    ]
    actual = Baskets(spark.createDataFrame(rows, "basket int, item int")).frequent_sets(
        3
    )
    assert_rows(
        actual, [(list(subset), n + 1) for subset, n in counts.items() if n + 1 >= 3]
    )


def test_routing_matches_sequential_rule_evaluation(spark, awkward_dir, monkeypatch):
    rng = random.Random(3)
    departments = [None, "coffee", "COFFEE", "toys", "", "Electronics"]
    thresholds = [math.nan, math.inf, 1e9, 6.25, 5.0, 5.0, 0.0, -0.0, -math.inf, None]
    rule_rows = [
        samples.make_row(
            "route_rules",
            3 * index + rng.randrange(3) + 100 * n,
            name,
            threshold,
            f"t{index}",
        )
        for n, name in enumerate(reversed(departments))
        for index, threshold in enumerate(thresholds)
        if name is None or rng.random() < 0.5
    ]
    rules = samples.create_dataframe(spark, "route_rules", rule_rows)
    purchases = get_masked_purchases(read_purchases(spark, awkward_dir))

    def matches_rule(rule, row):
        rule_dept = rule["department"]
        threshold = rule["price_above"]
        row_dept = row["department"]
        dept_matches = rule_dept is None or (
            row_dept is not None and row_dept.lower() == rule_dept.lower()
        )
        return dept_matches and (threshold is None or row["price"] > threshold)

    expected = [
        (
            row["record_id"],
            min(rule["rule_id"] for rule in rule_rows if matches_rule(rule, row)),
        )
        for row in samples.edge_case_purchases()
        if row["card_number"] is not None
    ]
    for limit in (joins.MAX_BROADCAST_BYTES, 0):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
        routed = routing.route_by_rules(purchases, rules)
        assert_rows(routed.select("record_id", "rule_id"), expected)


def test_replicated_rows_are_numbered_across_chunks(spark):
    replicated = replicate_rows(spark.range(1, 9), F.col("id"), "number", chunk=3)
    assert_rows(
        replicated, [(count, n + 1) for count in range(1, 9) for n in range(count)]
    )


def test_use_all_cores_repartitions_only_large_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    large_df = spark.range(10**6, numPartitions=cores)
    small_df = spark.range(10, numPartitions=1)
    assert use_all_cores(large_df) is large_df and use_all_cores(small_df) is small_df
    assert use_all_cores(large_df.coalesce(1)).rdd.getNumPartitions() == cores
