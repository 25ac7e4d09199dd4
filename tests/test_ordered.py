"""Tests that sliced window functions match native windows and spread skewed keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_rows, get_physical_plan, collect_rows
from tillflow.scale import ordered
from tillflow.session import using


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys (one null) and mostly tied or null ``time`` values."""
    rng = random.Random(0)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"cold{rng.randrange(300)}"]),
            rng.choice([500, 500, None, rng.randrange(1000), rng.randrange(1000)]),
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for row_id in range(6000)
    ]
    return spark.createDataFrame(
        rows, "id int, key string, time bigint, value int"
    ).cache()


@pytest.mark.parametrize("sampled", ["true", "false"])
def test_running_aggregates_treat_tied_rows_as_peers(skewed, sampled):
    value, zero = F.col("value"), F.lit(0)
    window = Window.partitionBy("key").orderBy("time")
    expected = skewed.select(
        "*",
        F.coalesce(F.sum(value).over(window), zero),
        F.min(value * F.col("id")).over(window),
        F.max(value * F.col("id")).over(window),
        F.max("time").over(window.rangeBetween(Window.unboundedPreceding, -1)),
        F.coalesce(F.sum(value).over(Window.partitionBy("key")), zero),
    )
    actual = ordered.SlicedWindow(skewed.where(sampled), ["key"], ["time"]).scan(
        skewed,
        total=ordered.running_sum(value),
        least=ordered.running_min(value * F.col("id")),
        greatest=ordered.running_max(value * F.col("id")),
        before=ordered.exclusive_running_max(F.col("time")),
        whole=ordered.group_sum(value),
    )
    assert_rows(actual, collect_rows(expected))


@pytest.mark.parametrize("sampled", ["true", "false", "time > 900", "key is null"])
def test_lag_and_lead_are_independent_of_sample(skewed, sampled):
    df = skewed.where("id % 3 > 0")
    window = Window.partitionBy("key").orderBy("time", "id")
    row = F.struct("value")
    actual = ordered.SlicedWindow(skewed.where(sampled), ["key"], ["time", "id"]).scan(
        df, before=ordered.lag_row("value"), after=ordered.lead_row("value")
    )
    assert_rows(
        actual,
        collect_rows(df.select("*", F.lag(row).over(window), F.lead(row).over(window))),
    )


def test_hot_keys_and_large_ties_are_spread_across_partitions(spark, skewed):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with using(spark, settings):
        sliced_window = ordered.SlicedWindow(skewed, ["key"], ["time"])
        result = sliced_window.scan(skewed, total=ordered.running_sum(F.col("value")))
        rows = collect_rows(result.select(F.spark_partition_id(), "total"))
    partition_sizes = Counter(partition_id for partition_id, _ in rows)
    assert max(partition_sizes.values()) < partition_sizes.total() / 12


def test_uniform_keys_use_native_window(spark):
    df = spark.range(10_000).withColumn("key", F.col("id") % 1000)
    result = ordered.SlicedWindow(df, ["key"], ["id"]).scan(
        df, before=ordered.lag_row("id")
    )
    assert "Join" not in get_physical_plan(result)


def test_percentiles_are_exact(skewed):
    df = skewed.dropna(subset="time")
    times = {}
    for _, key, time, _ in sorted(collect_rows(df), key=lambda row: row[2]):
        times.setdefault(key, []).append(time)
    percentiles = (1, 50, 99, 100)
    actual = (
        ordered.SlicedWindow(df, ["key"], ["time"])
        .ranks(df)
        .groupBy("key")
        .agg(
            *[
                ordered.exact_percentile("time", percentile)
                for percentile in percentiles
            ]
        )
    )
    expected = [
        (k, *[t[(len(t) * p + 99) // 100 - 1] for p in percentiles])
        for k, t in times.items()
    ]
    assert_rows(actual, expected)
