"""Recommend items to each customer based on what similar customers buy.

Customers are clustered by purchase history. The full catalogue is ranked per cluster, and each
customer gets the top-ranked items they have not bought. This avoids comparing customers pairwise
or scoring every customer against every item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import utc_midnight
from tillflow.models.fitting import with_clusters
from tillflow.scale import ordered
from tillflow.scale.groups import get_top_n_per_key
from tillflow.scale.joins import lookup_join
from tillflow.scale.partitions import replicate_rows
from tillflow.session import checkpoint
from tillflow.sources.tables import read_purchases

CUTOFF = dt.date(2024, 3, 25)
MIN_CUSTOMERS = 3
# Maximum size of a customer's feature vector. In a larger catalogue, items share hash buckets.
MAX_SLOTS = 2**18
_SLOTS_PER_ITEM = 8
TASTES = 20
# Smooth each cluster's ranking with this many pseudo-purchases from the chain-wide distribution.
PRIOR_PURCHASES = 300
_NO_CLUSTER = TASTES


def _cluster_customers(customer_items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Assign a cluster (``taste``) to each customer who has bought a catalogue item.

    Feature hashing into a sparse vector covers every item without collecting a vocabulary.
    """
    num_features = min(MAX_SLOTS, _SLOTS_PER_ITEM * catalogue.count())
    if not num_features:
        return customer_items.select(
            "customer_id", F.lit(_NO_CLUSTER).alias("taste")
        ).distinct()
    item_sets = (
        lookup_join(
            customer_items, catalogue.select("item"), ["item"], ["customer_id"]
        ).groupBy("customer_id")
        # Hash items before collecting them to bound the row size, even for the walk-in account.
        .agg(F.collect_set(F.pmod(F.hash("item"), F.lit(4 * MAX_SLOTS))).alias("items"))
    )
    hashing_tf = HashingTF(
        inputCol="items", outputCol="bought", numFeatures=num_features, binary=True
    )
    hashed = hashing_tf.transform(item_sets)
    weighted = (
        IDF(inputCol="bought", outputCol="weighted").fit(hashed).transform(hashed)
    )
    points = Normalizer(inputCol="weighted", outputCol="features").transform(weighted)
    return with_clusters(
        points.select("customer_id", "features"),
        "customer_id",
        TASTES,
        "taste",
        starts=1,
    ).select("customer_id", "taste")


def _rank_items_by_cluster(
    customer_items: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return each item's ``rank`` and ``score`` (smoothed share of purchases) per cluster."""
    chain_share = F.col("customers") / catalogue.agg(F.sum("customers")).scalar()
    prior = catalogue.withColumn("weight", chain_share * PRIOR_PURCHASES).select(
        F.explode(F.sequence(F.lit(0), F.lit(_NO_CLUSTER))).alias("taste"),
        "item",
        "weight",
    )
    item_counts = customer_items.groupBy("taste", "item").agg(
        F.count("*").alias("bought")
    )
    weight = F.col("weight") + F.coalesce("bought", F.lit(0))
    items = checkpoint(
        prior.join(item_counts, ["taste", "item"], "left").withColumn("lack", -weight)
    )
    ranked = ordered.SlicedWindow(items, ["taste"], ["lack", "item"]).scan(
        items,
        rank=ordered.running_sum(F.lit(1)),
        all_bought=ordered.group_sum(F.col("bought")),
    )
    score = weight / (F.col("all_bought") + PRIOR_PURCHASES)
    return ranked.select("taste", "item", "rank", score.alias("score"))


def recommend_items(
    purchases: DataFrame, cutoff: dt.date = CUTOFF, top_n: int = 10
) -> DataFrame:
    """Recommend up to ``top_n`` new items to each customer with a purchase before the cutoff."""
    is_past_sale = (F.col("quantity") > 0) & (
        F.col("arrived_at") < utc_midnight(F.lit(cutoff))
    )
    history = checkpoint(
        purchases.where(is_past_sale)
        .select("customer_id", F.col("item_purchased").alias("item"))
        .dropna()
        .distinct()
    )
    catalogue = checkpoint(
        history.groupBy("item")
        .agg(F.count("*").alias("customers"))
        .where(F.col("customers") >= MIN_CUSTOMERS)
    )
    customers = checkpoint(
        history.groupBy("customer_id")
        .agg(F.count("*").alias("items"))
        .join(_cluster_customers(history, catalogue), "customer_id", "left")
        .fillna({"taste": _NO_CLUSTER})
    )
    customer_items = lookup_join(
        history, customers.drop("items"), ["customer_id"], ["item"]
    )
    rankings = checkpoint(_rank_items_by_cluster(customer_items, catalogue))

    # For a customer who has bought k items, only the first k + top_n ranks need to be considered.
    purchased_ranks = lookup_join(
        customer_items, rankings.drop("score"), ["taste", "item"], ["customer_id"]
    )
    candidates = replicate_rows(customers, F.col("items") + top_n, "rank").drop("items")
    unpurchased = candidates.join(purchased_ranks, ["customer_id", "rank"], "left_anti")
    top_ranks = get_top_n_per_key(unpurchased, ["customer_id"], ["rank"], top_n)
    return lookup_join(top_ranks, rankings, ["taste", "rank"], ["customer_id"]).select(
        "customer_id", "place", "item", "score"
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Recommend ten items that each customer has not bought, as offers for the reward programme.

    Uses only sales that arrived before the cutoff. An item is eligible only if at least three
    customers bought it.
    """
    return recommend_items(read_purchases(spark, data_dir), cutoff)
