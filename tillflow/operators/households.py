"""Resolve households as connected components of customers who share cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.cards import card_digest
from tillflow.scale.components import connected_components
from tillflow.scale.joins import with_group_aggregates
from tillflow.session import checkpoint


def resolve_households(purchases: DataFrame) -> DataFrame:
    """Return each customer with their household's ID (its lowest customer ID), size and card count.

    The user with the lowest customer ID is treated as a card's owner. Every other user is linked
    to the owner, so a card with n users produces n - 1 edges between customers.
    """
    customer_id = F.col("customer_id")
    customer_cards = checkpoint(
        purchases.where(customer_id != "")
        .select(customer_id, card_digest("card_number").alias("card"))
        .distinct()
    )
    with_owner = with_group_aggregates(
        customer_cards.dropna(), ["card"], ["customer_id"], owner=F.min(customer_id)
    )
    components = connected_components(
        with_owner.select(customer_id.alias("a"), F.col("owner").alias("b"))
    )
    customers = (
        with_owner.unionByName(
            customer_cards.where(F.isnull("card")), allowMissingColumns=True
        )
        .groupBy(customer_id)
        .agg(F.count_if(customer_id == F.col("owner")).alias("own_cards"))
        .join(components.toDF("customer_id", "component"), "customer_id", "left")
        .withColumn("component", F.coalesce("component", customer_id))
    )
    return with_group_aggregates(
        checkpoint(customers),
        ["component"],
        ["customer_id"],
        household_id=F.min(customer_id),
        household_size=F.count("*"),
        household_cards=F.sum("own_cards"),
    ).select("customer_id", "household_id", "household_size", "household_cards")
