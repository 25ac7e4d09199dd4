"""The application's dataflow: mask each purchase and derive six outputs from it.

All transformations are stateless, require no shuffle, and support batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import money, rules
from tillflow.functions.cards import masked_card
from tillflow.schemas import (
    MASKED_PURCHASE,
    PATTERN,
    PUBLISHED_REWARD,
    SECURITY_ENTRY,
    Layout,
)


class Output(NamedTuple):
    """An output's filter predicate on masked purchases, record layout and key column."""

    takes: Callable[[], Column]
    layout: Layout
    key: str | None


OUTPUTS = {
    "patterns": Output(lambda: F.lit(True), PATTERN, "msg_key"),
    "rewards": Output(lambda: F.lit(True), PUBLISHED_REWARD, "msg_key"),
    "purchases": Output(
        lambda: rules.passes_price_threshold() & rules.has_date(),
        MASKED_PURCHASE,
        "time_key",
    ),
    **{
        name: Output(partial(rules.in_department, name), MASKED_PURCHASE, "msg_key")
        for name in rules.BRANCHES
    },
    "security": Output(
        lambda: rules.is_watched_employee() & rules.has_date(), SECURITY_ENTRY, None
    ),
}
# Outputs with a key are topics; the security output is a table.
TOPICS = tuple(name for name, output in OUTPUTS.items() if output.key)


def mask_cards(purchases: DataFrame) -> DataFrame:
    """Replace ``card_number`` with ``masked_card``."""
    return purchases.withColumn(
        "card_number", masked_card("card_number")
    ).withColumnRenamed("card_number", "masked_card")


def get_masked_purchases(purchases: DataFrame) -> DataFrame:
    """Mask card numbers and drop purchases without a card, which are excluded from all outputs."""
    return mask_cards(purchases.where(rules.has_card()))


def with_derived_fields(masked: DataFrame) -> DataFrame:
    """Add the pattern columns, reward columns and ``time_key``.

    Each reward record covers a single purchase here, so its total equals its current points.
    """
    amount = money.line_amount()
    points = money.points(amount)
    return masked.withColumns(
        {
            "item": F.col("item_purchased"),
            "amount": amount,
            "reward_id": rules.reward_id(),
            "purchase_total": amount,
            "total_reward_points": points,
            "current_reward_points": points,
            "days_from_last_purchase": F.lit(0),
            "time_key": F.unix_millis("purchase_date"),
        }
    )


def select_output_records(
    masked: DataFrame, name: str, *keep_cols: Column | str
) -> DataFrame:
    """Return the named output's typed rows: ``keep_cols``, its key, if any, and its fields."""
    output = OUTPUTS[name]
    key_cols = [output.key] if output.key else []
    return with_derived_fields(masked.where(output.takes())).select(
        *keep_cols, *key_cols, *output.layout.columns
    )


def fan_out(masked: DataFrame, topics: Collection[str] = TOPICS) -> DataFrame:
    """Explode each purchase into one row per matching ``topic`` in a single pass over the input."""
    matched_topics = F.array(*[F.when(OUTPUTS[name].takes(), name) for name in topics])
    return with_derived_fields(
        masked.withColumn("topic", F.explode(matched_topics)).where(
            F.isnotnull("topic")
        )
    )
