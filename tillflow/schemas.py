"""Schemas for the input tables and the JSON-serialized records."""

from __future__ import annotations

from typing import NamedTuple


class Field(NamedTuple):
    """A record field: its column name, serialized name (JSON and console) and data type."""

    column: str
    wire_name: str
    kind: str = "string"


class Layout(NamedTuple):
    """A record type. Its field order applies to decoding, encoding and console output."""

    title: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.column} {field.kind}" for field in self.fields)


def _build_purchase_layout(card_column: str) -> Layout:
    return Layout(
        "Purchase",
        (
            Field("first_name", "firstName"),
            Field("last_name", "lastName"),
            Field("customer_id", "customerId"),
            Field(card_column, "creditCardNumber"),
            Field("item_purchased", "itemPurchased"),
            Field("department", "department"),
            Field("employee_id", "employeeId"),
            Field("quantity", "quantity", "int"),
            Field("price", "price", "double"),
            Field("purchase_date", "purchaseDate", "timestamp"),
            Field("zip_code", "zipCode"),
            Field("store_id", "storeId"),
        ),
    )


# These record and field names are part of the contract with producers and consumers.
PURCHASE = _build_purchase_layout("card_number")
MASKED_PURCHASE = _build_purchase_layout("masked_card")
PATTERN = Layout(
    "PurchasePattern",
    (
        Field("zip_code", "zipCode"),
        Field("item", "item"),
        Field("purchase_date", "date", "timestamp"),
        Field("amount", "amount", "double"),
    ),
)
REWARD = Layout(
    "RewardAccumulator",
    (
        Field("reward_id", "customerId"),
        Field("purchase_total", "purchaseTotal", "double"),
        Field("total_reward_points", "totalRewardPoints", "int"),
        Field("current_reward_points", "currentRewardPoints", "int"),
        Field("days_from_last_purchase", "daysFromLastPurchase", "int"),
    ),
)
# The rewards topic omits days_from_last_purchase.
PUBLISHED_REWARD = Layout(REWARD.title, REWARD.fields[:-1])
SECURITY_ENTRY = Layout(
    "SecurityEntry",
    (
        Field("purchase_date", "purchaseDate", "timestamp"),
        Field("employee_id", "employeeId"),
        Field("item_purchased", "itemPurchased"),
    ),
)

MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_ID_SCHEMA = "msg_partition bigint, msg_offset bigint"

TABLES = {
    "txn_messages": f"{MESSAGE_ID_SCHEMA}, arrived_at timestamp, msg_key binary, msg_value binary",
    "purchase_records": (
        f"record_id bigint, arrived_at timestamp, msg_key string, {PURCHASE.schema}"
    ),
    "reward_balances": (
        "snapshot_id bigint, saved_at timestamp, reward_id string, purchase_total double, "
        "total_reward_points int, current_reward_points int"
    ),
    "security_records": SECURITY_ENTRY.schema,
    "message_repairs": (
        f"repair_id bigint, {MESSAGE_ID_SCHEMA}, repaired_at timestamp, msg_value binary"
    ),
    "purchase_reviews": (
        "review_id bigint, record_id bigint, reviewed_at timestamp, suspicious boolean"
    ),
    "route_rules": "rule_id bigint, department string, price_above double, topic string",
    "watched_employees": (
        "watch_id bigint, employee_id string, watch_from timestamp, watch_until timestamp"
    ),
}
