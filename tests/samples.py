"""Test data builders. All names, card numbers and corrupted payloads are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import PURCHASE, TABLES

NOON = dt.datetime(2024, 3, 7, 12, tzinfo=dt.UTC)
NOON_MILLIS = 1_709_812_800_000
# This and every other card number below is synthetic.
CARD = "0000-1111-2222-3333"
MASKED_CARD = "xxxx-xxxx-xxxx-3333"

_PURCHASE = {
    "first_name": "Ila",
    "last_name": "Voss",
    "customer_id": "c1",
    "card_number": CARD,
    "item_purchased": "House Blend",
    "department": "Coffee",
    "employee_id": "7",
    "quantity": 2,
    "price": 6.25,
    "purchase_date": NOON,
    "zip_code": "01234",
    "store_id": "s1",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def noon_plus(**offset: float) -> dt.datetime:
    """Return a timestamp offset from ``NOON``, e.g. ``noon_plus(minutes=5)``."""
    return NOON + dt.timedelta(**offset)


def make_purchase(record_id: int, **overrides: object) -> dict:
    """Build a default purchase record with optional column overrides."""
    return {
        "record_id": record_id,
        "arrived_at": NOON,
        "msg_key": "k",
        **_PURCHASE,
        **overrides,
    }


def make_payload(**overrides: object) -> bytes:
    """Serialize the default purchase as a JSON payload with optional field overrides."""
    fields = {field.wire_name: _PURCHASE[field.column] for field in PURCHASE.fields}
    return json.dumps({**fields, "purchaseDate": NOON_MILLIS, **overrides}).encode()


def make_message(offset: int, payload: bytes | None, **overrides: object) -> dict:
    """Build a message for the input topic."""
    metadata = {"msg_partition": 0, "msg_offset": offset, "arrived_at": NOON}
    return {**metadata, "msg_key": b"k", "msg_value": payload, **overrides}


def make_row(table: str, *values: object) -> dict:
    """Build an input table row from values given in column order."""
    return dict(zip(_to_arrow_table(table, []).column_names, values, strict=True))


def _to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    columns = (column.split() for column in TABLES[table].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    )


def create_dataframe(
    spark: SparkSession, table: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame from rows using an input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def add_file(data_dir: Path, table: str, rows: Sequence[dict]) -> None:
    """Append rows to an input table as a new Parquet file, simulating a producer."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


_EDGE_CASE_VALUES = {
    "msg_key": ["k", "", None, "ключ"],
    "first_name": ["Ila", "ila", None, "null", "", "Zoë", "Zoë", "b,c"],
    "last_name": ["Voss", None, "a", "a,b", "\U0001f600", "￮"],
    "customer_id": ["c1", "C1", "c1 ", "c2", "", None, "\U0001f600", "￮"],
    "card_number": [
        *[
            CARD,
            "0000 1111 2222 3333",
            "0000111122224",
            "000011112222",
            "1-2-3-0000111122225555",
        ],
        *[
            "",
            None,
            "7-8-9-",
            "7---6",
            "7-8-9--6",
            "----",
            "-1-2-3",
            "1–2–3–4",
            MASKED_CARD,
        ],
    ],
    "item_purchased": [
        *[
            "House Blend",
            "house blend",
            "Mug",
            "Lamp",
            "",
            None,
            'a "b"\n\\ ?',
            "\U0001f600",
        ],
        *["￮", "note 0000 1111 2222 3 and " + "4-" * 6000],
    ],
    "department": [
        "Coffee",
        "COFFEE",
        "electronics",
        " coffee",
        "cofee",
        "Toys",
        "",
        None,
    ],
    "employee_id": ["50", "50", "050", " 50", "５０", "7", "e9", "E9", "", None],
    "quantity": [1, 1, 2, 3, -1, 0, 2**31 - 1, -(2**31)],
    "price": [
        6.25,
        0.99,
        5.0,
        5.01,
        0.0,
        -0.0,
        -3.9,
        4e-4,
        7.25e11,
        math.nan,
        math.inf,
        -math.inf,
    ],
    "zip_code": ["01234", "1234", "", None],
    "store_id": ["s1", "s2", "S1", "", None],
}


def edge_case_purchases(count: int = 900, seed: int = 0) -> list[dict]:
    """Generate edge-case purchases. A third share one customer, and many are duplicates."""
    rng = random.Random(seed)
    day_offsets = [0, 0, 0, 0.5, 1, 24.5, -40, -19789.5, 5900]
    minute_offsets = [0, 0, 1, 10, 20, 30, 50, 60, 90, 121, 360]
    rows = []
    for record_id in rng.sample(range(-count, count), count):
        fields = {
            name: rng.choice(values) for name, values in _EDGE_CASE_VALUES.items()
        }
        if rng.random() < 1 / 3:
            override_cols = rng.sample(
                ["item_purchased", "department", "employee_id", "store_id"], 2
            )
            fields = {name: fields[name] for name in override_cols}
        event_time = noon_plus(
            days=rng.choice(day_offsets),
            minutes=rng.choice(minute_offsets),
            microseconds=rng.choice([0, 0, 0, 0, 1, -1, 1500]),
        )
        delay = dt.timedelta(
            hours=rng.choice([0, 1, 24, 30, -2]), microseconds=rng.randrange(2)
        )
        purchase_date = None if rng.random() < 0.05 else event_time
        rows.append(
            make_purchase(
                record_id,
                arrived_at=event_time + delay,
                purchase_date=purchase_date,
                **fields,
            )
        )
    rows += rng.sample(rows, count // 10) + [make_purchase(2**40)] * (count // 3)
    rng.shuffle(rows)
    return rows


def edge_case_payload(rng: random.Random) -> bytes | None:
    """Generate an edge-case payload that is occasionally malformed."""
    if rng.random() < 0.1:
        # Intentionally malformed payloads.
        malformed = [
            make_payload()[:-9],
            make_payload(quantity=2**31),
            make_payload(price="cheap"),
            b'{"a":"\xe9"}',
        ]
        return rng.choice(
            [None, b"", b" ", b"[1]", b"null", b"{}", b"{'price':1}", *malformed]
        )
    wire_names = {field.column: field.wire_name for field in PURCHASE.fields}
    choices = {
        wire_names[c]: values
        for c, values in _EDGE_CASE_VALUES.items()
        if c in wire_names
    }
    choices.update(
        employeeId=["50", 50, "050", "7", None],
        zipCode=["01234", 1234, None, True, {"plus": [4]}, "[1]"],
        quantity=[1, 2, "3", -2.7, "", None, 2**31 - 1],
        price=[6.25, "6.25", 5, 0.5, "", None, "NaN", "Infinity", "-Infinity", 1e12],
        purchaseDate=[
            *[NOON_MILLIS, "2024", -1, "", None, "Mar 7, 2024 4:05:09 PM"],
            *[
                "2024-03-07T16:05:09.120Z",
                "2024-03-10T02:30:00",
                "2024-03-07T16:05:09+05:30",
            ],
        ],
    )
    extra_fields = rng.choice(
        [{}, {}, {}, {"Price": 1}, {"till": {"price": None}, "é": []}]
    )
    return make_payload(
        **{name: rng.choice(values) for name, values in choices.items()}, **extra_fields
    )


def edge_case_messages(count: int = 600, seed: int = 0) -> list[dict]:
    """Generate messages with offset gaps, out-of-order timestamps and duplicate payloads."""
    rng = random.Random(seed)
    payloads = [edge_case_payload(rng) for _ in range(count // 2)]
    return [
        make_message(
            offset,
            rng.choice(payloads),
            msg_partition=rng.choice([0, 0, 0, 0, 1, 7]),
            arrived_at=noon_plus(hours=rng.randrange(-40, 40)),
            msg_key=rng.choice([b"k", b"k", b"", None, "ключ".encode()]),
        )
        for offset in rng.sample(range(2**32 - count, 2**32 + count // 4), count)
    ] + [
        make_message(5, make_payload(), msg_partition=9, msg_key=None),
        make_message(0, None, msg_partition=11),
    ]


def edge_case_tables() -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(0)
    purchases = edge_case_purchases()
    messages = edge_case_messages()
    partition_offsets = [(m["msg_partition"], m["msg_offset"]) for m in messages] + [
        (99, 1)
    ]
    values_by_table = {
        "reward_balances": [
            (1, noon_plus(days=-9), "Voss,Ila", 1.0, 5, 1),
            (3, noon_plus(days=-8), "Voss,Ila", 1.0, 2**31 - 1, 1),
            (3, noon_plus(days=-8), "Voss,Ila", 1.0, 2**31 - 1, 1),
            (2, noon_plus(days=-8), "Voss,Ila", 1.0, 7, 1),
            (4, noon_plus(days=-8), "null,null", math.nan, -4, 0),
            (5, noon_plus(days=-8), "No,Purchases", 2.0, 0, 2),
        ],
        "security_records": [
            *[
                (NOON, "50", "House Blend"),
                (NOON, "50", "House Blend"),
                (NOON, "50", None),
            ],
            *[(noon_plus(days=-300), "7", "Mug"), (noon_plus(days=-300), "50", "")],
        ],
        "message_repairs": [
            (
                n,
                *rng.choice(partition_offsets),
                noon_plus(days=rng.randrange(3)),
                edge_case_payload(rng),
            )
            for n in range(900)
        ],
        "purchase_reviews": [
            (
                n,
                rng.choice(purchases)["record_id"],
                noon_plus(days=n % 3),
                rng.choice([True, False, None]),
            )
            for n in range(400)
        ],
        "route_rules": [
            (5, "toys", math.nan, "never"),
            (10, "COFFEE", 5.0, "dear/coffee"),
            (20, None, 1000.0, "007"),
            (30, "coffee", None, "coffee"),
            (40, "", None, ""),
            (50, "Electronics", -0.0, "Coffee"),
            (60, "coffee", None, "never"),
        ],
        "watched_employees": [
            (4, "50", None, None),
            (3, "50", NOON, noon_plus(minutes=30)),
            (2, "e9", None, noon_plus(days=1)),
            (1, "7", noon_plus(days=1), NOON),
            (5, "", noon_plus(minutes=10), None),
        ],
    }
    other_tables = {
        name: [make_row(name, *v) for v in rows]
        for name, rows in values_by_table.items()
    }
    return {"purchase_records": purchases, "txn_messages": messages, **other_tables}


def generate_training_data(customers: int = 500) -> tuple[list[dict], list[dict]]:
    """Generate purchases and reviews with patterns the models can learn.

    Each customer favours one department, shops more at weekends and may churn. Item names are
    predictive of the department, and refunds are usually labelled suspicious.
    """
    rng = random.Random(0)
    item_by_department = {
        "Coffee": "Blend",
        "Electronics": "Cable",
        "Toys": "Kite",
        "Garden": "Rake",
    }
    first_monday = dt.datetime(2023, 11, 6, 12, tzinfo=dt.UTC)
    purchases, reviews = [], []
    for customer in range(customers):
        purchase_rate = rng.choice([0.05, 0.1, 0.3])
        active_days = rng.choice([168, rng.randrange(168)])
        weighted_departments = [rng.choice(list(item_by_department))] * 20 + list(
            item_by_department
        )
        for day in range(active_days):
            if rng.random() > purchase_rate * (2 if day % 7 > 4 else 1):
                continue
            record_id = 10_000 + len(purchases)
            date = first_monday + dt.timedelta(day)
            department = rng.choice(weighted_departments)
            is_refund = rng.random() < 0.1
            purchases.append(
                make_purchase(
                    record_id,
                    arrived_at=date,
                    purchase_date=date,
                    customer_id=f"regular{customer}",
                    last_name=f"Regular{customer}",
                    zip_code=str(customer % 20),
                    department=department,
                    item_purchased=f"{item_by_department[department]} {rng.randrange(60)}",
                    quantity=-1 if is_refund else 2,
                )
            )
            is_suspicious = rng.random() < (0.8 if is_refund else 0.02)
            reviews.append(
                make_row("purchase_reviews", record_id, record_id, date, is_suspicious)
            )
    return purchases, reviews[::3]
