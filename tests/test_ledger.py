"""Tests that the sales ledger is the same regardless of how its input is split into loads."""

import math
from collections import defaultdict

import pytest

from tests import plain, samples
from tests.comparison import assert_rows, collect_rows
from tests.failures import failing_write
from tests.samples import CARD, NOON, make_message, make_payload
from tillflow.plans.ledger import SalesLedger, sales_ledger_load


def is_accepted_payload(value):
    return (plain.decode(value) or {}).get("card_number") is not None


def reference_daily_totals(messages, repairs):
    sorted_repairs = sorted(repairs, key=lambda r: (r["repaired_at"], r["repair_id"]))
    latest_repairs = {
        (r["msg_partition"], r["msg_offset"]): r["msg_value"] for r in sorted_repairs
    }
    entries = defaultdict(list)
    entries_by_store_day = defaultdict(list)
    for message in messages:
        needs_repair = not is_accepted_payload(message["msg_value"])
        message_id = message["msg_partition"], message["msg_offset"]
        if is_accepted_payload(
            value := (
                latest_repairs.get(message_id) if needs_repair else message["msg_value"]
            )
        ):
            entries[message["msg_key"], value].append(needs_repair)
    for (_, value), repair_flags in entries.items():
        sale = plain.decode(value)
        day = (
            sale["purchase_date"]
            and sale["purchase_date"].astimezone(NOON.tzinfo).date()
        )
        entries_by_store_day[sale["store_id"], day].append((sale, repair_flags))

    def compute_totals(group):
        amounts = list(
            filter(
                math.isfinite, (sale["price"] * sale["quantity"] for sale, _ in group)
            )
        )
        return (
            len(group),
            sum(all(repair_flags) for _, repair_flags in group),
            sum(len(repair_flags) - 1 for _, repair_flags in group),
            len({sale["customer_id"] for sale, _ in group} - {None}),
            pytest.approx(sum(amount for amount in amounts if amount > 0)),
            pytest.approx(sum(amount for amount in amounts if amount < 0)),
        )

    return {key: compute_totals(group) for key, group in entries_by_store_day.items()}


def assert_daily_totals(result, messages, repairs):
    rows = collect_rows(result)
    expected = reference_daily_totals(messages, repairs)
    assert {row[:2]: row[2:] for row in rows} == expected and len(rows) == len(expected)


@pytest.fixture
def ledger(spark, tmp_path):
    return SalesLedger(spark, str(tmp_path))


@pytest.fixture
def load(spark, ledger):
    return lambda messages, repairs: ledger.load(
        samples.create_dataframe(spark, "txn_messages", messages),
        samples.create_dataframe(spark, "message_repairs", repairs),
    )


def test_single_load_matches_python_reference(spark, awkward_dir):
    tables = samples.edge_case_tables()
    result = sales_ledger_load(spark, awkward_dir)
    assert_daily_totals(result, tables["txn_messages"], tables["message_repairs"])


def test_overlapping_and_failed_loads_do_not_double_count(ledger, load):
    tables = samples.edge_case_tables()
    messages = tables["txn_messages"]
    repairs = tables["message_repairs"]
    load(messages[:400], repairs[:300])
    with failing_write("/entries/"):
        load(messages[300:], repairs[300:600])
    load(messages[:50], repairs[500:])
    assert_daily_totals(ledger.days.read(), messages, repairs)
    assert CARD not in str(collect_rows(ledger.entries.read()))


def test_later_repair_retracts_entry_from_earlier_repair(ledger, load):
    load(
        [make_message(5, b"")],
        [samples.make_row("message_repairs", 1, 0, 5, NOON, make_payload())],
    )
    assert_rows(ledger.days.read(), [("s1", NOON.date(), 1, 1, 0, 1, 12.5, 0.0)])
    assert_rows(ledger.quarantine.read(), [])

    load(
        [make_message(6, b"[]")],
        [samples.make_row("message_repairs", 2, 0, 5, NOON, None)],
    )
    assert_rows(ledger.days.read(), [])
    assert_rows(
        ledger.quarantine.read().select(
            "msg_offset", "msg_value", "reasons", "repair_id"
        ),
        [(5, b"", ["null_value"], 2), (6, b"[]", ["malformed_json"], None)],
    )

    ledger.quarantine.versions.switch(ledger.quarantine.versions.manifest(), [])
    with pytest.raises(RuntimeError, match="2 messages"):
        ledger.check()
