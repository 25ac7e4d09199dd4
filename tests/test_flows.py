"""Tests for user-defined mappers, predicates and actions on the masked purchase flow."""

import json
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import plain, samples
from tests.comparison import assert_rows, collect_rows
from tests.failures import failing_write
from tests.samples import MASKED_CARD, make_purchase
from tillflow.sinks.tables import Table
from tillflow.sources.tables import read_table, stream_table
from tillflow.streaming.flows import Flow, run_flows, user_flow_publish_stream


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_flow_output_matches_in_batch_and_streaming(spark, tmp_path, read):
    rows = [
        make_purchase(1, price=900.0),
        make_purchase(2),
        make_purchase(3, price=0.5),
    ]
    samples.add_file(
        tmp_path, "purchase_records", [*rows, make_purchase(4, card_number=None)]
    )
    price = F.col("price")
    flow = Flow().select_key(F.concat("key", "store_id")).map_values(price=price * 2)
    branches = flow.branch(dear=price > 100, fair=price > 10)
    schema = "record_id bigint, key string, price double"
    tables = {name: Table(spark, f"{tmp_path}/{name}", schema) for name in branches}

    def write_masked_card(record):
        Path(tmp_path, f"{record.record_id}.note").write_text(record.masked_card)

    sinks = [branches[name].to(table.append) for name, table in tables.items()]
    purchases = read(spark, str(tmp_path), "purchase_records")
    run_flows(purchases, [*sinks, flow.for_each(write_masked_card)], str(tmp_path))

    assert_rows(tables["dear"].read(), [(1, "ks1", 1800.0)])
    assert_rows(tables["fair"].read(), [(2, "ks1", 12.5)])
    written_cards = {file.stem: file.read_text() for file in tmp_path.glob("*.note")}
    assert written_cards == dict.fromkeys("123", MASKED_CARD)


def test_topic_and_print_sinks_serialize_records(spark, printed):
    edge_case_row = make_purchase(1, price=math.nan, zip_code=None)
    purchases = samples.create_dataframe(spark, "purchase_records", [edge_case_row])
    fields = {
        name: F.col(name)
        for name in ("masked_card", "price", "purchase_date", "zip_code")
    }
    flow = Flow().select_key(-F.col("quantity")).select_values(**fields)
    topics = run_flows(purchases, [flow.to_topic("mine"), flow.print("Mine")])

    value = (
        f'{{"masked_card":"{MASKED_CARD}","price":"NaN",'
        f'"purchase_date":{samples.NOON_MILLIS},"zip_code":null}}'
    )
    assert_rows(
        topics.table("mine").read(), [(1, (-2).to_bytes(8, signed=True), value)]
    )
    assert printed() == [f"[Mine]: -2, {value}\n"]


def test_refunds_and_sales_are_published_exactly_once_after_failure(
    spark, tmp_path, printed
):
    rows = samples.edge_case_purchases()
    samples.add_file(tmp_path, "purchase_records", rows[:500])
    with failing_write("/topics/sales/"):
        user_flow_publish_stream(spark, str(tmp_path), str(tmp_path))
    samples.add_file(tmp_path, "purchase_records", rows[500:])
    published = collect_rows(
        user_flow_publish_stream(spark, str(tmp_path), str(tmp_path))
    )

    card_rows = [row for row in rows if row["card_number"] is not None]
    assert Counter(row[0] for row in published) == Counter(
        row["record_id"] for row in card_rows
    )
    rows_by_id = {row["record_id"]: row for row in card_rows}
    output = "".join(printed())
    for record_id, topic, key_hex, value, item, date, amount, line in published:
        row = rows_by_id[record_id]
        if row["quantity"] < 0:
            key = row["store_id"]
            assert (topic, key_hex) == ("refunds", key and key.encode().hex().upper())
        else:
            key = record_id
            assert (topic, key_hex) == (
                "sales",
                key.to_bytes(8, signed=True).hex().upper(),
            )
        assert item == row["item_purchased"]
        assert repr(amount) == repr(row["price"] * row["quantity"])
        assert date == (
            row["purchase_date"] and plain.epoch_millis(row["purchase_date"])
        )
        json_amount = (
            amount if math.isfinite(amount) else plain.format_console_value(amount)
        )
        assert json.loads(value) == {"item": item, "date": date, "amount": json_amount}
        assert (
            line == f"[{topic}]: {plain.format_console_value(key)}, {value}"
            and f"{line}\n" in output
        )
