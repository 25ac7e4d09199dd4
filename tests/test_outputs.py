"""Tests for the record format of each output and the physical plans of the output jobs."""

import json
import math
import re
import struct

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparison import assert_rows, get_physical_plan, collect_rows
from tests.samples import MASKED_CARD, NOON_MILLIS, make_payload, make_purchase
from tillflow.jobs import JOBS
from tillflow.operators import encoding, outputs, validation


def mask_purchase_rows(spark, *rows):
    return outputs.get_masked_purchases(
        samples.create_dataframe(spark, "purchase_records", rows)
    )


def test_topic_messages(spark):
    messages = collect_rows(
        encoding.encode_topic_messages(
            mask_purchase_rows(spark, make_purchase(1, first_name=None))
        )
    )
    record = json.loads(make_payload(firstName=None, creditCardNumber=MASKED_CARD))
    pattern = {
        "zipCode": "01234",
        "item": "House Blend",
        "date": NOON_MILLIS,
        "amount": 12.5,
    }
    points = {"totalRewardPoints": 12, "currentRewardPoints": 12}
    assert {topic: (key, json.loads(value)) for topic, key, value in messages} == {
        "patterns": (b"k", pattern),
        "rewards": (b"k", {"customerId": "Voss,null", "purchaseTotal": 12.5, **points}),
        "purchases": (struct.pack(">q", NOON_MILLIS), record),
        "coffee": (b"k", record),
    }


@pytest.mark.parametrize("topic", outputs.TOPICS)
def test_topic_messages_round_trip_with_millisecond_precision(spark, topic):
    purchases = mask_purchase_rows(spark, *samples.edge_case_purchases(200))
    messages = encoding.encode_topic_messages(purchases, topics=[topic])
    truncated = purchases.withColumn(
        "purchase_date", F.date_trunc("millisecond", "purchase_date")
    )
    assert_rows(
        encoding.parse_topic(messages, topic),
        collect_rows(outputs.select_output_records(truncated, topic)),
    )


def test_sparse_json_omits_null_fields_and_returns_null_for_nan(spark):
    purchases = mask_purchase_rows(
        spark, make_purchase(1, zip_code=None), make_purchase(2, price=math.nan)
    )
    patterns = encoding.encode_sparse_records(purchases, "record_id").where(
        "record_type = 'pattern'"
    )
    expected_json = (
        '{"item":"House Blend","date":"Mar 7, 2024 12:00:00 PM","amount":12.5}'
    )
    assert_rows(
        patterns, [(1, "pattern", 3, expected_json), (2, "pattern", None, None)]
    )


def test_console_lines(spark):
    record = (
        "Purchase{firstName='Ila', lastName='Voss', customerId='c1', "
        f"creditCardNumber='{MASKED_CARD}', itemPurchased='House Blend', department='Coffee', "
        "employeeId='7', quantity=2, price=6.25, purchaseDate=Thu Mar 07 12:00:00 UTC 2024, "
        "zipCode='null', storeId='s1'}"
    )
    expected = [
        "[purchasePatterns]: null, PurchasePattern{zipCode='null', item='House Blend', "
        "date=Thu Mar 07 12:00:00 UTC 2024, amount=12.5}",
        "[rewardAccumulator]: null, RewardAccumulator{customerId='Voss,Ila', purchaseTotal=12.5, "
        "totalRewardPoints=12, currentRewardPoints=12, daysFromLastPurchase=0}",
        f"[purchases]: {NOON_MILLIS}, {record}",
        f"[Coffe]: null, {record}",
    ]
    records = outputs.fan_out(
        mask_purchase_rows(spark, make_purchase(1, msg_key=None, zip_code=None))
    )
    assert_rows(
        encoding.format_console_lines(records).select("line"),
        [(line,) for line in expected],
    )


@pytest.mark.parametrize(
    ("value", "reasons", "topics"),
    [
        (None, ["null_value"], ""),
        (b"", ["malformed_json"], ""),
        (b"{}", ["null_credit_card"], ""),
        (
            make_payload(creditCardNumber="", department=""),
            None,
            "patterns rewards purchases",
        ),
        (
            make_payload(department=None),
            ["null_department"],
            "patterns rewards purchases",
        ),
        (
            make_payload(purchaseDate=None),
            ["null_purchase_date"],
            "patterns rewards coffee",
        ),
        (make_payload(purchaseDate=None, price=5), None, "patterns rewards coffee"),
        (
            make_payload(purchaseDate=None, department=None, employeeId=None),
            ["null_department", "null_employee", "null_purchase_date"],
            "patterns rewards",
        ),
    ],
    ids=[
        "null",
        "blank",
        "cardless",
        "empty",
        "no department",
        "undated",
        "cheap",
        "three gaps",
    ],
)
def test_missing_field_blocks_only_dependent_outputs(spark, value, reasons, topics):
    validated = validation.validate_messages(
        samples.create_dataframe(
            spark, "txn_messages", [samples.make_message(0, value)]
        )
    )
    dead_letters = validation.get_dead_letters(validated).select(
        "msg_key", "msg_value", "reasons"
    )
    assert_rows(dead_letters, [(b"k", value, reasons)] if reasons else [])
    routed_topics = outputs.fan_out(
        validation.get_accepted_purchases(validated)
    ).select("topic")
    assert_rows(routed_topics, [(topic,) for topic in topics.split()])


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("purchase_patterns", "IsNotNull(card_number)", "last_name"),
        ("purchase_rewards", "IsNotNull(card_number)", "item_purchased"),
        ("time_keyed_purchases", "GreaterThan(price,5.0)", "msg_key"),
        ("security_notices", "EqualTo(employee_id,50)", "price"),
    ],
)
def test_record_jobs_push_down_filters_and_avoid_shuffles(
    spark, awkward_dir, name, pushed, unread
):
    plan = get_physical_plan(JOBS[name](spark, awkward_dir))
    assert pushed in re.search("PushedFilters: .*", plan).group()
    assert unread not in re.search("ReadSchema: .*", plan).group()
    assert "Exchange" not in plan and "Python" not in plan
