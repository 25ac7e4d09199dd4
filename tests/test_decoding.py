"""Tests for the three decoding policies. All payloads, including corrupted ones, are synthetic."""

import datetime as dt
import math
import random

import pytest
from pyspark.errors import PySparkException

from tests import plain, samples
from tests.comparison import assert_rows, get_physical_plan, collect_rows
from tests.samples import NOON, make_payload
from tillflow.operators import decoding
from tillflow.plans.messages import (
    decode_fail_fast,
    decode_transactions,
    output_reconciliation,
)
from tillflow.schemas import PURCHASE

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def create_messages_df(spark, values):
    rows = [samples.make_message(offset, value) for offset, value in enumerate(values)]
    return samples.create_dataframe(spark, "txn_messages", rows)


def corrupted_payloads(count):
    """Yield payloads with up to two bytes randomly inserted, replaced or deleted."""
    rng = random.Random(1)
    for _ in range(count):
        value = bytearray(samples.edge_case_payload(rng) or b"{}")
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(value), *rng.choices(range(len(value) + 1), k=8)])
            value[pos : pos + rng.randrange(2)] = rng.choices(
                b'{}[]",:\\ \n\xff', k=rng.randrange(2)
            )
        yield bytes(value)


def test_fields_are_coerced_and_defaulted(spark):
    cases = [
        (make_payload(employeeId=50), "employee_id", "50"),
        (make_payload(zipCode={"a": [1, True]}), "zip_code", '{"a":[1,true]}'),
        (make_payload(department=" Coffee "), "department", " Coffee "),
        (make_payload(quantity="2"), "quantity", 2),
        (make_payload(quantity=-2.7), "quantity", -2),
        (make_payload(quantity=2147483647.9), "quantity", 2147483647),
        (make_payload(quantity=""), "quantity", 0),
        (make_payload(price=None), "price", 0.0),
        (make_payload(price="-Infinity"), "price", -math.inf),
        (make_payload(purchaseDate=""), "purchase_date", None),
        (
            make_payload(purchaseDate=2024),
            "purchase_date",
            EPOCH + dt.timedelta(milliseconds=2024),
        ),
        (
            make_payload(purchaseDate="-1"),
            "purchase_date",
            EPOCH - dt.timedelta(milliseconds=1),
        ),
        (make_payload(purchaseDate="2024-03-07T17:30:00+05:30"), "purchase_date", NOON),
        (make_payload(purchaseDate="2024-03-07T12:00:00"), "purchase_date", NOON),
        (make_payload(purchaseDate="Mar 7, 2024 12:00:00 PM"), "purchase_date", NOON),
        (b'{"price":"junk","price":3}', "price", 3.0),
        (b'{"zipCode":12.50}', "zip_code", "12.50"),
        (b'{"zipCode":1e3}', "zip_code", "1e3"),
        (b'{"storeId":-0}', "store_id", "-0"),
        (b'{"price":-0}', "price", -0.0),
        (b'{"price":1e999}', "price", math.inf),
        (
            b' {"a":[{"b":"]"},2],"c":"\\":1.0,","zipCode" :\n-1.0E+2 }',
            "zip_code",
            "-1.0E+2",
        ),
        (b'{"storeId":1.0,"zipCode":{"zipCode":7}}', "zip_code", '{"zipCode":7}'),
        (b'{"zipCode":":1.50,","storeId":1.50}', "zip_code", ":1.50,"),
        (b'{"Price":3,"_unparsed":"x"}', "price", 0.0),
        (b' \n{"st\\u006freId":"}"}\t', "store_id", "}"),
        ('{"storeId":"\ufffd"}'.encode(), "store_id", "\ufffd"),
    ]
    decoded = decoding.decode_values(
        create_messages_df(spark, [value for value, _, _ in cases])
    )
    for row in decoded.toArrow().to_pylist():
        value, column, expected = cases[row["msg_offset"]]
        assert (row["status"], row[column]) == ("ok", expected), value
        assert expected != 0 or repr(row[column]) == repr(expected), value


def test_malformed_values_decode_to_null_fields(spark):
    values = [
        *[
            b"",
            b"  ",
            b"null",
            b"7",
            b"text",
            b"[]",
            b'[{"price":1}]',
            b'"{\\"price\\":1}"',
        ],
        *[
            b"{'price':1}",
            b'{"price":NaN}',
            b'{"price":01}',
            b'{"price":1,}',
            b'{"a":"\n"}',
        ],
        *[
            b"{}{}",
            b"{} x",
            b"{},{}",
            b"{}]",
            b"{}}",
            b"{},0]",
            b"\xef\xbb\xbf{}",
            b'{"a":"\xe9"}',
        ],
        *[
            b'{"zipCode":%s}' % number
            for number in (b"01.5", b"1.", b"+1.5", b"1e", b"1.5 2.5")
        ],
        *[b'{"a":1.5,"price":01}', b'{"a":1.5,2:3}'],
        *[
            make_payload(quantity=q)
            for q in (2**31, -(2**31) - 1, "two", " 2", "NaN", True, [1])
        ],
        *[
            make_payload(price=p)
            for p in ("1,5", "1d", "nan", "0x1p3", "$4", False, {})
        ],
        *[
            make_payload(purchaseDate=d)
            for d in ("2024-02-30T10:00:00Z", "2024-03-07", 1.5, "soon")
        ],
        *[
            make_payload(purchaseDate=d)
            for d in ("Feb 30, 2024 1:00:00 PM", "Mar 7, 2024 13:00:00 PM")
        ],
        make_payload(purchaseDate=10**30),
        b'{"a":' + b"[" * 100_000,
    ]
    decoded = decoding.decode_values(create_messages_df(spark, [*values, None]))
    nulls = [None] * len(PURCHASE.columns)
    assert_rows(
        decoded.select("msg_value", "status", *PURCHASE.columns),
        [
            (None, "null_value", *nulls),
            *[(v, "malformed_json", *nulls) for v in values],
        ],
    )


def test_corrupted_payload_decoding_matches_python_reference(spark):
    values = list(corrupted_payloads(4000))
    purchases = {offset: plain.decode(value) for offset, value in enumerate(values)}
    decoded = decoding.decode_values(create_messages_df(spark, values)).where(
        "status = 'ok'"
    )
    assert_rows(
        decoded.select("msg_offset", *PURCHASE.columns),
        [
            (offset, *purchase.values())
            for offset, purchase in purchases.items()
            if purchase
        ],
    )


def test_corrupted_payload_fields_match_python_reference(spark):
    values = list(corrupted_payloads(4000))
    expected = [
        (offset, name, JSON_TYPES.get(type(field_value), "number"))
        for offset, value in enumerate(values)
        for name, field_value in (plain.parse_json_object(value) or {}).items()
    ]
    assert_rows(
        decoding.explode_payload_fields(
            create_messages_df(spark, values), "msg_offset"
        ),
        expected,
    )


def test_keys_decode_as_utf8_with_invalid_bytes_replaced(spark):
    keys = {None: None, b"": "", b"caf\xc3\xa9": "café", b"a\xffb": "a\ufffdb"}
    rows = [samples.make_message(0, None, msg_key=key) for key in keys]
    decoded = decoding.decode_messages(
        samples.create_dataframe(spark, "txn_messages", rows)
    )
    assert_rows(decoded.select("raw_key", "msg_key"), keys.items())


def test_strict_policy_reports_all_rejection_reasons(spark):
    invalid_payload = make_payload(
        purchaseDate="Mar 7, 2024 4:05:09 PM", storeId=[1], b=1, B=2
    )
    cases = [
        (make_payload(creditCardNumber=None, zipCode="[1]"), [], []),
        (b'{"zipCode":{},"zipCode":"1"}', [], []),
        (b'{"till":{"a":1},"till":2}', ["unknown_field"], ["till"]),
        (
            invalid_payload,
            ["english_date", "nested_value", "unknown_field"],
            ["B", "b"],
        ),
        (make_payload(price="junk", till=1), ["malformed_json"], []),
        (None, ["null_value"], []),
    ]
    assert_rows(
        decoding.validate_strict(
            create_messages_df(spark, [value for value, _, _ in cases])
        ),
        [
            (0, n, not reasons, reasons, names)
            for n, (_, reasons, names) in enumerate(cases)
        ],
    )


@pytest.mark.parametrize("job", [decode_transactions, decode_fail_fast])
def test_fail_fast_reports_partition_and_offset_of_malformed_message(
    spark, tmp_path, job
):
    valid_messages = [samples.make_message(1, b"{}"), samples.make_message(2, None)]
    samples.add_file(tmp_path, "txn_messages", valid_messages)
    assert collect_rows(job(spark, str(tmp_path), fail_fast=True))

    samples.add_file(
        tmp_path, "txn_messages", [samples.make_message(41, b"{cut", msg_partition=3)]
    )
    with pytest.raises(PySparkException, match="partition 3 at offset 41"):
        job(spark, str(tmp_path), fail_fast=True).count()


@pytest.mark.parametrize("job", [decode_transactions, output_reconciliation])
def test_each_value_is_parsed_once(spark, awkward_dir, job):
    assert get_physical_plan(job(spark, awkward_dir)).count("from_json(") == 1
