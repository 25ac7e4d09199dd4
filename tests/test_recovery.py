"""Tests for backfills by arrival day and dead-letter redrives."""

from tests import plain, samples
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.samples import MASKED_CARD, NOON, noon_plus, make_message, make_payload
from tillflow.plans.recovery import (
    DailyOutputs,
    dead_letter_redrive,
    transaction_fanout_backfill,
)
from tillflow.sinks.tables import read_current_rows
from tillflow.specs import get_job_statements


def test_backfill_overwrites_only_requested_day(spark, tmp_path):
    def run_backfill(**date_range):
        return transaction_fanout_backfill(
            spark, str(tmp_path), f"{tmp_path}/out", **date_range
        )

    boundary_times = [
        noon_plus(hours=-12, microseconds=-1),
        noon_plus(hours=-12),
        noon_plus(hours=12),
    ]
    messages = [
        make_message(offset, make_payload(), arrived_at=time)
        for offset, time in enumerate(boundary_times)
    ]
    samples.add_file(tmp_path, "txn_messages", messages)
    run_backfill()
    samples.add_file(
        tmp_path, "txn_messages", [{**m, "msg_partition": 1} for m in messages]
    )

    reward_counts = run_backfill(first_day=NOON.date(), last_day=NOON.date()).where(
        "output_name = 'rewards'"
    )
    expected = zip([time.date() for time in boundary_times], [1, 2, 1])
    assert_rows(reward_counts.select("arrival_day", "row_count"), expected)
    assert_matches_sql(
        run_backfill(), get_job_statements()["transaction_fanout_backfill"], tmp_path
    )


def test_backfill_of_unsorted_input_limits_output_file_count(spark, tmp_path):
    for partition in range(4):
        rows = [
            make_message(n, None, msg_partition=partition, arrived_at=noon_plus(days=n))
            for n in range(12)
        ]
        samples.add_file(tmp_path, "txn_messages", rows)
    transaction_fanout_backfill(spark, str(tmp_path), str(tmp_path))
    assert (
        12 <= len(list(tmp_path.glob("daily/**/output_name=rejected/*/*.parquet"))) < 16
    )


def test_reload_writes_seven_typed_tables_in_single_scan(spark, tmp_path):
    values = [
        make_payload(employeeId="50"),
        make_payload(department="Electronics", price=1),
        b"{cut",
    ]
    messages = samples.create_dataframe(
        spark, "txn_messages", [make_message(*pair) for pair in enumerate(values)]
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    outputs = DailyOutputs(spark, str(tmp_path))
    outputs.reload(messages.mapInArrow(count_rows, messages.schema))
    assert rows_read.value == len(values)

    leading_fields = ("Ila", "Voss", "c1", MASKED_CARD, "House Blend")
    trailing_fields = (NOON, "01234", "s1")
    coffee_row = (*leading_fields, "Coffee", "50", 2, 6.25, *trailing_fields)
    expected = {
        "patterns": {
            n: ("k", "01234", "House Blend", NOON, x) for n, x in [(0, 12.5), (1, 2.0)]
        },
        "rewards": {
            0: ("k", "Voss,Ila", 12.5, 12, 12),
            1: ("k", "Voss,Ila", 2.0, 2, 2),
        },
        "purchases": {0: (samples.NOON_MILLIS, *coffee_row)},
        "coffee": {0: ("k", *coffee_row)},
        "electronics": {
            1: ("k", *leading_fields, "Electronics", "7", 2, 1.0, *trailing_fields)
        },
        "security": {0: (NOON, "50", "House Blend")},
        "rejected": {2: (b"k", b"{cut", ["malformed_json"])},
    }
    for name, rows in expected.items():
        expected_rows = [
            (0, offset, NOON, *row, NOON.date()) for offset, row in rows.items()
        ]
        assert_rows(outputs.read(name), expected_rows)


def recovered_fields(value):
    records = plain.topic_records({"msg_value": value})
    if not records:
        return None
    _, reward = records["rewards"]
    card = plain.mask_card(plain.decode(value)["card_number"])
    return reward["customerId"], reward["purchaseTotal"], card


def test_redrive_matches_python_reference(spark, awkward_dir):
    tables = samples.edge_case_tables()
    sorted_repairs = sorted(
        tables["message_repairs"], key=lambda r: (r["repaired_at"], r["repair_id"])
    )
    latest_repairs = {(r["msg_partition"], r["msg_offset"]): r for r in sorted_repairs}

    def get_expected_outcome(repair):
        if repair is None:
            return None, "unrepaired", None, None, None
        if fields := recovered_fields(repair["msg_value"]):
            return repair["repair_id"], "recovered", *fields
        return repair["repair_id"], "still_rejected", None, None, None

    rejected = [
        m for m in tables["txn_messages"] if not recovered_fields(m["msg_value"])
    ]
    positions = [(m["msg_partition"], m["msg_offset"]) for m in rejected]
    expected = [
        (*position, *get_expected_outcome(latest_repairs.get(position)))
        for position in positions
    ]
    assert len({row[3] for row in expected}) == 3
    assert_rows(dead_letter_redrive(spark, awkward_dir), expected)


def test_redrive_is_idempotent_and_invalid_repair_retracts_recovery(spark, tmp_path):
    def run_redrive(*repairs):
        rows = [
            samples.make_row("message_repairs", n, 0, 5, NOON, value)
            for n, value in repairs
        ]
        samples.add_file(tmp_path, "message_repairs", rows)
        return collect_rows(
            dead_letter_redrive(spark, str(tmp_path), f"{tmp_path}/out")
        )

    samples.add_file(tmp_path, "txn_messages", [make_message(5, b"")])
    recovered = [(0, 5, 1, "recovered", "Voss,Ila", 12.5, MASKED_CARD)]
    assert run_redrive((1, make_payload())) == recovered
    assert run_redrive() == recovered
    assert read_current_rows(spark, f"{tmp_path}/out/recovered_purchases").count() == 1

    assert run_redrive((2, None)) == [(0, 5, 2, "still_rejected", None, None, None)]
    remaining = read_current_rows(spark, f"{tmp_path}/out/remaining_quarantine")
    assert_rows(remaining.select("msg_value", "reasons"), [(b"", ["malformed_json"])])
