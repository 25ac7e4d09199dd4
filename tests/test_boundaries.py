"""Boundary tests for each report's rules, with hand-computed expected results."""

import datetime as dt

import pytest

from tests import samples
from tests.comparison import assert_rows
from tests.samples import (
    MASKED_CARD,
    NOON,
    noon_plus,
    make_message,
    make_payload,
    make_purchase,
)
from tillflow.jobs import JOBS
from tillflow.sinks.tables import read_current_rows

MARCH = dt.date(2024, 3, 1)
APRIL = dt.date(2024, 4, 1)
FIRST_OF_APRIL = dt.datetime(2024, 4, 1, tzinfo=dt.UTC)
LAST_OF_MARCH = FIRST_OF_APRIL - dt.timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on only the given rows."""

    def run_job(job_name, rows, table="purchase_records", **options):
        samples.add_file(tmp_path, table, rows)
        return JOBS[job_name](spark, str(tmp_path), **options)

    return run_job


def make_numbered_purchases(row_overrides):
    return [
        make_purchase(record_id, **overrides)
        for record_id, overrides in enumerate(row_overrides, 1)
    ]


def test_double_charge_window_is_sixty_seconds_inclusive(run):
    dates = [
        noon_plus(),
        noon_plus(),
        noon_plus(seconds=60),
        noon_plus(seconds=120, microseconds=1),
    ]
    result_df = run(
        "double_charges",
        make_numbered_purchases({"purchase_date": date} for date in dates),
    )
    assert_rows(
        result_df, [(2, 1, 0, "resent", 12.5), (3, 2, 60_000, "rung_twice", 12.5)]
    )


def test_store_hop_window_is_ten_minutes_inclusive(run):
    visits = [
        ("s1", noon_plus()),
        ("s2", noon_plus(minutes=10)),
        ("s1", noon_plus(minutes=20, microseconds=1)),
    ]
    rows = make_numbered_purchases(
        {"store_id": store, "purchase_date": date} for store, date in visits
    )
    assert_rows(
        run("card_store_hops", rows), [(2, "s2", 1, "s1", 600_000, MASKED_CARD)]
    )


def test_exactly_three_times_peer_refund_rate_is_not_flagged(run):
    employee_stats = [
        ("s1", "a", 3, 10),
        ("s1", "peer", 1, 10),
        ("s2", "a", 3, 9),
        ("s2", "peer", 1, 10),
    ]
    employee_stats += [("s3", "a", 2, 2), ("s3", "peer", 0, 5)]
    rows = make_numbered_purchases(
        {
            "store_id": store,
            "employee_id": employee,
            "quantity": -1 if n < refund_count else 1,
        }
        for store, employee, refund_count, record_count in employee_stats
        for n in range(record_count)
    )
    flagged_df = run("employee_refund_outliers", rows).where("flagged")
    assert_rows(flagged_df, [("s2", "a", 9, 3, 1 / 3, 0.1, True)])


def test_refund_does_not_match_sale_on_different_card(run):
    refund = {"quantity": -1, "purchase_date": noon_plus(days=1)}
    rows = make_numbered_purchases(
        [
            {},
            {**refund, "card_number": "0000 1111 2222 3333"},
            {**refund, "card_number": "0000-1111-2222-9999"},
            {"card_number": MASKED_CARD},
            {**refund, "card_number": MASKED_CARD},
            {**refund, "purchase_date": noon_plus(), "price": 6.26},
            {**refund, "purchase_date": noon_plus(microseconds=-1)},
        ]
    )
    assert_rows(
        run("refund_sale_matches", rows).drop("employee_id", "price", "sale_price"),
        [
            (2, 1, 1, "matched"),
            (3, None, None, "no_sale"),
            (5, None, None, "no_card"),
            (6, 1, 0, "above_sale_price"),
            (7, None, None, "no_sale"),
        ],
    )


def test_feed_gap_of_exactly_one_day_is_not_reported(run):
    arrivals = [("s1", 0), ("s1", 24), ("s1", 48.5), ("s2", 0), ("s3", 24.5)]
    rows = make_numbered_purchases(
        {"store_id": store, "arrived_at": noon_plus(hours=hour)}
        for store, hour in arrivals
    )
    expected = [
        ("s1", noon_plus(hours=24), noon_plus(hours=48.5), 24.5),
        ("s2", noon_plus(), None, 48.5),
    ]
    assert_rows(run("store_feed_silences", rows), expected)


def test_top_items_breaks_fifth_place_tie_by_name(run):
    rows = make_numbered_purchases({"item_purchased": item} for item in "ggfedcba")
    expected = [
        ("01234", rank, item, 1, 0.125, 1.0) for rank, item in enumerate("abcd", 2)
    ]
    assert_rows(
        run("top_items_per_zip", rows * 2), [("01234", 1, "g", 2, 0.25, 1.0), *expected]
    )


def test_unrouted_department_matches_topic_within_edit_distance_two(run):
    rows = make_numbered_purchases(
        {"department": name} for name in ["COFF", "cof", "cOFFEE", None]
    )
    expected = [("COFF", 1, 1, "coffee"), ("cof", 1, 1, None), (None, 1, 1, None)]
    assert_rows(run("unrouted_departments", rows), expected)


def test_monthly_leaders_reset_at_midnight_and_break_tenth_place_tie_by_name(run):
    overrides = [
        {"last_name": name, "purchase_date": LAST_OF_MARCH} for name in "kjihgfedcba"
    ]
    rows = make_numbered_purchases(
        [*overrides, {"last_name": "k", "purchase_date": FIRST_OF_APRIL}]
    )
    expected = [
        (MARCH, rank, f"{name},Ila", 12, 1) for rank, name in enumerate("abcdefghij", 1)
    ]
    assert_rows(
        run("reward_monthly_leaders", rows), [*expected, (APRIL, 1, "k,Ila", 12, 1)]
    )


def test_reward_id_collision_requires_two_known_customers(run):
    customers = [
        ("c1", "a,b", "c"),
        ("c2", "a", "b,c"),
        ("c3", "x", "y"),
        ("", "x", "y"),
    ]
    rows = make_numbered_purchases(
        dict(zip(["customer_id", "last_name", "first_name"], values))
        for values in customers
    )
    expected = [("a,b,c", customer_id, 1, 12, 2, 24) for customer_id in ("c1", "c2")]
    assert_rows(run("reward_id_collisions", rows), expected)


def test_cohort_retention_month_boundary_has_microsecond_precision(run):
    visits = zip("abac", [LAST_OF_MARCH, LAST_OF_MARCH, FIRST_OF_APRIL, FIRST_OF_APRIL])
    rows = make_numbered_purchases(
        {"last_name": name, "arrived_at": time} for name, time in visits
    )
    expected = [(MARCH, 0, 2, 2, 1.0), (MARCH, 1, 1, 2, 0.5), (APRIL, 0, 1, 1, 1.0)]
    assert_rows(run("reward_cohort_retention", rows), expected)


def test_four_digit_date_is_parsed_as_epoch_millis_not_year(run):
    dates = ["2024", "2024-03-07T12:00:00", "Mar 7, 2024 12:00:00 AM", "", "2024-03-07"]
    rows = [
        make_message(n, make_payload(purchaseDate=date)) for n, date in enumerate(dates)
    ]
    epoch_date = dt.datetime(1970, 1, 1, 0, 0, 2, 24_000, tzinfo=dt.UTC)
    date_by_format = {
        "epoch": epoch_date,
        "iso": NOON,
        "english": noon_plus(hours=-12),
        "none": None,
    }
    expected = [
        ("s1", fmt, 1, NOON, date, date) for fmt, date in date_by_format.items()
    ]
    assert_rows(run("date_format_usage", rows, "txn_messages"), expected)


def test_price_of_exactly_five_is_reconciled_as_low(run):
    payloads = [
        None,
        b"[]",
        b"{}",
        make_payload(price=5, department="electronics", employeeId="50"),
    ]
    null_date_payload = make_payload(
        purchaseDate=None, department=" coffee", employeeId="50"
    )
    payloads += [make_payload(price=5.01), null_date_payload]
    rows = [make_message(*pair) for pair in enumerate(payloads)]
    expected = [(0, 6, 1, 1, 1, 3, 1, 1, 1, 1, 1, 1, 1)]
    assert_rows(run("output_reconciliation", rows, "txn_messages"), expected)


def test_archive_quarantines_null_card_but_not_empty_card(spark, tmp_path, run):
    rows = make_numbered_purchases([{"card_number": None}, {"card_number": ""}])
    archive_df = run("masked_purchase_archive", rows, output_dir=f"{tmp_path}/out")
    assert_rows(archive_df.select("record_id", "masked_card"), [(2, "xxxx")])
    quarantine_df = read_current_rows(spark, f"{tmp_path}/out/archive_quarantine")
    assert_rows(quarantine_df.select("record_id", "reason"), [(1, "null_credit_card")])
