"""Tests that incremental input and mid-run failures do not change streaming or merge results."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests import samples
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.failures import failing_write, simulate_executor_loss
from tests.samples import noon_plus, make_purchase
from tillflow.jobs import JOBS
from tillflow.session import using
from tillflow.sinks.tables import read_current_rows
from tillflow.sources.tables import BATCH_BYTES_SETTING
from tillflow.specs import get_job_statements

# Maps each job to the table whose write fails during the job's second run.
FAILING_TABLES = {
    "reward_accumulator_stream": "balances",
    "zip_demand_sliding_stream": "windows",
    "department_hourly_stream": "late_purchases",
    "customer_sessions_stream": "sessions",
    "coffee_then_electronics_stream": "history",
    "watchlist_security_stream": "security",
    "user_function_topology": "premium",
    "reward_balance_merge": "balances",
    "security_table_merge": "security_entries",
    "purchases_latest_by_time_key": "latest_by_time_key",
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends rows to an input table in ``tmp_path`` and resumes a job."""

    def append_and_run(name, rows, table="purchase_records"):
        samples.add_file(tmp_path, table, rows)
        return JOBS[name](spark, str(tmp_path), f"{tmp_path}/out")

    return append_and_run


@pytest.mark.parametrize("name", FAILING_TABLES)
def test_incremental_runs_recover_from_write_failure(tmp_path, feed, name):
    tables = samples.edge_case_tables()
    rows = tables.pop("purchase_records")
    for table, table_rows in tables.items():
        samples.add_file(tmp_path, table, table_rows)

    feed(name, rows[:400])
    with failing_write(f"/{FAILING_TABLES[name]}/"):
        feed(name, rows[300:800])
    assert_matches_sql(feed(name, rows[800:]), get_job_statements()[name], tmp_path)


@pytest.mark.parametrize(
    "name",
    ["reward_accumulator_stream", "customer_name_history", "shared_card_households"],
)
def test_executor_loss_before_each_write_does_not_affect_result(
    spark, tmp_path, monkeypatch, name
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, path):
        simulate_executor_loss(spark)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    rows = samples.edge_case_purchases()
    samples.add_file(tmp_path, "reward_balances", [])
    samples.add_file(tmp_path, "purchase_records", rows[:700])
    samples.add_file(tmp_path, "purchase_records", rows[500:])
    with using(spark, {BATCH_BYTES_SETTING: "1"}):
        result = JOBS[name](spark, str(tmp_path))
    simulate_executor_loss(spark)
    assert_matches_sql(result, get_job_statements()[name], tmp_path)


def test_written_but_uncommitted_batch_is_counted_once(tmp_path, feed):
    job = "department_hourly_stream"
    feed(job, [make_purchase(1)])
    for commit in tmp_path.glob("out/*/progress/commits/*"):
        commit.unlink()
    hourly_totals = feed(job, [make_purchase(1), make_purchase(2)])
    assert_rows(hourly_totals, [("coffee", noon_plus(), 2, 0, 25.0, 0.0)])


def test_late_purchases_are_masked_and_written_to_side_output(spark, tmp_path, feed):
    rows = [
        make_purchase(1, arrived_at=noon_plus(days=1)),
        make_purchase(2, arrived_at=noon_plus(days=1, microseconds=1)),
    ]
    assert_rows(
        feed("department_hourly_stream", rows),
        [("coffee", noon_plus(), 1, 1, 12.5, 0.0)],
    )
    late_purchases = read_current_rows(
        spark, f"{tmp_path}/out/department_takings/late_purchases"
    )
    assert_rows(
        late_purchases.select("record_id", "masked_card"), [(2, samples.MASKED_CARD)]
    )


def test_late_purchase_merges_two_sessions(feed):
    job = "customer_sessions_stream"
    long_session = [
        make_purchase(-n, purchase_date=noon_plus(minutes=-30 * n)) for n in range(300)
    ]
    assert (
        feed(
            job, [*long_session, make_purchase(1, purchase_date=noon_plus(minutes=60))]
        ).count()
        == 2
    )
    merged = feed(job, [make_purchase(2, purchase_date=noon_plus(minutes=30))])
    assert_rows(
        merged,
        [("c1", noon_plus(minutes=-30 * 299), noon_plus(minutes=60), 302, 302 * 12)],
    )


def test_more_recent_coffee_purchase_replaces_match(feed):
    job = "coffee_then_electronics_stream"
    assert_rows(feed(job, [make_purchase(1, department="Electronics")]), [])
    assert_rows(
        feed(job, [make_purchase(3, purchase_date=noon_plus(minutes=-20))]),
        [(1, "c1", 3, 1_200_000)],
    )
    assert_rows(feed(job, [make_purchase(2)]), [(1, "c1", 2, 0)])


def test_payloads_are_deduplicated_across_restarts(feed):
    job = "resent_message_filter_stream"
    edge_case_keys = [b"\xff", b"\xfe", None, b"", b"null"]
    messages = samples.edge_case_messages()
    messages += [
        samples.make_message(n, b"", msg_key=key)
        for n, key in enumerate(edge_case_keys)
    ]
    feed(job, messages[:200], "txn_messages")
    with failing_write("/passed_messages/"):
        feed(job, messages[200:400], "txn_messages")
    deduplicated = collect_rows(feed(job, messages[400:], "txn_messages"))

    payloads = {
        (m["msg_partition"], m["msg_offset"]): (
            None if m["msg_key"] is None else m["msg_key"].decode(errors="replace"),
            hashlib.sha256(m["msg_value"]).hexdigest(),
        )
        for m in messages
        if m["msg_value"] is not None
    }
    assert Counter(row[:2] for row in deduplicated) == Counter(set(payloads.values()))
    assert all(payloads[row[2:]] == row[:2] for row in deduplicated)


def test_duplicate_is_counted_once_regardless_of_lateness(feed):
    job = "zip_demand_sliding_stream"
    feed(job, [make_purchase(1), make_purchase(3, purchase_date=noon_plus(days=6000))])
    windows = feed(job, [make_purchase(1), make_purchase(2)])
    assert_rows(windows.select("purchase_count"), [(1,), (2,)] * 4)


def test_every_published_balance_includes_opening_balance(spark, tmp_path, feed):
    for index, account in enumerate(["Other,One", "Other,Two", "Voss,Ila"]):
        opening_balance = samples.make_row(
            "reward_balances", index, noon_plus(), account, 0.0, 1000, 0
        )
        samples.add_file(tmp_path, "reward_balances", [opening_balance])
    samples.add_file(tmp_path, "purchase_records", [make_purchase(1)])
    with using(spark, {BATCH_BYTES_SETTING: "1"}):
        feed("reward_accumulator_stream", [make_purchase(2)])
    versions = read_current_rows(spark, f"{tmp_path}/out/reward_accumulator/balances")
    assert_rows(versions.select("total_reward_points"), [(1012,), (1024,)])


@pytest.mark.parametrize(
    "name", ["security_table_merge", "purchases_latest_by_time_key"]
)
def test_merge_reads_only_affected_day_partitions(spark, tmp_path, feed, name):
    def make_purchases(*day_offsets):
        dates = [noon_plus(days=offset) for offset in day_offsets]
        return [
            make_purchase(int(d.timestamp()), employee_id="50", purchase_date=d)
            for d in dates
        ]

    second_load_dir = tmp_path / "second"
    for data_dir in (tmp_path, second_load_dir):
        samples.add_file(data_dir, "security_records", [])
    feed(name, make_purchases(-2, -1, 0))
    # Corrupt these two day partitions so that the second load fails if it reads them.
    files = tmp_path.glob("out/**/purchase_day=2024-03-0[56]/*.parquet")
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    for data_dir in (tmp_path, second_load_dir):
        samples.add_file(data_dir, "purchase_records", make_purchases(0, 0.25, -19790))
    result = JOBS[name](spark, str(second_load_dir), f"{tmp_path}/out")
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert len(original_contents) >= 2
    assert_matches_sql(result, get_job_statements()[name], tmp_path)


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path, feed):
    job = "zip_demand_sliding_stream"
    samples.add_file(tmp_path, "purchase_records", [make_purchase(1)])
    with using(spark, {BATCH_BYTES_SETTING: "1"}):
        windows = feed(job, [make_purchase(2)])
    assert len(list(tmp_path.glob("out/zip_demand/windows/_loads/*"))) == 2
    assert_matches_sql(windows, get_job_statements()[job], tmp_path)
