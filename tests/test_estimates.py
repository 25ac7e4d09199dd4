"""Tests that sketches and samples stay within their stated error bounds of exact results."""

import bisect
import math
import random
from collections import Counter, defaultdict

from tests import samples
from tests.comparison import collect_rows
from tests.failures import failing_write
from tests.samples import noon_plus, make_purchase
from tillflow.operators.security import draw_audit_sample
from tillflow.plans.demand import approx_amount_quantiles, approx_rolling_customer_reach
from tillflow.plans.security import security_audit_sample
from tillflow.streaming.aggregates import approx_frequent_patterns_stream


def distinct_complete_records(rows, *columns):
    """Deduplicate rows by ``record_id`` and drop those with a null in any of ``columns``."""
    records = {row["record_id"]: row for row in rows}.values()
    return [
        row for row in records if all(row[column] is not None for column in columns)
    ]


def test_quantiles_are_observed_amounts_within_rank_error(spark, tmp_path):
    rng = random.Random(0)
    rows = samples.edge_case_purchases()
    rows += [
        make_purchase(10_000 + n, price=rng.lognormvariate(2, 2)) for n in range(30_000)
    ]
    samples.add_file(tmp_path, "purchase_records", rows)
    amounts = defaultdict(list)
    for row in distinct_complete_records(rows, "card_number"):
        amount = row["price"] * row["quantity"]
        department = (row["department"] or "").lower()
        route = department if department in ("coffee", "electronics") else "other"
        if math.isfinite(amount):
            bisect.insort(amounts[route], amount)
            bisect.insort(amounts["all"], amount)

    quantiles = collect_rows(approx_amount_quantiles(spark, str(tmp_path)))
    assert len({row[:2] for row in quantiles}) == 4 * 6
    for route, percentile, count, amount in quantiles:
        assert count == len(amounts[route]) and amount in amounts[route]
        assert (
            bisect.bisect_left(amounts[route], amount)
            <= (percentile / 100 + 1e-4) * count + 1
        )
        assert (
            bisect.bisect_right(amounts[route], amount)
            >= (percentile / 100 - 1e-4) * count - 1
        )


def test_approx_reach_is_close_to_exact_distinct_count(spark, tmp_path):
    rng = random.Random(0)
    rows = samples.edge_case_purchases()
    for record_id in range(10_000, 40_000):
        date = noon_plus(days=rng.choice([0, 1, 27, 28, 29, 70]))
        customer = str(rng.randrange(20_000))
        rows.append(make_purchase(record_id, purchase_date=date, customer_id=customer))
    samples.add_file(tmp_path, "purchase_records", rows)
    customers = defaultdict(set)
    for row in distinct_complete_records(
        rows, "customer_id", "store_id", "purchase_date"
    ):
        customers[row["store_id"], row["purchase_date"].date()].add(row["customer_id"])

    reach = collect_rows(
        approx_rolling_customer_reach(spark, str(tmp_path), str(tmp_path))
    )
    assert sorted(row[:2] for row in reach) == sorted(customers)
    for store, day, daily, rolling in reach:
        window = [
            customers[s, d]
            for s, d in customers
            if s == store and 0 <= (day - d).days < 28
        ]
        for estimate, exact in [
            (daily, customers[store, day]),
            (rolling, set().union(*window)),
        ]:
            assert abs(estimate - len(exact)) <= 0.05 * len(exact)
    sketches = spark.read.parquet(f"{tmp_path}/customer_sketches/_loads/*")
    assert sketches.where("length(sketch) > 8300").isEmpty()


def test_frequent_patterns_stay_within_error_bounds_across_restarts(spark, tmp_path):
    rng = random.Random(0)
    num_counters = 50
    exact_counts = Counter()

    def ingest_batch(item_multiplier):
        items = [
            str(item_multiplier * int(rng.paretovariate(0.4))) for _ in range(2000)
        ]
        rows = [
            make_purchase(0, item_purchased=item) for item in items
        ] + samples.edge_case_purchases(90)
        pairs = [
            (r["zip_code"], r["item_purchased"])
            for r in rows
            if r["card_number"] is not None
        ]
        exact_counts.update(pair for pair in pairs if None not in pair)
        samples.add_file(tmp_path, "purchase_records", rows)
        return approx_frequent_patterns_stream(
            spark, str(tmp_path), str(tmp_path), num_counters
        )

    ingest_batch(1)
    with failing_write("/summary/"):
        ingest_batch(2)
    estimates = {
        (zip_code, item): rest
        for zip_code, item, *rest in collect_rows(ingest_batch(3))
    }

    max_error = exact_counts.total() / num_counters
    assert {
        pair for pair, count in exact_counts.items() if count > 2 * max_error
    } <= estimates.keys()
    for pair, (estimate, total) in estimates.items():
        assert total == exact_counts.total()
        assert (
            max(max_error, exact_counts[pair] - max_error)
            <= estimate
            <= exact_counts[pair]
        )
    summaries = tmp_path.glob("frequent_patterns/summary/_loads/*")
    assert (
        max(spark.read.parquet(str(s)).count() for s in summaries)
        <= num_counters + 1
        < len(exact_counts)
    )


def test_audit_sample_is_stratified_by_employee_and_deterministic(spark, awkward_dir):
    rows = samples.edge_case_purchases()
    eligible = defaultdict(set)
    for r in distinct_complete_records(
        rows, "card_number", "employee_id", "purchase_date"
    ):
        eligible[r["employee_id"]].add(
            (r["record_id"], r["purchase_date"], r["item_purchased"])
        )

    sampled = collect_rows(security_audit_sample(spark, awkward_dir))
    for employee, records in eligible.items():
        employee_rows = [row for row in sampled if row[0] == employee]
        assert sorted(row[1] for row in employee_rows) == list(
            range(1, min(20, len(records)) + 1)
        )
        assert {row[2] for row in employee_rows} == {len(records)}
        assert len({row[3:] for row in employee_rows} & records) == len(employee_rows)
    reordered = samples.create_dataframe(spark, "purchase_records", rows[::-1])
    assert set(collect_rows(draw_audit_sample(reordered))) == set(sampled)
    assert set(collect_rows(draw_audit_sample(reordered, seed=1))) != set(sampled)


def test_audit_sample_is_not_biased_by_record_id_or_duplicates(spark):
    rows = [make_purchase(n, employee_id=str(n // 4)) for n in range(8000)]
    rows += rows[::4] * 5
    sampled = draw_audit_sample(
        samples.create_dataframe(spark, "purchase_records", rows), size=1
    )
    by_position = Counter(
        record_id % 4 for (record_id,) in collect_rows(sampled.select("record_id"))
    )
    assert all(420 < by_position[position] < 580 for position in range(4))
