"""Reports for the security team. No report exposes an unmasked card column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import cards, money, rules
from tillflow.functions.times import (
    MILLISECOND,
    MINUTE,
    micros_between,
    utc_month,
    whole_days_between,
    floor_divide,
)
from tillflow.operators.equality import purchase_fingerprint
from tillflow.scale import ordered
from tillflow.scale.groups import (
    select_unique_records,
    get_top_n_per_key,
    deduplicate_deliveries,
)
from tillflow.scale.joins import salted_join, with_group_aggregates
from tillflow.scale.partitions import with_pushdown_barrier

DOUBLE_CHARGE_WINDOW = MINUTE
STORE_HOP_WINDOW = 10 * MINUTE
MIN_REFUNDS = 3
REFUND_RATE_FACTOR = 3


def find_card_leaks(purchases: DataFrame) -> DataFrame:
    """Count the card-like digit sequences left after masking, per record and string column."""
    masked = purchases.where(rules.has_card()).withColumn(
        "card_number", cards.masked_card("card_number")
    )
    leak_counts = [
        F.struct(
            F.lit(name).alias("field_name"),
            cards.card_like_runs(name).alias("leak_count"),
        )
        for name, dtype in masked.dtypes
        if dtype == "string"
    ]
    leaks = masked.select("record_id", F.inline(F.array(*leak_counts))).where(
        F.col("leak_count") > 0
    )
    return leaks.distinct()


def _filter_within_gap(
    deliveries: DataFrame, key: str, max_gap_micros: int, *lag_cols: str
) -> DataFrame:
    """Keep records at most ``max_gap_micros`` after the previous record with the same key."""
    order_by = ["purchase_date", "record_id"]
    gap = micros_between("previous.purchase_date", "purchase_date")
    return (
        ordered.SlicedWindow(deliveries, [key], order_by)
        .scan(
            deduplicate_deliveries(deliveries),
            previous=ordered.lag_row(*order_by, *lag_cols),
        )
        .where(gap <= max_gap_micros)
        .withColumn("previous_record_id", F.col("previous.record_id"))
        .withColumn("gap_ms", floor_divide(gap, MILLISECOND))
    )


def double_charges(purchases: DataFrame) -> DataFrame:
    """Find purchases repeated within a minute and classify them as resent or rung up twice."""
    deliveries = purchases.where(rules.has_card() & rules.has_date()).select(
        "record_id",
        purchase_fingerprint().alias("fingerprint"),
        "purchase_date",
        money.line_amount().alias("amount"),
    )
    is_same_date = F.col("previous.purchase_date") == F.col("purchase_date")
    duplicate_kind = (
        F.when(is_same_date, "resent").otherwise("rung_twice").alias("kind")
    )
    return _filter_within_gap(deliveries, "fingerprint", DOUBLE_CHARGE_WINDOW).select(
        "record_id", "previous_record_id", "gap_ms", duplicate_kind, "amount"
    )


def find_store_hops(purchases: DataFrame) -> DataFrame:
    """Find card uses within ten minutes of the card's previous use, at a different store."""
    eligible = purchases.where(rules.has_date() & F.isnotnull("store_id"))
    card_uses = with_pushdown_barrier(
        eligible, "card", cards.card_identity("card_number")
    )
    deliveries = card_uses.where(F.isnotnull("card")).select(
        "record_id",
        "card",
        "purchase_date",
        "store_id",
        cards.masked_card("card_number").alias("masked_card"),
    )
    hops = (
        _filter_within_gap(deliveries, "card", STORE_HOP_WINDOW, "store_id")
        .withColumn("previous_store_id", F.col("previous.store_id"))
        .where(F.col("previous_store_id") != F.col("store_id"))
    )
    return hops.select(
        "record_id",
        "store_id",
        "previous_record_id",
        "previous_store_id",
        "gap_ms",
        "masked_card",
    )


def find_refund_outliers(purchases: DataFrame) -> DataFrame:
    """Compare each cashier's refund rate with the pooled rate of the store's other cashiers."""
    records = select_unique_records(
        purchases.where(F.isnotnull("store_id") & F.isnotnull("employee_id")),
        "store_id",
        "employee_id",
        (F.col("quantity") < 0).alias("is_refund"),
    )
    cashier_counts = records.groupBy("store_id", "employee_id").agg(
        F.count("*").alias("record_count"),
        F.count_if("is_refund").alias("refund_count"),
    )
    with_store_totals = with_group_aggregates(
        cashier_counts,
        ["store_id"],
        ["employee_id"],
        store_records=F.sum("record_count"),
        store_refunds=F.sum("refund_count"),
    )
    cashier_records = F.col("record_count")
    cashier_refunds = F.col("refund_count")
    peer_records = F.col("store_records") - cashier_records
    peer_refunds = F.col("store_refunds") - cashier_refunds

    def multiply_as_decimal(left: Column, right: Column) -> Column:
        return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")

    # Cross-multiply instead of dividing so that rounding cannot affect borderline cases.
    exceeds_threshold = multiply_as_decimal(
        cashier_refunds, peer_records
    ) > multiply_as_decimal(peer_refunds * REFUND_RATE_FACTOR, cashier_records)
    return with_store_totals.select(
        *cashier_counts.columns,
        (cashier_refunds / cashier_records).alias("refund_rate"),
        F.try_divide(peer_refunds, peer_records).alias("peer_rate"),
        ((cashier_refunds >= MIN_REFUNDS) & exceeds_threshold).alias("flagged"),
    )


def match_refunds_to_sales(purchases: DataFrame) -> DataFrame:
    """As-of join each refund to the latest sale of that item to the buyer, and add a ``finding``.

    Buyers are identified by customer id and card, because all walk-in customers share one id.
    """
    keys = ["customer_id", "card", "item_purchased"]
    order_by = ["purchase_date", "is_refund", "record_id"]
    has_card = F.length("card") > 0
    deliveries = (
        purchases.where(F.col("quantity") != 0)
        .withColumn(
            "card", F.coalesce(F.hex(cards.card_digest("card_number")), F.lit(""))
        )
        .dropna(subset=[*keys, "purchase_date"])
        .withColumn("is_refund", F.col("quantity") < 0)
        .where(has_card | F.col("is_refund"))
        .select(*keys, *order_by, "employee_id", "price")
    )
    sale = F.when(~F.col("is_refund"), F.struct("purchase_date", "record_id", "price"))
    finding = (
        F.when(~has_card, "no_card")
        .when(F.isnull("sale"), "no_sale")
        .when(money.is_above(F.col("price"), F.col("sale.price")), "above_sale_price")
        .otherwise("matched")
    )
    return (
        ordered.SlicedWindow(deliveries, keys, order_by)
        .scan(deduplicate_deliveries(deliveries), sale=ordered.running_max(sale))
        .where("is_refund")
        .select(
            "record_id",
            "employee_id",
            "price",
            F.col("sale.record_id").alias("sale_record_id"),
            F.col("sale.price").alias("sale_price"),
            whole_days_between("sale.purchase_date", "purchase_date").alias(
                "days_since_sale"
            ),
            finding.alias("finding"),
        )
    )


def compute_price_deviations(purchases: DataFrame) -> DataFrame:
    """Compare the watched employee's prices with the peer median for the same item and month."""
    price = F.col("price")
    group_keys = ["item_purchased", "month"]
    eligible = purchases.where(
        rules.has_card()
        & rules.has_date()
        & F.isnotnull("item_purchased")
        & (price > 0)
        & money.is_finite(price)
    ).withColumn("month", utc_month("purchase_date"))
    is_watched = rules.is_watched_employee()
    watched_purchases = select_unique_records(
        eligible.where(is_watched), *group_keys, "price"
    )
    peer_purchases = eligible.where(~is_watched.eqNullSafe(True))
    peer_medians = (
        ordered.SlicedWindow(peer_purchases, group_keys, ["price"])
        .ranks(select_unique_records(peer_purchases, *group_keys, "price"))
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("peer_count"),
            ordered.exact_percentile("price", 50).alias("usual_price"),
        )
    )
    return salted_join(
        watched_purchases, peer_medians, group_keys, ["record_id"], "left"
    ).select(
        "record_id",
        "item_purchased",
        "price",
        F.coalesce("peer_count", F.lit(0)).alias("peer_count"),
        "usual_price",
        (price / F.col("usual_price")).alias("price_ratio"),
    )


def draw_audit_sample(purchases: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample ``size`` records per cashier. The sample depends only on the seed and record ids."""
    records = select_unique_records(
        purchases.where(
            rules.has_card() & rules.has_date() & F.isnotnull("employee_id")
        ),
        "employee_id",
        "purchase_date",
        "item_purchased",
    )
    sample_hash = F.xxhash64(F.lit(seed), "record_id")
    sampled = get_top_n_per_key(
        records, ["employee_id"], [sample_hash, "record_id"], size, "draw_no"
    )
    counts = records.groupBy("employee_id").agg(F.count("*").alias("employee_records"))
    return sampled.join(counts, "employee_id").select(
        "employee_id",
        "draw_no",
        "employee_records",
        "record_id",
        "purchase_date",
        "item_purchased",
    )
