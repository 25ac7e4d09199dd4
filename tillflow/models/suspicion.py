"""Score new purchases by the probability that the security team would flag them as suspicious."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import money, rules
from tillflow.functions.times import HOUR, period_number, utc_midnight
from tillflow.models.fitting import feature_vector, fit_binary_classifier
from tillflow.scale.groups import select_unique_records, get_latest_per_key
from tillflow.scale.joins import lookup_join
from tillflow.session import checkpoint
from tillflow.sources.tables import read_purchases, read_table

CUTOFF = dt.date(2024, 3, 11)
# Smooth each cashier's suspicious rate with this many pseudo-reviews at the chain-wide average.
PRIOR_REVIEW_COUNT = 10


def _build_features(cashier_excess_rate: Column) -> Column:
    quantity = F.col("quantity").cast("double")
    log_amount = F.log1p(
        F.least(F.abs(F.nanvl(money.line_amount(), F.lit(0.0))), F.lit(1e4))
    )
    return feature_vector(
        [
            log_amount,
            log_amount * log_amount,
            quantity < 0,
            F.log1p(F.least(F.abs(quantity), F.lit(100.0))),
            F.pmod(period_number("purchase_date", HOUR), F.lit(24)) < 6,
            (F.col("price") > 0) & (F.col("price") < F.col("usual_price") * 0.6),
            *[F.col("route") == name for name in rules.BRANCHES],
            cashier_excess_rate,
        ]
    )


def _get_modal_prices(records: DataFrame) -> DataFrame:
    """Return each item's modal price in buckets of about 10%. Unlike a mean, it resists typos."""
    price = F.col("price")
    return (
        records.where(money.is_finite(price) & (price > 0))
        .groupBy("item_purchased", F.exp(F.round(F.log(price), 1)).alias("level"))
        .count()
        .groupBy("item_purchased")
        .agg(F.max(F.struct("count", "level"))["level"].alias("usual_price"))
    )


def score_purchases(
    purchases: DataFrame, reviews: DataFrame, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Score records arriving on or after the cutoff, training on reviews of earlier records.

    Uses a logistic regression on amount, refunds, night hours, deep discounts and the review
    outcomes of the cashier's other purchases.
    """
    columns = ["employee_id", "item_purchased", "quantity", "price", "purchase_date"]
    route = rules.route().alias("route")
    before_cutoff = F.col("arrived_at") < utc_midnight(F.lit(cutoff))
    labels = get_latest_per_key(
        reviews.where(F.isnotnull("suspicious")),
        ["record_id"],
        ["reviewed_at", "review_id"],
    ).select("record_id", F.col("suspicious").cast("int").alias("label"))
    labelled = checkpoint(
        select_unique_records(purchases.where(before_cutoff), *columns, route).join(
            labels, "record_id"
        )
    )

    residual = F.col("label") - (labelled.agg(F.avg("label")).first()[0] or 0.0)
    cashier_aggs = [F.sum(residual).alias("excess"), F.count("*").alias("verdicts")]
    cashier_stats = checkpoint(labelled.groupBy("employee_id").agg(*cashier_aggs))
    modal_prices = checkpoint(_get_modal_prices(labelled))

    def with_history(records: DataFrame) -> DataFrame:
        records = lookup_join(
            records, cashier_stats, ["employee_id"], ["record_id"], "left"
        )
        return lookup_join(
            records, modal_prices, ["item_purchased"], ["record_id"], "left"
        )

    # Exclude each training row's own label from its cashier's rate to avoid target leakage.
    smoothed_count = F.col("verdicts") + PRIOR_REVIEW_COUNT
    leave_one_out_rate = (F.col("excess") - residual) / (smoothed_count - 1)
    predict = fit_binary_classifier(
        with_history(labelled).withColumn(
            "features", _build_features(leave_one_out_rate)
        )
    )
    new_records = with_history(
        select_unique_records(purchases.where(~before_cutoff), *columns, route)
    )
    return predict(
        new_records.withColumn(
            "features", _build_features(F.col("excess") / smoothed_count)
        )
    ).select("record_id", "employee_id", "score")


def suspicious_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Score new purchases by risk so that the security team can prioritise its reviews.

    Every record that arrived on or after the cutoff gets a probability of being flagged as
    suspicious. Training uses only the latest review with a non-null outcome per earlier record.
    """
    reviews = read_table(spark, data_dir, "purchase_reviews")
    return score_purchases(read_purchases(spark, data_dir), reviews, cutoff)
