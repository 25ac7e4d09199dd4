"""Predict which customers will buy again within four weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import utc_day, utc_midnight, whole_days_between
from tillflow.models.fitting import feature_vector, fit_binary_classifier
from tillflow.scale.groups import select_unique_records
from tillflow.session import checkpoint
from tillflow.sources.tables import read_purchases

CUTOFF = dt.date(2024, 3, 25)
HORIZON = dt.timedelta(days=28)


def _build_customer_features(visits: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build customer features as of the cutoff; ``label`` marks a purchase within the horizon."""
    day = F.col("day")
    before_cutoff = day < cutoff
    last_arrival = F.max(F.when(before_cutoff, F.col("last_arrival")))
    customers = (
        visits.groupBy("customer_id")
        .agg(
            F.sum(F.when(before_cutoff, F.col("records"))).alias("purchase_count"),
            whole_days_between(last_arrival, utc_midnight(F.lit(cutoff))).alias(
                "idle_days"
            ),
            F.datediff(F.lit(cutoff), F.min(day)).alias("known_days"),
            F.count_if(before_cutoff).alias("visits"),
            F.count_if(before_cutoff & (day >= cutoff - HORIZON)).alias(
                "recent_visits"
            ),
            F.bool_or(~before_cutoff & (day < cutoff + HORIZON)).alias("label"),
        )
        .where(F.col("visits") > 0)
    )
    idle_days = F.col("idle_days")
    visits = F.col("visits")
    # Visits per day while the customer was active, smoothed towards one visit every 14 days.
    visit_rate = visits / (F.col("known_days") - idle_days + 14)
    missed_visits = idle_days * visit_rate
    features = [
        F.log1p(idle_days),
        F.log(visits),
        F.log1p("recent_visits"),
        F.log("known_days"),
        F.log(visit_rate),
        F.log1p(missed_visits),
        F.least(missed_visits, F.lit(10.0)),
    ]
    return customers.withColumn("features", feature_vector(features))


def score_returns(purchases: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Return each customer's probability of buying again after the cutoff, and the actual outcome.

    The model is trained as of four weeks earlier, so all training outcomes precede the cutoff.
    """
    visits = checkpoint(
        select_unique_records(
            purchases.where(F.isnotnull("customer_id")), "customer_id", "arrived_at"
        )
        .groupBy("customer_id", utc_day("arrived_at").alias("day"))
        .agg(F.count("*").alias("records"), F.max("arrived_at").alias("last_arrival"))
    )
    predict = fit_binary_classifier(_build_customer_features(visits, cutoff - HORIZON))
    return predict(_build_customer_features(visits, cutoff)).select(
        "customer_id",
        "purchase_count",
        "idle_days",
        F.col("label").alias("came_back"),
        "score",
    )


def customer_return_scores(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Estimate repeat-purchase probability so that offers can target customers at risk of churn.

    Returns one row per customer seen before the cutoff. The score is the probability of a purchase
    in the next 28 days, trained only on earlier arrivals; ``came_back`` is the actual outcome.
    """
    return score_returns(read_purchases(spark, data_dir), cutoff)
