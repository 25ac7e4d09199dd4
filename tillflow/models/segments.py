"""Segment reward accounts by recency, frequency and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import whole_days_between
from tillflow.models.fitting import feature_vector, with_clusters
from tillflow.operators.rewards import compute_earned_points
from tillflow.session import checkpoint
from tillflow.sources.tables import read_purchases

FEATURE_COLUMNS = ("idle_days", "purchase_count", "total_points")


def segment_accounts(purchases: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster accounts with k-means on three log-transformed, standardised features."""
    totals = checkpoint(
        compute_earned_points(purchases, "arrived_at")
        .groupBy("reward_id")
        .agg(
            F.max("arrived_at").alias("last_arrival"),
            F.count("*").alias("purchase_count"),
            F.sum("points").alias("total_points"),
        )
    )
    latest_arrival = F.timestamp_micros(
        F.lit(totals.agg(F.unix_micros(F.max("last_arrival"))).first()[0])
    )
    accounts = totals.withColumn(
        "idle_days", whole_days_between("last_arrival", latest_arrival)
    )

    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in FEATURE_COLUMNS]
    moments = accounts.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    scaled_features = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, moments)
    ]
    account_features = accounts.withColumn("features", feature_vector(scaled_features))
    return with_clusters(account_features, "reward_id", num_segments, "segment").select(
        "reward_id", *FEATURE_COLUMNS, "segment"
    )


def reward_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reward accounts into five segments for targeted offers.

    Returns one row per account with its idle days, purchases and points. Segment ids are unordered.
    """
    return segment_accounts(read_purchases(spark, data_dir))
