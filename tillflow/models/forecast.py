"""Top-down forecast of daily purchases per zip code.

A single zip code is too noisy to estimate a trend or weekly seasonality. Both are fitted on
chain-wide totals, and the forecast is allocated to zip codes by their recent share of purchases.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import rules
from tillflow.functions.times import utc_day
from tillflow.scale.groups import select_unique_records
from tillflow.session import checkpoint
from tillflow.sources.tables import read_purchases

CUTOFF = dt.date(2024, 4, 8)
HISTORY_WEEKS = 22
FORECAST_WEEKS = 2
HALF_LIFE_WEEKS = 6


def _forecast_chain_totals(daily_totals: np.ndarray) -> list[float]:
    """Forecast daily totals from a linear trend in weekly totals, split by day-of-week share."""
    weeks = daily_totals.reshape(-1, 7)
    weeks = weeks[np.argmax(weeks.any(axis=1)) :]
    week_offsets = np.arange(-len(weeks), 0)
    weights = np.sqrt(2.0 ** (week_offsets / HALF_LIFE_WEEKS))
    trend = np.polyfit(
        week_offsets, weeks.sum(axis=1), deg=1 if len(weeks) >= 4 else 0, w=weights
    )
    weekly_forecast = np.polyval(trend, np.arange(FORECAST_WEEKS)).clip(min=0)
    return (
        np.outer(weekly_forecast, weeks.sum(axis=0) / max(weeks.sum(), 1))
        .ravel()
        .tolist()
    )


def forecast_demand(purchases: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Return forecast and actual record counts per zip code and day, starting at the cutoff."""
    day, record_count = F.col("day"), F.col("records")
    in_range = (
        purchases.where(rules.has_card() & F.isnotnull("zip_code"))
        .withColumn("day", F.datediff(utc_day("purchase_date"), F.lit(cutoff)))
        .where(day.between(-7 * HISTORY_WEEKS, 7 * FORECAST_WEEKS - 1))
    )
    daily_counts = checkpoint(
        select_unique_records(in_range, "zip_code", "day")
        .groupBy("zip_code", "day")
        .agg(F.count("*").alias("records"))
    )
    history = daily_counts.where(day < 0)

    chain_totals = np.zeros(7 * HISTORY_WEEKS)
    for past_day, total in history.groupBy("day").agg(F.sum(record_count)).collect():
        chain_totals[past_day] = total
    half_life = 7 * HALF_LIFE_WEEKS
    weighted_total = float(
        chain_totals @ 2.0 ** (np.arange(-len(chain_totals), 0) / half_life)
    )
    share = F.sum(record_count * F.pow(F.lit(2.0), day / half_life)) / weighted_total

    return (
        history.groupBy("zip_code")
        .agg(share.alias("share"))
        .select(
            "*",
            F.posexplode(F.lit(_forecast_chain_totals(chain_totals))).alias(
                "day", "chain_count"
            ),
        )
        .join(daily_counts.where(day >= 0), ["zip_code", "day"], "left")
        .select(
            "zip_code",
            F.date_add(F.lit(cutoff), day).alias("forecast_day"),
            F.coalesce(record_count, F.lit(0)).alias("actual_count"),
            (F.col("share") * F.col("chain_count")).alias("forecast_count"),
        )
    )


def zip_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Forecast each zip code's daily purchases two weeks ahead from 22 weeks of history.

    Returns one row per zip code and day, with both the actual and the forecast count.
    """
    return forecast_demand(read_purchases(spark, data_dir), cutoff)
