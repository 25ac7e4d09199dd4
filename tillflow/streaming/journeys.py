"""Streaming customer journeys: sessionization and coffee-to-electronics purchase matching.

Records can arrive arbitrarily late and change previously computed results. History is therefore
stored in tables, and each micro-batch reads only the time ranges around its own records.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import money, rules
from tillflow.functions.times import DAY, period_number
from tillflow.operators import journeys
from tillflow.scale.joins import salted_join
from tillflow.session import checkpoint, resolve_output_dir
from tillflow.sinks.tables import KeyedTable
from tillflow.sources.tables import stream_table
from tillflow.streaming.deduplication import deduplicate_records
from tillflow.streaming.runner import run_stream

_MAX_DAYS = 4096
_MAX_SPANS = 16


def _build_date_pruning_filter(
    batch: DataFrame, start_col: str, end_col: str
) -> Column:
    """Build a Parquet pushdown filter that keeps at least the rows within a day of the batch.

    The batch's dates are split into a few ranges at their largest gaps, so that one incorrect
    point-of-sale clock does not force a scan of the entire history.
    """
    days_df = batch.select(period_number("purchase_date", DAY)).distinct()
    days = sorted(day for (day,) in days_df.take(_MAX_DAYS + 1))
    if not days or len(days) > _MAX_DAYS:
        return F.lit(bool(days))
    indices_by_gap = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])
    split_indices = sorted(indices_by_gap[: _MAX_SPANS - 1])
    predicate = F.lit(False)
    for start, stop in zip([0, *split_indices], [*split_indices, len(days)]):
        predicate |= (
            F.col(end_col) >= F.timestamp_micros(F.lit((days[start] - 1) * DAY))
        ) & (F.col(start_col) < F.timestamp_micros(F.lit((days[stop - 1] + 2) * DAY)))
    return predicate


def _stream_customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = stream_table(spark, data_dir, "purchase_records")
    return purchases.where(
        rules.has_card() & rules.has_date() & F.isnotnull("customer_id")
    )


def _update_sessions(sessions: KeyedTable, batch: DataFrame, load: str) -> None:
    def filter_candidate_sessions(versions: DataFrame) -> DataFrame:
        # session_end never decreases, so newer versions of a matching session also match.
        candidates = versions.where(
            _build_date_pruning_filter(batch, "session_start", "session_end")
        )
        return candidates.join(
            batch.select("customer_id").distinct(), "customer_id", "left_semi"
        )

    existing = (
        sessions.read()
        if sessions.is_new()
        else sessions.read(filter_candidate_sessions)
    )
    sessions.upsert(journeys.compute_session_changes(existing, batch), load)


def customer_sessions_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of customer sessions that groups line items into visits.

    A session ends after more than 30 minutes without a purchase. A late record may bridge two
    stored sessions, which are then merged. Open sessions are included in the result.
    """
    root = f"{resolve_output_dir(spark, output_dir)}/shopping_trips"
    sessions = KeyedTable(
        spark,
        f"{root}/sessions",
        journeys.SESSION_SCHEMA,
        keys=["customer_id", "session_start"],
        sort_by=["session_start"],
    )
    records = deduplicate_records(
        _stream_customer_purchases(spark, data_dir),
        "customer_id",
        "purchase_date",
        money.points(money.line_amount()).alias("points"),
    )
    run_stream(records, [partial(_update_sessions, sessions)], root)
    return sessions.read()


def _update_matches(
    history: KeyedTable, matches: KeyedTable, batch: DataFrame, load: str
) -> None:
    def filter_candidate_purchases(versions: DataFrame) -> DataFrame:
        bucket = period_number("purchase_date", journeys.FOLLOW_UP_WINDOW)
        batch_buckets = batch.select(
            "customer_id", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
        )
        candidates = versions.where(
            _build_date_pruning_filter(batch, "purchase_date", "purchase_date")
        )
        return salted_join(
            candidates.withColumn("slot", bucket),
            batch_buckets.distinct(),
            ["customer_id", "slot"],
            ["record_id"],
        ).drop("slot")

    records = batch.withColumn("is_new", F.lit(True))
    if not history.is_new():
        existing = checkpoint(history.read(filter_candidate_purchases))
        records = records.unionByName(existing.withColumn("is_new", F.lit(False)))
    matches.upsert(journeys.find_new_follow_ups(records), load)
    history.upsert(batch.distinct(), load)


def coffee_then_electronics_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each electronics purchase to the customer's latest coffee in the preceding 20 minutes.

    The records may arrive in either order. A late-arriving coffee purchase that is closer in time
    replaces the stored match. Timestamp ties are broken by the highest record id.
    """
    root = f"{resolve_output_dir(spark, output_dir)}/follow_ups"
    records = (
        _stream_customer_purchases(spark, data_dir)
        .select(
            "record_id", "customer_id", "purchase_date", rules.branch().alias("topic")
        )
        .where(F.isnotnull("topic"))
    )
    history = KeyedTable(
        spark,
        f"{root}/history",
        records.schema,
        ["record_id"],
        sort_by=["purchase_date"],
    )
    matches = KeyedTable(
        spark, f"{root}/matches", journeys.FOLLOW_UP_SCHEMA, ["electronics_record_id"]
    )
    run_stream(records, [partial(_update_matches, history, matches)], root)
    return matches.read()
