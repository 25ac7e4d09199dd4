"""Security audit stream driven by a watch list of employees and time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions import rules
from tillflow.operators.routing import filter_by_watch_list
from tillflow.schemas import SECURITY_ENTRY
from tillflow.session import resolve_output_dir
from tillflow.sinks.tables import Table
from tillflow.sources.tables import read_table, stream_table
from tillflow.streaming.deduplication import deduplicate_records
from tillflow.streaming.runner import run_stream


def watchlist_security_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each purchase processed by an employee while they were on the watch list.

    Employee ids are matched case-insensitively. Time ranges are start-inclusive and end-exclusive,
    and a null bound means unbounded. Each record is written once, with its lowest matching watch id.
    """
    root = f"{resolve_output_dir(spark, output_dir)}/watchlist"
    purchases = stream_table(spark, data_dir, "purchase_records")
    matched_purchases = filter_by_watch_list(
        purchases.where(rules.has_card() & rules.has_date()),
        read_table(spark, data_dir, "watched_employees"),
    )
    entries = deduplicate_records(
        matched_purchases, "watch_id", *SECURITY_ENTRY.columns
    )
    security_table = Table(spark, f"{root}/security", entries.schema)
    run_stream(entries, [security_table.append], root)
    return security_table.read()
