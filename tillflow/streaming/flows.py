"""API for applying user-defined mappers, predicates and actions to masked purchases."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import money, wire
from tillflow.operators.encoding import format_labelled_line
from tillflow.operators.outputs import get_masked_purchases
from tillflow.scale.partitions import use_all_cores
from tillflow.session import resolve_output_dir, run_concurrently
from tillflow.sinks.console import print_lines
from tillflow.sinks.tables import Sink, Table
from tillflow.sources.tables import stream_table
from tillflow.streaming.runner import run_stream

PREMIUM_AMOUNT = 100.0
# Metadata columns kept on each record but excluded from its serialized value.
ENVELOPE_COLUMNS = ("record_id", "arrived_at", "key")


@dataclass(frozen=True)
class Topics:
    """The topics that flows publish to, each stored as a table in a folder named after it."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> Table:
        """Return a topic's table: source ``record_id``, binary ``key`` and JSON ``value``."""
        schema = "record_id bigint, key binary, value string"
        return Table(self.spark, f"{self.root}/topics/{name}", schema)


FlowSink = Callable[[Topics, DataFrame, str], None]
"""A flow attached to a sink. Called with the output topics, the batch and the load id."""


@dataclass(frozen=True)
class Flow:
    """A chain of transformations applied to each batch of masked purchases.

    A record's key is the ``key`` column, and its value is every column not in ``ENVELOPE_COLUMNS``.
    Mappers and predicates are columns, so they may be native expressions or pandas UDFs. A flow can
    have any number of sinks, which are executed by :func:`run_flows`.
    """

    apply: Callable[[DataFrame], DataFrame] = lambda batch: batch

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Flow:
        """Append an arbitrary DataFrame transformation."""
        return Flow(lambda batch: func(self.apply(batch)))

    def map_values(self, **fields: Column) -> Flow:
        """Add or replace fields of each record."""
        return self.transform(lambda batch: batch.withColumns(fields))

    def select_values(self, **fields: Column) -> Flow:
        """Replace each record's value with the given fields."""
        return self.map_values(**fields).transform(
            lambda batch: batch.select(*ENVELOPE_COLUMNS, *fields)
        )

    def select_key(self, key: Column) -> Flow:
        """Re-key each record using an expression over its current key and fields."""
        return self.map_values(key=key)

    def where(self, predicate: Column) -> Flow:
        """Keep the records for which the predicate is true."""
        return self.transform(lambda batch: batch.where(predicate))

    def branch(self, **predicates: Column) -> dict[str, Flow]:
        """Route each record to the first matching branch. Unmatched records are dropped."""
        first_match = F.coalesce(
            *[F.when(predicate, name) for name, predicate in predicates.items()]
        )
        return {name: self.where(first_match == name) for name in predicates}

    def to(self, sink: Sink) -> FlowSink:
        """Attach the flow to a sink, such as a table's ``append``."""
        return lambda topics, batch, load_id: sink(self.apply(batch), load_id)

    def to_topic(self, name: str) -> FlowSink:
        """Return a sink that publishes to a topic. No other sink in the run may use that topic.

        Integer keys are serialized as eight big-endian bytes, and other keys as text. Values are
        serialized as JSON with explicit nulls, timestamps in epoch milliseconds and NaN quoted.
        """

        def publish(topics: Topics, batch: DataFrame, load_id: str) -> None:
            records = self.apply(batch)
            key = wire.serialize_key(records.schema["key"]).alias("key")
            topics.table(name).append(
                records.select("record_id", key, _encode_value(records)), load_id
            )

        return publish

    def print(self, label: str) -> FlowSink:
        """Return a sink that prints each record as ``[label]: key, {...}`` on the executors."""

        def print_records(records: DataFrame, load_id: str) -> None:
            print_lines(
                records.select(
                    format_labelled_line(
                        F.lit(label), F.col("key"), _encode_value(records)
                    )
                )
            )

        return self.to(print_records)

    def for_each(self, action: Callable[[Row], None]) -> FlowSink:
        """Return a sink that calls ``action`` on the executors at least once per record."""
        return self.to(lambda batch, load_id: batch.foreach(action))


def _encode_value(records: DataFrame) -> Column:
    return wire.serialize_value(
        [f for f in records.schema if f.name not in ENVELOPE_COLUMNS]
    ).alias("value")


def run_flows(
    purchases: DataFrame,
    flow_sinks: Sequence[FlowSink],
    output_dir: str | None = None,
    *,
    application_id: str = "flows",
    run_seconds: float | None = None,
) -> Topics:
    """Mask batch or streaming purchases, run every flow on them and return the output topics.

    Topics and streaming checkpoints are stored in ``output_dir`` under the application id.
    Streaming input is read once. Batch input may be too large to cache, so each flow scans only the
    rows and columns it needs.
    """
    spark = purchases.sparkSession
    topics = Topics(spark, f"{resolve_output_dir(spark, output_dir)}/{application_id}")
    sinks = [partial(flow_sink, topics) for flow_sink in flow_sinks]
    masked = get_masked_purchases(purchases).withColumnRenamed("msg_key", "key")
    if masked.isStreaming:
        run_stream(
            masked, sinks, topics.root, run_seconds=run_seconds, prepare=use_all_cores
        )
    else:
        load_id = uuid.uuid4().hex
        run_concurrently(spark, [partial(sink, masked, load_id) for sink in sinks])
    return topics


def user_function_topology(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route purchases to refund, premium and regular topics keyed by store, using every hook type.

    Amounts come from a native expression and item names are normalized by a pandas UDF. Refunds are
    also printed, and an action logs purchases without a finite amount.
    """

    @F.pandas_udf("string")
    def normalize_nfc(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFC")

    def log_invalid_amount(record: Row) -> None:
        logging.getLogger("tillflow").warning(
            "record %s has no finite amount", record.record_id
        )

    amount = F.col("amount")
    base_flow = (
        Flow().map_values(amount=money.line_amount()).select_key(F.col("store_id"))
    )
    branches = base_flow.where(money.is_finite(amount)).branch(
        refund=amount < 0, premium=amount >= PREMIUM_AMOUNT, regular=amount > 0
    )
    value_fields = {
        "item": normalize_nfc("item_purchased"),
        "masked_card": F.col("masked_card"),
    }
    tiers = {
        tier: flow.select_values(**value_fields, amount=amount)
        for tier, flow in branches.items()
    }
    flow_sinks = [
        *[flow.to_topic(tier) for tier, flow in tiers.items()],
        tiers["refund"].print("refund"),
        base_flow.where(~money.is_finite(amount)).for_each(log_invalid_amount),
    ]
    purchases = stream_table(spark, data_dir, "purchase_records")
    topics = run_flows(purchases, flow_sinks, output_dir, application_id="price_tiers")

    fields = F.from_json("value", "item string, masked_card string, amount double")
    return (
        _read_published(topics, tiers)
        .withColumns({"value": fields, "key": F.col("key").cast("string")})
        .select("record_id", F.col("topic").alias("tier"), "key", "value.*")
    )


def user_flow_publish_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split refunds and sales into two flows, each published to a topic and printed with a label.

    Refunds (rows with a negative quantity) are keyed by store, and all other rows by record id.
    Returns each stored message with its parsed fields and its console line.
    """
    branches = Flow().branch(refunds=F.col("quantity") < 0, sales=F.lit(True))
    key_cols = {"refunds": "store_id", "sales": "record_id"}
    value_fields = {
        "item": F.col("item_purchased"),
        "date": F.col("purchase_date"),
        "amount": money.line_amount(),
    }
    flow_sinks = []
    for name, branch in branches.items():
        flow = branch.select_key(F.col(key_cols[name])).select_values(**value_fields)
        flow_sinks += [flow.to_topic(name), flow.print(name)]
    purchases = stream_table(spark, data_dir, "purchase_records")
    topics = run_flows(
        purchases, flow_sinks, output_dir, application_id="refunds_and_sales"
    )

    topic, fields = F.col("topic"), F.col("fields")
    numeric_key = wire.bytes_to_long("key").cast("string")
    key = F.when(topic == "sales", numeric_key).otherwise(F.col("key").cast("string"))
    return (
        _read_published(topics, branches)
        .withColumn(
            "fields", F.from_json("value", "item string, date bigint, amount double")
        )
        .select(
            "record_id",
            topic,
            F.hex("key").alias("key_hex"),
            F.col("value").alias("payload"),
            fields["item"].alias("item"),
            fields["date"].alias("date_ms"),
            fields["amount"].alias("amount"),
            format_labelled_line(topic, key, F.col("value")),
        )
    )


def _read_published(topics: Topics, names: Sequence[str]) -> DataFrame:
    topic_dfs = [
        topics.table(name).read().withColumn("topic", F.lit(name)) for name in names
    ]
    return reduce(DataFrame.union, topic_dfs)
