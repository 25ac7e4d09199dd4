"""Reprocessing jobs: backfill days from the retained topic and redrive repaired dead letters."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import money, rules
from tillflow.functions.times import utc_day, utc_midnight
from tillflow.operators.outputs import OUTPUTS, with_derived_fields
from tillflow.operators.validation import get_dead_letters, validate_messages
from tillflow.scale.groups import get_latest_per_key
from tillflow.scale.partitions import use_all_cores
from tillflow.schemas import MASKED_PURCHASE, MESSAGE_ID, MESSAGE_ID_SCHEMA
from tillflow.session import checkpoint, resolve_output_dir
from tillflow.sinks.tables import DailyTable, KeyedTable, store
from tillflow.sources.tables import read_messages, read_table

REJECTED = "rejected"
_KEY_COLUMNS = {
    None: {},
    "msg_key": {"msg_key": "string"},
    "time_key": {"time_key": "bigint"},
}
# Column names and data types for each output.
_OUTPUT_SCHEMAS = {
    **{
        name: _KEY_COLUMNS[output.key]
        | {f.column: f.kind for f in output.layout.fields}
        for name, output in OUTPUTS.items()
    },
    REJECTED: {"raw_key": "binary", "msg_value": "binary", "reasons": "array<string>"},
}


class DailyOutputs:
    """The six typed outputs and the rejected messages, partitioned by output and arrival day.

    They share one manifest, so a reload updates all seven atomically in a single write.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        dtypes = {
            name: dtype
            for cols in _OUTPUT_SCHEMAS.values()
            for name, dtype in cols.items()
        }
        payload_schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
        schema = (
            f"{MESSAGE_ID_SCHEMA}, arrived_at timestamp, {payload_schema}, "
            "output_name string, arrival_day date"
        )
        self.table = DailyTable(
            spark, f"{root}/daily", schema, ["output_name", "arrival_day"]
        )

    def reload(
        self,
        messages: DataFrame,
        first_day: dt.date | None = None,
        last_day: dt.date | None = None,
    ) -> None:
        """Rebuild a range of arrival days (all by default) from a single scan of the messages."""
        arrived_at = F.col("arrived_at")
        if first_day:
            messages = messages.where(arrived_at >= utc_midnight(F.lit(first_day)))
        if last_day:
            messages = messages.where(
                arrived_at < utc_midnight(F.date_add(F.lit(last_day), 1))
            )
        # Rebalance by day before the fan-out to limit the file count; large days are still split.
        by_day = messages.withColumn("day", utc_day(arrived_at)).hint(
            "rebalance", "day"
        )
        self.table.replace_days(_build_output_rows(by_day), first_day, last_day)

    def read(self, name: str) -> DataFrame:
        """Read one output with its own schema. Other outputs' partitions are pruned."""
        df = self.table.read().where(F.col("output_name") == name)
        output_df = df.select(
            *MESSAGE_ID, "arrived_at", *_OUTPUT_SCHEMAS[name], "arrival_day"
        )
        return output_df.withColumnRenamed("raw_key", "msg_key")


def _build_output_rows(messages: DataFrame) -> DataFrame:
    """Return one row per message and destination output. Other outputs' columns are null."""
    output_name = F.col("output_name")
    is_rejected = F.col("blocks_all")
    routes = [
        F.when(~is_rejected & output.takes(), name) for name, output in OUTPUTS.items()
    ]
    outputs_by_column = defaultdict(list)
    for name, columns in _OUTPUT_SCHEMAS.items():
        for column in columns:
            outputs_by_column[column].append(name)
    return (
        with_derived_fields(validate_messages(messages, outputs=[]))
        .withColumn(
            "output_name", F.explode(F.array(*routes, F.when(is_rejected, REJECTED)))
        )
        .where(output_name.isNotNull())
        .select(
            *MESSAGE_ID,
            "arrived_at",
            *[
                F.when(output_name.isin(names), F.col(c)).alias(c)
                for c, names in outputs_by_column.items()
            ],
            output_name,
            utc_day("arrived_at").alias("arrival_day"),
        )
    )


def transaction_fanout_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Backfill the outputs from stored messages, e.g. after a rule change, and return row counts.

    The six outputs and the rejected messages are each partitioned by UTC arrival day.
    The selected days (all by default) are overwritten; other days are left unchanged.
    """
    outputs = DailyOutputs(spark, resolve_output_dir(spark, output_dir))
    outputs.reload(read_messages(spark, data_dir), first_day, last_day)
    return (
        outputs.table.read()
        .groupBy("output_name", "arrival_day")
        .agg(
            F.count("*").alias("row_count"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def _retry_with_repairs(rejected: DataFrame, repairs: DataFrame) -> DataFrame:
    """Validate each message's latest repair as a new delivery and add a ``status`` column."""
    latest_repairs = get_latest_per_key(
        repairs, MESSAGE_ID, ["repaired_at", "repair_id"]
    )
    original = F.struct("msg_key", "msg_value", "reasons").alias("original")
    repaired = rejected.select(*MESSAGE_ID, "arrived_at", "msg_key", original).join(
        latest_repairs, list(MESSAGE_ID), "left"
    )
    status = (
        F.when(F.isnull("repair_id"), "unrepaired")
        .when(F.col("blocks_all"), "still_rejected")
        .otherwise("recovered")
    )
    return validate_messages(repaired).withColumn("status", status)


def redrive(rejected: DataFrame, repairs: DataFrame, root: str) -> DataFrame:
    """Reprocess quarantined messages with their repairs and return the outcome for each.

    Recovered purchases are masked and upserted into a table keyed by partition and offset. All
    other messages are written to the remaining quarantine in their original form.
    """
    keys = list(MESSAGE_ID)
    outcomes = checkpoint(_retry_with_repairs(rejected, repairs))
    is_recovered = F.col("status") == "recovered"

    schema = f"{MESSAGE_ID_SCHEMA}, repair_id bigint, msg_key string, {MASKED_PURCHASE.schema}"
    table = KeyedTable(
        rejected.sparkSession, f"{root}/recovered_purchases", schema, keys
    )
    existing = table.read().select(*keys, F.col("repair_id").alias("merged_repair"))
    # Upsert a message when its repair is new; delete it when a later repair fails validation.
    is_changed = ~F.when(is_recovered, F.col("repair_id")).eqNullSafe(
        F.col("merged_repair")
    )
    changes = (
        outcomes.where(F.isnotnull("repair_id"))
        .join(existing, keys, "left")
        .where(is_changed)
    )
    table.upsert(changes.withColumn("deleted", ~is_recovered))

    remaining = outcomes.where(~is_recovered)
    store(
        remaining.select(*keys, "arrived_at", "original.*", "repair_id", "status"),
        f"{root}/remaining_quarantine",
    )

    recovered = table.read().select(
        *keys,
        "repair_id",
        rules.reward_id().alias("reward_id"),
        money.line_amount().alias("amount"),
        "masked_card",
    )
    return outcomes.select(*keys, "repair_id", "status").join(
        recovered, [*keys, "repair_id"], "left"
    )


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover rejected purchases by applying the repairs submitted for their messages.

    Only a message's latest repair is applied. Returns one row per rejected message: unrepaired,
    still_rejected, or recovered with its account, amount and masked card.
    """
    validated = validate_messages(use_all_cores(read_messages(spark, data_dir)))
    return redrive(
        get_dead_letters(validated).where("blocks_all"),
        read_table(spark, data_dir, "message_repairs"),
        resolve_output_dir(spark, output_dir),
    )
