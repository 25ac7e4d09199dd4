"""File sinks with one directory each for the topics, the security table and the quarantine."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillflow.operators.encoding import parse_topic, encode_topic_messages
from tillflow.operators.outputs import OUTPUTS, TOPICS, select_output_records
from tillflow.operators.validation import (
    QUARANTINE_SCHEMA,
    get_accepted_purchases,
    get_dead_letters,
)
from tillflow.schemas import MESSAGE_ID, MESSAGE_ID_SCHEMA
from tillflow.sinks.tables import Sink, Table


class OutputFolders:
    """Writes validated messages to output tables under a root directory and reads them back.

    Every stored row includes the partition, offset and arrival time of its source message.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.quarantine = Table(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def table(self, name: str) -> Table:
        """Return an output's table: binary key and JSON value for topics, else typed columns."""
        payload_schema = (
            "key binary, value string"
            if name in TOPICS
            else OUTPUTS[name].layout.schema
        )
        schema = f"{MESSAGE_ID_SCHEMA}, arrived_at timestamp, {payload_schema}"
        return Table(self.spark, f"{self.root}/{name}", schema)

    def sinks(self, outputs: Collection[str] = tuple(OUTPUTS)) -> list[Sink]:
        """Return sinks for validated messages: one per output and one for the quarantine."""
        return [
            *[partial(self._write_output, name) for name in outputs],
            self._write_quarantine,
        ]

    def _write_output(self, name: str, validated_df: DataFrame, load: str) -> None:
        if name in TOPICS:
            output_df = encode_topic_messages(
                get_accepted_purchases(validated_df),
                *MESSAGE_ID,
                "arrived_at",
                topics=[name],
            )
        else:
            output_df = select_output_records(
                get_accepted_purchases(validated_df), name, *MESSAGE_ID, "arrived_at"
            )
        self.table(name).append(output_df, load)

    def _write_quarantine(self, validated_df: DataFrame, load: str) -> None:
        self.quarantine.append(get_dead_letters(validated_df), load)

    def read(self, name: str, *extra_columns: Column) -> DataFrame:
        """Read an output as typed columns, decoding topic messages as a consumer would."""
        stored_df = self.table(name).read().drop("arrived_at")
        return (
            parse_topic(stored_df, name, *MESSAGE_ID, *extra_columns)
            if name in TOPICS
            else stored_df
        )
