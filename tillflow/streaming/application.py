"""The purchase application: fans out one input stream to five topics and a security table."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.outputs import OUTPUTS, TOPICS
from tillflow.operators.validation import require_valid, validate_messages
from tillflow.scale.partitions import use_all_cores
from tillflow.schemas import MESSAGE_ID
from tillflow.sinks.broker import create_producer_sink, build_producer_records
from tillflow.sinks.console import print_outputs
from tillflow.sinks.folders import OutputFolders
from tillflow.sinks.tables import Sink
from tillflow.sources.broker import Broker, as_messages, subscribe
from tillflow.streaming.runner import run_stream


@dataclass(frozen=True)
class Application:
    """Application configuration and entry points. Each ``run`` method executes one bounded run.

    Outputs and checkpoints are stored in ``<output_dir>/<application_id>``. The next run with the
    same id resumes from the checkpoint without data loss or duplicates.
    """

    spark: SparkSession
    output_dir: str
    application_id: str = "tillflow"
    run_seconds: float | None = 135
    """Run duration. If None, the run stops once all available input is processed."""
    outputs: Collection[str] = tuple(OUTPUTS)
    fail_fast: bool = False
    """Fail on a message that is invalid for at least one output, instead of quarantining it."""
    strict: bool = False
    """Also reject messages with an English-format date, a nested value or an unknown field."""
    also: Sequence[Sink] = (print_outputs,)
    """Additional sinks that receive every validated batch. Defaults to the console."""

    @property
    def folders(self) -> OutputFolders:
        """The output folders for this application id."""
        return OutputFolders(self.spark, f"{self.output_dir}/{self.application_id}")

    def run(self, messages: DataFrame) -> OutputFolders:
        """Decode and mask each message in the input stream and write it to its outputs."""
        return self.run_into(messages, self.folders.sinks(self.outputs))

    def run_on_broker(self, broker: Broker) -> OutputFolders:
        """Consume the input topic from the earliest offset and produce to the same broker."""
        return self.run_as_relay(
            subscribe(self.spark, broker), create_producer_sink(broker)
        )

    def run_as_relay(self, records: DataFrame, producer_sink: Sink) -> OutputFolders:
        """Convert consumed records to output topic records and write them to ``producer_sink``.

        Only the security table and the quarantine are written to folders.
        """
        topics = [name for name in self.outputs if name in TOPICS]
        tables = [name for name in self.outputs if name not in TOPICS]

        def publish(validated: DataFrame, load_id: str) -> None:
            producer_sink(build_producer_records(validated, topics), load_id)

        return self.run_into(
            as_messages(records), [publish, *self.folders.sinks(tables)]
        )

    def run_into(self, messages: DataFrame, sinks: Sequence[Sink]) -> OutputFolders:
        """Decode, validate and mask each micro-batch once, then write it to the given sinks."""

        def validate_batch(batch: DataFrame) -> DataFrame:
            validated = validate_messages(
                use_all_cores(batch), self.outputs, self.strict
            )
            return require_valid(validated) if self.fail_fast else validated

        folders = self.folders
        sinks = [*sinks, *self.also]
        run_stream(
            messages,
            sinks,
            folders.root,
            run_seconds=self.run_seconds,
            prepare=validate_batch,
        )
        return folders


def read_deliveries(folders: OutputFolders) -> DataFrame:
    """Return the key and identifying fields of every row stored in the six outputs."""

    def read_output(name: str) -> DataFrame:
        key = OUTPUTS[name].key
        out_key = (F.col(key) if key else F.lit(None)).cast("string")
        output_df = folders.read(name).withColumnRenamed("purchase_total", "amount")
        available_cols = [
            c for c in ("masked_card", "reward_id", "amount") if c in output_df.columns
        ]
        return output_df.select(
            F.lit(name).alias("output_name"),
            *MESSAGE_ID,
            out_key.alias("out_key"),
            *available_cols,
        )

    deliveries = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(read_output, OUTPUTS),
    )
    return deliveries.select(
        "output_name", *MESSAGE_ID, "out_key", "masked_card", "reward_id", "amount"
    )


def audit_deliveries(folders: OutputFolders) -> DataFrame:
    """Return row counts, distinct message counts and offset ranges per output and partition.

    A ``row_count`` above ``message_count`` indicates duplicates.
    """
    return (
        read_deliveries(folders)
        .groupBy("output_name", "msg_partition")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("msg_offset").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
