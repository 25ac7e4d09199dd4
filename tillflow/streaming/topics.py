"""Jobs that run the full application or selected outputs over all available messages."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.rules import BRANCHES
from tillflow.functions.text import decode_utf8
from tillflow.operators.encoding import format_console_lines
from tillflow.operators.outputs import fan_out
from tillflow.operators.validation import get_accepted_purchases
from tillflow.schemas import MASKED_PURCHASE, MESSAGE_ID, MESSAGE_ID_SCHEMA
from tillflow.session import resolve_output_dir
from tillflow.sinks.console import print_outputs
from tillflow.sinks.folders import OutputFolders
from tillflow.sinks.tables import Table
from tillflow.sources.tables import stream_messages
from tillflow.streaming.application import Application, read_deliveries


def _build_run_once_application(
    application_id: str, spark: SparkSession, output_dir: str | None
) -> Application:
    root = resolve_output_dir(spark, output_dir)
    return Application(spark, root, application_id, run_seconds=None, also=[])


def _publish(
    outputs: Collection[str], spark: SparkSession, data_dir: str, output_dir: str | None
) -> OutputFolders:
    """Write only the given outputs, using a dedicated application id and checkpoint."""
    application = _build_run_once_application(
        "_".join(["only", *outputs]), spark, output_dir
    )
    return replace(application, outputs=outputs).run(stream_messages(spark, data_dir))


def transaction_fanout_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full application and return the messages delivered to each output.

    Every purchase with a card is routed to patterns and rewards. It is also routed to purchases if
    it has a date and a price above 5.00, to coffee or electronics by department, and to security if
    it has a date and was processed by employee 50. The result is read from the stored outputs.
    """
    application = Application(
        spark, resolve_output_dir(spark, output_dir), run_seconds=None
    )
    return read_deliveries(application.run(stream_messages(spark, data_dir)))


def strict_fanout_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full application with strict validation and return each message's destinations.

    In addition to messages that are null, malformed or missing a card, strict mode quarantines
    those with an English-format date, an object or array in a string field, or an unknown field.
    They are returned as "rejected", with their rejection reasons.
    """
    root = resolve_output_dir(spark, output_dir)
    application = Application(spark, root, "strict", run_seconds=None, strict=True)
    folders = application.run(stream_messages(spark, data_dir))
    delivered = read_deliveries(folders).select("output_name", *MESSAGE_ID, "out_key")
    rejected = folders.quarantine.read().where("blocks_all")
    return delivered.withColumn("reasons", F.array().cast("array<string>")).union(
        rejected.select(
            F.lit("rejected"), *MESSAGE_ID, decode_utf8(F.col("msg_key")), "reasons"
        )
    )


def patterns_topic_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish to the patterns topic for demand analysis, omitting names and card numbers.

    Each message with a card produces one record under its original key: zip code, item, date and
    amount. The amount is price times quantity, unrounded.
    """
    return _publish(["patterns"], spark, data_dir, output_dir).read("patterns")


def rewards_topic_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the loyalty points earned by each purchase to the rewards topic.

    The account id is "last name,first name", and the points are the amount truncated to an integer.
    Points are not aggregated here; ``reward_accumulator_stream`` maintains the balances.
    """
    return _publish(["rewards"], spark, data_dir, output_dir).read("rewards")


def purchases_topic_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish masked purchases with a unit price above 5.00 to the purchases topic.

    The key is the purchase date in epoch milliseconds, serialized as eight big-endian bytes.
    Purchases above the price threshold that have no date are quarantined.
    """
    folders = _publish(["purchases"], spark, data_dir, output_dir)
    return folders.read("purchases", F.hex("key").alias("key_hex")).select(
        *MESSAGE_ID, "time_key", "key_hex", *MASKED_PURCHASE.columns
    )


def department_topics_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route masked purchases to the coffee and electronics topics by department.

    Matching is case-insensitive but does not trim whitespace. Purchases without a department are
    quarantined.
    """
    folders = _publish(BRANCHES, spark, data_dir, output_dir)
    topic_dfs = [folders.read(name, F.lit(name).alias("topic")) for name in BRANCHES]
    return reduce(DataFrame.unionByName, topic_dfs)


def security_table_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a timestamped audit trail of purchases processed by the watched employee.

    The table contains no names or card numbers. Purchases without an employee are quarantined, as
    are the watched employee's purchases without a date.
    """
    return _publish(["security"], spark, data_dir, output_dir).read("security")


def dead_letter_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that are invalid for at least one output, so they can be repaired later.

    A null value, malformed JSON or a null card blocks all outputs. A null department, employee or
    date blocks only the outputs that need it. The quarantine keeps the original bytes.
    """
    application = _build_run_once_application("dead_letters", spark, output_dir)
    quarantine_sinks = application.folders.sinks(outputs=[])
    folders = application.run_into(stream_messages(spark, data_dir), quarantine_sinks)
    return folders.quarantine.read().select(
        *MESSAGE_ID,
        decode_utf8(F.col("msg_key")).alias("msg_key"),
        "reasons",
        "blocks_all",
    )


def console_feed_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Print the records routed to the five topics as ``[label]: key, Record{...}`` lines.

    The executors print every line and every security notice. The lines are also appended to a log
    table, whose contents are returned.
    """
    application = _build_run_once_application("console_feed", spark, output_dir)
    schema = f"{MESSAGE_ID_SCHEMA}, label string, line string"
    log_table = Table(spark, f"{application.folders.root}/log", schema)

    def write_log(validated: DataFrame, load_id: str) -> None:
        log_table.append(
            format_console_lines(
                fan_out(get_accepted_purchases(validated)), *MESSAGE_ID
            ),
            load_id,
        )

    application.run_into(stream_messages(spark, data_dir), [write_log, print_outputs])
    return log_table.read()
