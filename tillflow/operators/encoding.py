"""Serialize masked purchases to topic messages, sparse JSON and log lines; parse topic messages."""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import wire
from tillflow.functions.text import (
    coalesce_null_string,
    record_text,
    format_field_value,
)
from tillflow.functions.times import CONSOLE_FORMAT, format_utc
from tillflow.operators.outputs import (
    OUTPUTS,
    TOPICS,
    fan_out,
    select_output_records,
    with_derived_fields,
)
from tillflow.schemas import MASKED_PURCHASE, PATTERN, REWARD

RECORD_TYPES = {"purchase": MASKED_PURCHASE, "pattern": PATTERN, "reward": REWARD}

# Console labels by topic, spelled as log readers expect, followed by the header and footer of a
# security log entry.
CONSOLE_LABELS = {
    "patterns": "purchasePatterns",
    "rewards": "rewardAccumulator",
    "purchases": "purchases",
    "coffee": "Coffe",
    "electronics": "Electronics",
}
ENTRY_HEADER = "======================== RECORD SAVED===================="
ENTRY_FOOTER = "======================== RECORD END ===================="


def _dispatch_by_topic(
    topic_args: Mapping[str, Hashable], build: Callable[..., Column]
) -> Column:
    """Select ``build(topic_args[topic])`` per row; topics with equal arguments share a branch."""
    cases = [
        F.when(
            F.col("topic").isin([t for t in topic_args if topic_args[t] == arg]),
            build(arg),
        )
        for arg in dict.fromkeys(topic_args.values())
    ]
    return F.coalesce(*cases)


def _encode_key(key: str) -> Column:
    return wire.long_to_bytes(key) if key == "time_key" else F.col(key).cast("binary")


def encode_topic_messages(
    masked: DataFrame, *keep_cols: str, topics: Collection[str] = TOPICS
) -> DataFrame:
    """Serialize purchases for the given topics as ``topic``, binary ``key`` and JSON ``value``."""
    key = _dispatch_by_topic({name: OUTPUTS[name].key for name in topics}, _encode_key)
    value = _dispatch_by_topic(
        {name: OUTPUTS[name].layout for name in topics}, wire.topic_json
    )
    return fan_out(masked, topics).select(
        *keep_cols, "topic", key.alias("key"), value.alias("value")
    )


def parse_topic(messages: DataFrame, topic: str, *keep_cols: Column | str) -> DataFrame:
    """Deserialize the ``key`` and ``value`` of an output topic into typed columns."""
    output = OUTPUTS[topic]
    key = (
        wire.bytes_to_long("key")
        if output.key == "time_key"
        else F.col("key").cast("string")
    )
    parsed = messages.withColumn(
        "value", wire.parse_topic_json(F.col("value"), output.layout)
    )
    return parsed.select(
        *keep_cols,
        key.alias(output.key),
        *wire.typed_fields(F.col("value"), output.layout),
    )


def encode_sparse_records(masked: DataFrame, *keep_cols: str) -> DataFrame:
    """Serialize each purchase, its pattern and its reward as three rows of sparse JSON."""
    records = [
        F.struct(
            F.lit(name).alias("record_type"),
            wire.to_sparse_json(layout).alias("encoded"),
        )
        for name, layout in RECORD_TYPES.items()
    ]
    return (
        with_derived_fields(masked)
        .select(*keep_cols, F.inline(F.array(*records)))
        .select(*keep_cols, "record_type", "encoded.*")
    )


def _format_fields(df: DataFrame) -> DataFrame:
    """Format each field as a string once, even if several record types include it."""
    fields = {field for layout in RECORD_TYPES.values() for field in layout.fields}
    return df.withColumns({field.column: format_field_value(field) for field in fields})


def format_records(masked: DataFrame, *keep_cols: str) -> DataFrame:
    """Format each purchase, its pattern and its reward as three display string columns."""
    text_cols = [
        record_text(layout).alias(f"{name}_text")
        for name, layout in RECORD_TYPES.items()
    ]
    return _format_fields(with_derived_fields(masked)).select(*keep_cols, *text_cols)


def format_labelled_line(label: Column, key: Column, text: Column) -> Column:
    """Return a ``line`` column formatted as ``[label]: key, text``."""
    key_text = coalesce_null_string(key.cast("string"))
    return F.concat(F.lit("["), label, F.lit("]: "), key_text, F.lit(", "), text).alias(
        "line"
    )


def format_console_lines(topic_records: DataFrame, *keep_cols: str) -> DataFrame:
    """Format each row produced by ``fan_out`` as ``[label]: key, Record{...}``."""
    label = _dispatch_by_topic(CONSOLE_LABELS, F.lit)
    key = _dispatch_by_topic(
        {name: OUTPUTS[name].key for name in TOPICS},
        lambda key: F.col(key).cast("string"),
    )
    # Console output for rewards has one more field than the published record.
    layouts = {**{name: OUTPUTS[name].layout for name in TOPICS}, "rewards": REWARD}
    line = format_labelled_line(label, key, _dispatch_by_topic(layouts, record_text))
    return _format_fields(topic_records).select(*keep_cols, label.alias("label"), line)


def security_notices(masked: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each security entry with its five-line log message in ``notice``."""
    notice = F.concat_ws(
        "\n",
        F.lit(ENTRY_HEADER),
        format_utc(F.col("purchase_date"), CONSOLE_FORMAT),
        "employee_id",
        coalesce_null_string("item_purchased"),
        F.lit(ENTRY_FOOTER),
    )
    return select_output_records(masked, "security", *keep_cols).withColumn(
        "notice", notice
    )
