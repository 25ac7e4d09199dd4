"""Serialization and deserialization of keys and values for the output topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from tillflow.functions.money import is_finite
from tillflow.functions.times import ENGLISH_FORMAT
from tillflow.schemas import Field, Layout


def long_to_bytes(number: Column | str) -> Column:
    """Encode a long as eight big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(number), 16, "0"))


def bytes_to_long(raw: Column | str) -> Column:
    """Decode a long encoded by :func:`long_to_bytes`."""
    return F.conv(F.hex(raw), 16, -10).cast("bigint")


def serialize_key(key_field: StructField) -> Column:
    """Serialize a key column: integral types as eight bytes, all others as UTF-8 strings."""
    if isinstance(key_field.dataType, IntegralType):
        return long_to_bytes(F.col(key_field.name).cast("bigint"))
    return F.col(key_field.name).cast("string").cast("binary")


def serialize_value(fields: Sequence[StructField]) -> Column:
    """Serialize columns of any type as one JSON object in the :func:`topic_json` format."""
    layout_fields = [
        Field(f"`{f.name}`", f.name, f.dataType.simpleString()) for f in fields
    ]
    return topic_json(Layout("Value", tuple(layout_fields)))


def topic_json(layout: Layout) -> Column:
    """Serialize a record as JSON with explicit nulls, epoch-millisecond dates and quoted NaN."""
    fields = [
        (F.unix_millis if field.kind == "timestamp" else F.col)(field.column).alias(
            field.wire_name
        )
        for field in layout.fields
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_topic_json(value: Column, layout: Layout) -> Column:
    """Parse :func:`topic_json` output into a struct for :func:`typed_fields`."""
    schema = ", ".join(
        f"`{name}` {'bigint' if kind == 'timestamp' else kind}"
        for _, name, kind in layout.fields
    )
    return F.from_json(value.cast("string"), schema)


def typed_fields(parsed: Column, layout: Layout) -> list[Column]:
    """Extract a parsed value's fields as named columns, converting epoch millis to timestamps."""
    return [
        (
            F.timestamp_millis(parsed[name]) if kind == "timestamp" else parsed[name]
        ).alias(column)
        for column, name, kind in layout.fields
    ]


def to_sparse_json(layout: Layout) -> Column:
    """Serialize a record as JSON, omitting null fields and using the English date format.

    Returns a (field_count, payload) struct, or null if the record contains NaN or infinity, which
    this format cannot represent.
    """
    record = F.struct(
        *[F.col(field.column).alias(field.wire_name) for field in layout.fields]
    )
    payload = F.to_json(
        record,
        {
            "ignoreNullFields": "true",
            "timestampFormat": ENGLISH_FORMAT,
            "timeZone": "UTC",
        },
    )
    field_count = sum(F.isnotnull(column).cast("int") for column in layout.columns)
    encodable = F.lit(True)
    for field in layout.fields:
        if field.kind == "double":
            encodable &= is_finite(F.col(field.column))
    return F.when(
        encodable, F.struct(field_count.alias("field_count"), payload.alias("payload"))
    )
