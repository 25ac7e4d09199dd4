"""Text functions for UTF-8 decoding, case-insensitive comparison and value formatting."""

from __future__ import annotations

import functools
import itertools
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.times import CONSOLE_FORMAT, format_utc
from tillflow.schemas import Field, Layout


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def coalesce_null_string(text: Column | str) -> Column:
    """Replace null values with the string "null"."""
    return F.coalesce(text, F.lit("null"))


def equals_ignoring_case(text: Column, expected: str) -> Column:
    """Compare per character, ignoring case, without trimming or expanding ligatures."""
    return text.rlike(rf"(?iu)\A{re.escape(expected)}\z")


@functools.cache
def _special_case_mappings() -> dict[str, str]:
    """Return case mappings for characters that ``lower`` alone does not fold, like the long s."""
    case_pairs = ((char, char.upper()) for char in map(chr, range(0x2000)))
    mappings = {
        char: upper.lower()
        for char, upper in case_pairs
        if len(upper) == 1 and upper.lower() != char.lower()
    }
    return {**mappings, "İ": "i", "Σ": "σ"}


def fold_case(text: Column | str) -> Column:
    """Case-fold each character to build a case-insensitive join key."""
    mappings = _special_case_mappings()
    normalized = F.translate(text, "".join(mappings), "".join(mappings.values()))
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.lower(normalized))


def double_text(value: Column) -> Column:
    """Format a double as its shortest round-trip string, e.g. 5.0, 4.0E-4, 7.25E11 or NaN.

    Before Java 19, casting produces redundant or inexact trailing digits for some very large and
    very small numbers. Spark's bundled Jackson library formats them correctly, but calling it
    requires reflection, so it is only used for values that need scientific notation.
    """
    writer_class = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
    has_exponent = (value != 0) & ((F.abs(value) < 1e-3) | (F.abs(value) >= 1e7))
    jackson_text = F.java_method(writer_class, F.lit("toString"), value, F.lit(True))
    return F.when(has_exponent, jackson_text).otherwise(value.cast("string"))


def format_field_value(field: Field) -> Column:
    """Format a field's value for display."""
    value = F.col(field.column)
    if field.kind == "timestamp":
        return coalesce_null_string(format_utc(value, CONSOLE_FORMAT))
    return coalesce_null_string(
        double_text(value) if field.kind == "double" else value.cast("string")
    )


def record_text(layout: Layout) -> Column:
    """Render :func:`format_field_value` columns as ``Title{name='text', number=1}``, unescaped."""
    field_templates = [
        f"{field.wire_name}='?'" if field.kind == "string" else f"{field.wire_name}=?"
        for field in layout.fields
    ]
    prefix, *suffixes = (layout.title + "{" + ", ".join(field_templates) + "}").split(
        "?"
    )
    return F.concat(
        F.lit(prefix), *itertools.chain(*zip(layout.columns, map(F.lit, suffixes)))
    )
