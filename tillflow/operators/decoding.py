"""Decode raw messages into typed purchases using a lenient, strict or fail-fast policy.

A value is well-formed if it is exactly one standard JSON object in valid UTF-8 whose quantity,
price and date can be parsed. Field names are case-sensitive; duplicate fields use the last value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.text import decode_utf8
from tillflow.functions.times import detect_date_format, parse_date
from tillflow.scale.partitions import with_pushdown_barrier
from tillflow.schemas import MESSAGE_ID, PURCHASE

OK = "ok"
NULL_VALUE = "null_value"
MALFORMED = "malformed_json"

KNOWN_FIELD_NAMES = [field.wire_name for field in PURCHASE.fields]
_TEXT_FIELDS = [field for field in PURCHASE.fields if field.kind == "string"]

_NUMBER_REGEX = r"-?\d+(\.\d+)?([eE][+-]?\d+)?"
_STRING_LITERAL_REGEX = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
# Invalid bytes decode to U+FFFD, and a single closing brace at the end rules out trailing content.
_FLAT_VALID_OBJECT_REGEX = r"\A\{[^}\uFFFD]*\}\z"
# Matches an unquoted number that the parser would reformat, such as 12.50, 1e3 or -0. Ordinary
# prices are excluded as they are parsed as numbers anyway, so nearly all messages skip the rewrite.
_REFORMATTED_NUMBER_REGEX = (
    r':(?!(?<="price":) ?-?\d{1,15}\.\d++[,}])\s*+(?:-0|-?\d++[.eE][\d.eE+-]*+)\s*+[,}]'
)
# Maximum depth of nested values that can be skipped when scanning for top-level numbers.
_MAX_NESTING_DEPTH = 32
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}


def _quote_numbers(text: Column) -> Column:
    """Quote a JSON object's top-level numbers to preserve their original formatting."""
    string_regex = r'"(?:[^"\\]++|\\.)*+"'
    nested_regex = "(?!)"
    for _ in range(_MAX_NESTING_DEPTH):
        nested_regex = (
            rf'[\[{{](?:[^"\[\]{{}}]++|{string_regex}|{nested_regex})*+[\]}}]'
        )
    prefix_regex = rf'(?:\A\s*+\{{)?+(?:[^"\[{{\d-]++|{string_regex}|{nested_regex})*+'
    number_regex = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
    quoted = F.regexp_replace(
        text, rf"\G({prefix_regex})({number_regex})(?=\s*+[,}}])", '$1"$2"'
    )
    return F.when(text.rlike(_REFORMATTED_NUMBER_REGEX), quoted).otherwise(text)


def _decode_value_text(
    transform: Callable[[Column], Column] = lambda text: text,
) -> Column:
    """Return ``msg_value`` as a string, or null unless it is a single JSON value in valid UTF-8.

    ``from_json`` detects neither invalid UTF-8 nor trailing values. The text is a single value if
    it parses as one array element both with and without another element appended. Flat objects,
    which cover nearly all messages, skip both checks.
    """
    text = F.col("msg_value").cast("string")
    wrapped_length, appended_length = (
        F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))
        for suffix in ("]", ",0]")
    )
    is_single_value = (
        F.is_valid_utf8(text) & (wrapped_length == 1) & (appended_length == 2)
    )
    return F.when(
        text.rlike(_FLAT_VALID_OBJECT_REGEX) | is_single_value, transform(text)
    )


def _parse_number(text: Column, pattern: str) -> Column:
    """Parse a quoted or unquoted number as a double: 0 if null or empty, null if invalid."""
    return F.when(text.isNull() | (text == ""), 0.0).when(
        text.rlike(rf"\A({pattern})\z"), text.try_cast("double")
    )


def decode_values(messages: DataFrame) -> DataFrame:
    """Add ``status``, ``date_form`` and the twelve purchase columns parsed from ``msg_value``.

    Invalid values never fail the job. If the status is not ``ok``, the other new columns are null.
    """
    # Parse fields as strings first, because a typed schema would reject quoted numbers.
    string_schema = ", ".join(
        f"{name} string" for name in [*KNOWN_FIELD_NAMES, "_unparsed"]
    )
    raw, typed = F.col("_sent"), F.col("_typed")
    parsed = F.from_json(
        _decode_value_text(_quote_numbers), string_schema, _STRICT_JSON_OPTIONS
    )
    df = messages.withColumn("_sent", parsed)
    df = df.withColumn("_form", detect_date_format(raw["purchaseDate"]))

    field_exprs = {field.column: raw[field.wire_name] for field in PURCHASE.fields}
    field_exprs.update(
        quantity=_parse_number(raw["quantity"], _NUMBER_REGEX).try_cast("int"),
        price=_parse_number(raw["price"], f"{_NUMBER_REGEX}|NaN|-?Infinity"),
        purchase_date=parse_date(raw["purchaseDate"], F.col("_form")),
        date_form=F.col("_form"),
    )
    record = F.struct(*[expr.alias(name) for name, expr in field_exprs.items()])
    is_object = raw.isNotNull() & raw["_unparsed"].isNull()
    df = df.withColumn("_typed", F.when(is_object, record))
    is_valid = (
        typed["quantity"].isNotNull()
        & typed["price"].isNotNull()
        & (typed["purchase_date"].isNotNull() | (typed["date_form"] == "none"))
    )
    status = (
        F.when(F.isnull("msg_value"), NULL_VALUE)
        .when(F.isnull("_purchase"), MALFORMED)
        .otherwise(OK)
    )
    return with_pushdown_barrier(df, "_purchase", F.when(is_valid, typed)).select(
        *messages.columns, status.alias("status"), "_purchase.*"
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse message values and decode ``msg_key`` as UTF-8, keeping its bytes in ``raw_key``."""
    key = F.col("msg_key")
    return decode_values(messages).withColumns(
        {"raw_key": key, "msg_key": decode_utf8(key)}
    )


def fail_at_offset(
    df: DataFrame, offset: Column | str, reason: Column | None = None
) -> DataFrame:
    """Fail the job on any row with a non-null ``offset``, reporting its partition and offset."""
    reason = F.lit(MALFORMED) if reason is None else reason
    error_msg = F.format_string(
        "%s in partition %d at offset %d", reason, "msg_partition", offset
    )
    return df.where(F.when(F.isnull(offset), True).otherwise(F.raise_error(error_msg)))


def decode_or_fail(messages: DataFrame) -> DataFrame:
    """Decode batch or streaming messages, failing the job on any malformed value."""
    malformed_offset = F.when(F.col("status") == MALFORMED, F.col("msg_offset"))
    return fail_at_offset(decode_messages(messages), malformed_offset)


def _infer_json_type(tagged_value: Column) -> Column:
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(tagged_value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _with_tagged_entries(messages: DataFrame, text: Column) -> DataFrame:
    """Add ``_entries``, the top-level (key, value) pairs of a JSON object, deduplicated by key.

    The string "1" and the number 1 are indistinguishable once parsed as strings, so every string
    literal, including keys, is tagged with an "s" prefix before parsing.
    """
    tagged_json = F.regexp_replace(text, _STRING_LITERAL_REGEX, '"s$1')
    keys = F.map_keys("_tagged")
    entries = F.map_entries("_tagged")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry.key)

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    deduplicated = F.when(
        has_duplicates, F.filter(entries, is_last_occurrence)
    ).otherwise(entries)
    parsed_map = F.from_json(tagged_json, "map<string, string>", _STRICT_JSON_OPTIONS)
    df = messages.withColumn("_tagged", parsed_map)
    return with_pushdown_barrier(df, "_entries", deduplicated).drop("_tagged")


def explode_payload_fields(messages: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each JSON object payload into one row per top-level field, with its name and type."""
    entries = _with_tagged_entries(messages, _decode_value_text()).select(
        *keep_cols, F.inline("_entries")
    )
    return entries.select(
        *keep_cols,
        F.substr("key", F.lit(2)).alias("field_name"),
        _infer_json_type(F.col("value")).alias("json_type"),
    )


def validate_strict(messages: DataFrame) -> DataFrame:
    """Validate messages strictly, also rejecting English dates, nested values and unknown fields.

    Returns the message ID, an ``accepted`` flag, and sorted ``reasons`` and ``unknown_fields``.
    """
    return with_strict_violations(decode_values(messages)).select(
        *MESSAGE_ID,
        (F.size("objections") == 0).alias("accepted"),
        F.col("objections").alias("reasons"),
        "unknown_fields",
    )


def with_strict_violations(decoded: DataFrame) -> DataFrame:
    """Add ``objections`` (strict policy violations) and ``unknown_fields`` to decoded messages."""
    is_well_formed = F.col("status") == OK
    text = F.col("msg_value").cast("string")
    unknown_fields = F.sort_array(
        F.array_except(F.json_object_keys(text), F.lit(KNOWN_FIELD_NAMES))
    )

    # Re-parse to check JSON types only when a string field looks like an object or an array.
    first_chars = F.array(*[F.substring(field.column, 1, 1) for field in _TEXT_FIELDS])
    candidate_json = F.when(F.arrays_overlap(first_chars, F.lit(["{", "["])), text)
    tagged_keys = [f"s{field.wire_name}" for field in _TEXT_FIELDS]

    def is_nested(entry: Column) -> Column:
        return entry.key.isin(tagged_keys) & _infer_json_type(entry.value).isin(
            "object", "array"
        )

    violations = F.array(
        F.when(F.col("date_form") == "english", "english_date"),
        F.when(F.exists("_entries", is_nested), "nested_value"),
        F.when(F.size("unknown_fields") > 0, "unknown_field"),
    )
    reasons = F.when(is_well_formed, F.array_compact(violations)).otherwise(
        F.array("status")
    )
    return (
        _with_tagged_entries(decoded, candidate_json)
        .withColumn(
            "unknown_fields",
            F.when(is_well_formed, unknown_fields).otherwise(F.array()),
        )
        .withColumn("objections", reasons)
        .drop("_entries")
    )
