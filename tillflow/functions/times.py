"""Timestamp functions for UTC arithmetic, formatting and parsing the three supported formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of a timestamp.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Date formats for English messages and console output.
ENGLISH_FORMAT = "MMM d, yyyy h:mm:ss a"
CONSOLE_FORMAT = "EEE MMM dd HH:mm:ss 'UTC' yyyy"

_EPOCH_PATTERN = r"\A-?\d+\z"
_ISO_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:\d\d)?\z"
_ENGLISH_PATTERN = r"\A[A-Z][a-z]{2} \d{1,2}, \d{4} \d{1,2}:\d\d:\d\d [AP]M\z"

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_EPOCH_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def floor_divide(micros: Column, unit: int) -> Column:
    """Floor-divide using integer arithmetic, which stays exact beyond 53 bits."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole 24-hour periods from ``start`` to ``end``."""
    return floor_divide(micros_between(start, end), DAY).cast("int")


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return floor_divide(F.unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``period_micros``."""
    return F.timestamp_micros(period_number(timestamp, period_micros) * period_micros)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * DAY)


def format_utc(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC using ``to_csv``, which unlike ``date_format`` takes a time zone."""
    options = {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\t"}
    return F.when(timestamp.isNotNull(), F.to_csv(F.struct(timestamp), options))


def detect_date_format(text: Column) -> Column:
    """Classify a date string as none, iso, epoch or english; return null if unrecognized."""
    return (
        F.when(text.isNull() | (text == ""), "none")
        .when(text.rlike(_ISO_PATTERN), "iso")
        .when(text.rlike(_EPOCH_PATTERN), "epoch")
        .when(text.rlike(_ENGLISH_PATTERN), "english")
    )


def parse_date(text: Column, fmt: Column) -> Column:
    """Parse a date in the given format, as UTC unless it has an offset; return null if invalid."""
    millis = text.try_cast("bigint")
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    utc_text = F.concat(text, F.lit("Z"))
    return (
        F.when(
            fmt == "iso",
            F.when(has_zone, text).otherwise(utc_text).try_cast("timestamp"),
        )
        .when(
            fmt == "epoch",
            F.when(millis.between(*_EPOCH_RANGE), F.timestamp_millis(millis)),
        )
        .when(
            fmt == "english", F.try_to_timestamp(utc_text, F.lit(f"{ENGLISH_FORMAT}X"))
        )
    )
