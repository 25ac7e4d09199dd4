"""Console sink that prints records on the executors to avoid collecting them to the driver."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.operators.encoding import format_console_lines, security_notices
from tillflow.operators.outputs import fan_out
from tillflow.operators.validation import get_accepted_purchases


def standard_output() -> Callable[[str], None]:
    """Return a stdout writer for use in tasks. Its output goes to the executor log."""

    def set_stdout_lock(mode: str) -> None:
        # Tasks on an executor share one pipe. Lock it where supported to avoid interleaved lines.
        with suppress(AttributeError, OSError):
            os.lockf(sys.stdout.fileno(), getattr(os, mode), 0)

    def write(text: str) -> None:
        set_stdout_lock("F_LOCK")
        try:
            sys.stdout.write(text)
            sys.stdout.flush()
        finally:
            set_stdout_lock("F_ULOCK")

    return write


def print_lines(lines_df: DataFrame) -> None:
    """Print each row of a DataFrame with a single string column, using one write per Arrow batch.

    A retried task or replayed batch prints duplicate lines.
    """
    write = standard_output()

    def print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            write("\n".join([*batch.column(0).to_pylist(), ""]))
        return iter(())

    lines_df.mapInArrow(print_batches, lines_df.schema).write.format("noop").mode(
        "append"
    ).save()


def print_outputs(screened: DataFrame, load: str) -> None:
    """Print the records of all five topics with their labels and keys, plus security notices."""
    masked_df = get_accepted_purchases(screened)
    lines_df = format_console_lines(fan_out(masked_df)).select("line")
    print_lines(lines_df.union(security_notices(masked_df).select("notice")))
