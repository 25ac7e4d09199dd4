"""Run one of the corpus reports."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillflow.llm import queries
from tillflow.session import build_session

REPORTS = {
    name: member
    for name, member in inspect.getmembers(queries, inspect.isfunction)
    if member.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report with its parameters as CLI options, reusing the active session if any."""
    parser = argparse.ArgumentParser(prog="tillflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="report", metavar="REPORT", required=True)
    for name, report in REPORTS.items():
        doc = inspect.getdoc(report)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for option in list(inspect.signature(report).parameters)[1:]:
            subparser.add_argument(
                "--" + option.replace("_", "-"), required=option == "data_dir"
            )
        subparser.add_argument("--save", help="write the result to this new folder")

    options = vars(parser.parse_args(argv))
    name = options.pop("report")
    output_dir = options.pop("save")
    result_df = REPORTS[name](
        SparkSession.getActiveSession() or build_session(name), **options
    )
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
