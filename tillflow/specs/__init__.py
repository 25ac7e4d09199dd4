"""DuckDB reference queries that define each job's expected output from the input tables.

Each query lives in the ``sql`` directory of its job's package, and the tests compare the job's
output against it. The SQL files in this package define CTEs shared by multiple queries.
"""

from __future__ import annotations

import re
from importlib.resources import files

_JOB_PACKAGES = ("tillflow.plans", "tillflow.streaming")
# In dependency order: each CTE may reference the ones listed before it.
_SHARED_TABLES = (
    "message_objects",
    "decoded_messages",
    "strict_verdicts",
    "accepted_messages",
    "delivered_messages",
    "carded_rows",
    "carded_records",
    "printed_rows",
    "basket_lines",
)


def with_shared_tables(query: str) -> str:
    """Make a query self-contained by prepending the shared CTEs it depends on."""
    ctes: list[str] = []
    for name in reversed(_SHARED_TABLES):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            body = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{body})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def get_job_statements() -> dict[str, str]:
    """Return the reference query of every job that has one, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): with_shared_tables(
            file.read_text(encoding="utf-8")
        )
        for package in _JOB_PACKAGES
        for file in sorted(
            files(package).joinpath("sql").iterdir(), key=lambda file: file.name
        )
    }
