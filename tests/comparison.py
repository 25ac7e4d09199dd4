"""Helpers for comparing a job's output with a reference SQL query or hand-computed rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.schemas import TABLES


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert ``df`` has exactly these rows, in any order. NaN equals NaN, but 0.0 is not -0.0."""

    def count_rows(rows: Iterable[tuple]) -> Counter:
        normalized = (
            [repr(v) if isinstance(v, float | list | dict) else v for v in r]
            for r in rows
        )
        return Counter(map(tuple, normalized))

    actual = count_rows(collect_rows(df))
    expected = count_rows(expected_rows)
    assert (
        actual == expected
    ), f"surplus: {list(actual - expected)}\nmissing: {list(expected - actual)}"


def _mismatched_row_indices(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> list[int]:
    """Return indices that differ. Floats use a relative tolerance, but zeros must match in sign."""
    if pa.types.is_floating(actual.type):
        left, right = (
            column.fill_null(1.0).to_numpy() for column in (actual, expected)
        )
        matches = np.isclose(left, right, rtol=1e-11, atol=0, equal_nan=True)
        matches &= (left != 0) | (np.signbit(left) == np.signbit(right))
        matches &= actual.is_null().to_numpy() == expected.is_null().to_numpy()
        return np.flatnonzero(~matches).tolist()
    if actual.equals(expected):
        return []
    return [i for i, (left, right) in enumerate(zip(actual, expected)) if left != right]


def assert_matches_sql(df: DataFrame, reference_sql: str, data_dir: str | Path) -> None:
    """Assert ``df`` matches the schema and rows of a DuckDB query over the same tables."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        conn.register("result", df.toArrow())
        exact_keys = [f'"{name}"' for name, dtype in df.dtypes if dtype != "double"]
        double_keys = [
            f'"{name}", "{name}" = 0 AND signbit("{name}")'
            for name, dtype in df.dtypes
            if dtype == "double"
        ]
        actual, expected = (
            conn.sql(
                f"FROM ({query}) ORDER BY {', '.join(exact_keys + double_keys)}"
            ).to_arrow_table()
            for query in ("FROM result", reference_sql)
        )

    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert len(expected), "the tables give this job nothing to find"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        indices = _mismatched_row_indices(actual[name], expected[name])[:2]
        assert (
            not indices
        ), f"{actual.take(indices).to_pylist()}\n!=\n{expected.take(indices).to_pylist()}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")
