"""Helpers for building small test corpora. All text and languages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.tables import TABLES

SYLLABLES = {
    "ka": "ka ki ko ta to mi na ru se ho".split(),
    "br": "bré ou lè an ço vi eux pa ré gn".split(),
    "zh": "жи ло да не ст ра ву по ми ке".split(),
}
# Column names that could collide with the operators' output and intermediate columns.
CLASHING_NAMES = (
    "row Size shard slot serial range count kept fingerprint group blob spans score position "
    "identity language host id words bits n_tokens leaks lang_pred odd.name"
).split()
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def generate_text(seed: object, n_words: int, lang: str = "ka") -> str:
    """Generate deterministic text from random syllables, with twelve words per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n_words, 12))


def make_document(
    doc_id: int | None, text: str | None, lang="ka", source="web"
) -> dict:
    """Build a row for the documents table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def edge_case_documents() -> list[dict]:
    """Return rows with nulls, empty and very long texts, and duplicate texts, ids and rows."""
    duplicate = make_document(-8, generate_text("repeated", 70))
    return [
        make_document(None, None, None, None),
        make_document(None, generate_text("no id", 70)),
        make_document(-1, None),
        make_document(-2, ""),
        make_document(-3, " \t\r\n\x0b\x0c"),
        make_document(-4, "One"),
        make_document(
            -5,
            " Zoë\N{NO-BREAK SPACE}É 😀\x1f漢字 #*<>\x00\r\n\n \nsame\nsame\nsame \n",
        ),
        make_document(-6, generate_text("no labels", 70), None, None),
        make_document(-7, generate_text("long", 30_000)),
        *[duplicate] * 3,
        make_document(-8, generate_text("same id", 70)),
        make_document(2**62, duplicate["text"], source=""),
    ]


def _to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    columns = (column.split() for column in TABLES[table].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    )


def create_dataframe(
    spark: SparkSession, rows: Sequence[dict], table: str = "documents"
) -> DataFrame:
    """Create a DataFrame with the table's schema, plus extra columns to test name collisions."""
    arrow_table = _to_arrow_table(table, rows)
    for name in CLASHING_NAMES:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def write_table(data_dir: Path, rows: Sequence[dict], table: str = "documents") -> str:
    """Write rows as an input table of two Parquet files, and return the data directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True)
    for part in range(2):
        pq.write_table(
            _to_arrow_table(table, rows[part::2]), table_dir / f"{part}.parquet"
        )
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving their order."""
    return df.toArrow().to_pylist()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def assert_extra_columns_preserved(
    rows: Sequence[dict], replaced: Sequence[str] = ()
) -> None:
    """Assert the extra columns are unchanged, except for those listed in ``replaced``."""
    assert rows
    for row in rows:
        assert [name for name in CLASHING_NAMES if row.get(name) != name] == list(
            replaced
        )
