"""End-to-end tests for the corpus pipeline, and tests shared by all corpus reports."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text
from tillflow.llm.__main__ import REPORTS, main
from tillflow.llm.tables import TABLES

BENCHMARK_ITEM = generate_text("a made-up benchmark item", 25)
CLEAN_DOCUMENTS = [
    make_document(n, generate_text(n, 120), source=f"source {n % 4}")
    for n in range(120)
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows in stored order."""
    data_dir = tmp_path_factory.mktemp("pipeline")
    long_text = generate_text("nearly copied", 2000)
    injected_rows = [
        make_document(200, " | ".join(generate_text("table", 80).split())),
        make_document(201, CLEAN_DOCUMENTS[7]["text"]),
        *[make_document(202, long_text), make_document(203, f"{long_text} kaki")],
        make_document(
            204,
            f"{generate_text('before', 60)} {BENCHMARK_ITEM} {generate_text('after', 60)}",
        ),
    ]
    corpus.write_table(data_dir, [{"item_id": 1, "text": BENCHMARK_ITEM}], "benchmark")
    docs_df = corpus.create_dataframe(
        spark, CLEAN_DOCUMENTS + injected_rows + corpus.edge_case_documents()
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(data_dir)).write.parquet(str(data_dir / name))
        docs_df = spark.read.parquet(str(data_dir / name))
    return [
        pq.read_table(data_dir / name).to_pylist() for name, _ in corpus_pipeline.STAGES
    ]


def get_doc_ids(rows):
    return [row["doc_id"] for row in rows]


def test_each_filter_drops_only_expected_documents(stages):
    filtered, deduplicated, decontaminated = (
        Counter(get_doc_ids(rows)) for rows in stages[:3]
    )
    valid_edge_case_ids = [None, -6, -7, -8, -8, -8, -8, 2**62]
    assert filtered == Counter(
        [*get_doc_ids(CLEAN_DOCUMENTS), 201, 202, 203, 204, *valid_edge_case_ids]
    )
    assert filtered - deduplicated == Counter([201, 203, -8, -8, 2**62])
    assert deduplicated - decontaminated == Counter([204])


def test_shards_preserve_training_order(stages):
    decontaminated, mixed, sharded = stages[2:]
    assert set(get_doc_ids(mixed)) <= set(get_doc_ids(decontaminated))
    assert max(Counter(row["text"] for row in mixed).values()) == 2
    sorted_rows = sorted(sharded, key=lambda row: (row["shard"], row["slot"]))
    assert [row["text"] for row in sorted_rows] == [row["text"] for row in mixed]


def test_stages_preserve_input_columns(stages):
    for rows in stages[:-1]:
        assert list(rows[0]) == [*CLEAN_DOCUMENTS[0], *corpus.CLASHING_NAMES]
        corpus.assert_extra_columns_preserved(rows)
    corpus.assert_extra_columns_preserved(
        stages[-1], replaced=["Size", "shard", "slot"]
    )


@pytest.mark.parametrize("report", [*REPORTS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    for table in TABLES:
        corpus.write_table(tmp_path, [], table)
    assert report(spark, str(tmp_path)).collect() == []


def test_cli_saves_report(spark, tmp_path):
    data_dir = corpus.write_table(tmp_path, CLEAN_DOCUMENTS)
    output_path = str(tmp_path / "result")
    options = [
        "--data-dir",
        data_dir,
        "--ledger",
        f"{tmp_path}/seen",
        "--save",
        output_path,
    ]
    main(["secret_findings", *options])
    assert (
        len(pq.read_table(output_path))
        == len(pq.read_table(tmp_path / "seen"))
        == len(CLEAN_DOCUMENTS)
    )
