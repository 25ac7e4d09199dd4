"""Tests that table writes are idempotent and atomic."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.comparison import assert_rows
from tests.failures import failing_write
from tests.samples import noon_plus
from tillflow import filesystem
from tillflow.sinks import tables
from tillflow.sinks.tables import DailyTable, KeyedTable, Table

SCHEMA = "key string, total bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def test_append_is_idempotent_per_load_name(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert_rows(table.read(), [])
    table.append(rows(("a", 1)), "batch-11")
    table.append(rows(("a", 2)), "batch-11")
    table.append(rows(("b", 3)), "11")
    assert_rows(table.read(), [("a", 1), ("b", 3)])


def test_small_load_with_many_partitions_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(60).select(
        "id", F.date_from_unix_date(F.col("id") % 20).alias("day")
    )
    original_conf = spark.conf.getAll
    Table(spark, str(tmp_path), df.schema, ["day"]).insert_missing(df, ["id"], "day")

    task_ids = [file.name.split("-")[1] for file in tmp_path.glob("**/day=*/*.parquet")]
    assert len(task_ids) == 20 and len(set(task_ids)) > 1
    assert spark.conf.getAll == original_conf


def test_append_rejects_path_traversal_in_load_name(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="load name"):
        Table(spark, str(tmp_path), SCHEMA).append(rows(), "../elsewhere")


def test_interrupted_replace_preserves_existing_rows(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(("old", 1)))
    with failing_write("-reload-"):
        table.replace(rows(("new", 2)), "reload")
    assert_rows(table.read(), [("old", 1)])
    table.replace(rows(("new", 2)), "reload")
    assert_rows(table.read(), [("new", 2)])


def test_parquet_files_have_timestamp_statistics_for_data_skipping(spark, tmp_path):
    df = spark.createDataFrame(
        [(noon_plus(days=1),), (noon_plus(),)], "time timestamp"
    ).coalesce(1)
    Table(spark, str(tmp_path), df.schema).append(df)
    (file,) = tmp_path.rglob("*.parquet")
    statistics = pq.read_metadata(file).row_group(0).column(0).statistics
    assert (statistics.min, statistics.max) == (noon_plus(), noon_plus(days=1))


def test_upserts_survive_compaction(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    table.upsert(rows(("a", 1), ("b", 1), (None, 1)))
    table.upsert(rows(("b", 0)).withColumn("deleted", F.lit(True)))
    table.upsert(rows((None, 2), ("c", 2)))
    assert len(table.versions.loads()) == 2
    assert_rows(table.read(), [("a", 1), (None, 2), ("c", 2)])


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    table.upsert(spark.range(10_000).selectExpr("string(id) AS key", "id AS total"))
    (base_load,) = table.versions.loads()
    table.upsert(rows(("1", 0)).withColumn("deleted", F.lit(True)))
    for total in (-1, -2):
        table.upsert(rows(("0", total)))
    assert table.versions.loads()[0] == base_load and len(table.versions.loads()) == 3
    assert_rows(table.read().where("total < 3"), [("0", -2), ("2", 2)])


def test_failure_after_compaction_does_not_double_count(spark, tmp_path, rows):
    journal = Table(spark, f"{tmp_path}/log", SCHEMA, keeps_loads=True)
    totals = KeyedTable(spark, f"{tmp_path}/totals", SCHEMA, ["key"], compact_after=2)
    sum_expr = F.sum("total").alias("total")

    def merge_journal():
        totals.catch_up(journal, lambda new_rows: totals.combined(new_rows, [sum_expr]))

    for entry in [("a", 1), (None, 10)]:
        journal.append(rows(entry))
        merge_journal()
    journal.append(rows((None, 20)))
    with failing_write("journal-3"):
        merge_journal()
    assert len(totals.versions.loads()) == 1
    merge_journal()
    assert_rows(totals.read(), [("a", 1), (None, 30)])


def test_replace_days_preserves_other_partitions(spark, tmp_path):
    schema = "total bigint, day date"
    day1, day2, day3 = (dt.date(2024, 3, day) for day in (1, 2, 3))
    table = DailyTable(spark, str(tmp_path), schema, ["day"])
    initial_df = spark.createDataFrame([(1, day1), (1, day2), (1, day3)], schema)
    table.replace_days(initial_df, None, None)
    table.replace_days(spark.createDataFrame([(2, day3)], schema), day2, None)
    assert_rows(table.read(), [(1, day1), (2, day3)])

    for total in (3, 4):
        table.replace_days(spark.createDataFrame([(total, day3)], schema), day3, day3)
    assert_rows(table.read(), [(1, day1), (4, day3)])
    assert len(table.loads()) == len(table.read().inputFiles()) == 2


def test_metadata_calls_do_not_grow_with_batch_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_AFTER", 3)
    calls, original_locate = [], filesystem._locate
    monkeypatch.setattr(
        filesystem, "_locate", lambda *args: calls.append(0) or original_locate(*args)
    )

    def count_fs_calls(action, *args):
        calls.clear()
        action(*args)
        return len(calls)

    table = Table(spark, str(tmp_path), "id bigint")
    call_counts = []
    for batch_id in range(14):
        df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        call_counts.append(
            (
                count_fs_calls(table.append, df, f"batch-{batch_id}"),
                count_fs_calls(table.loads),
            )
        )
    assert (
        call_counts[1] == call_counts[-1]
        and len({listing_calls for _, listing_calls in call_counts}) == 1
    )
    assert len(table.read().inputFiles()) == 4

    table.append(spark.range(99), "batch-0")
    assert_rows(table.read(), [(batch_id,) for batch_id in range(14)])


def test_direct_parquet_read_does_not_expose_superseded_rows(spark, tmp_path, rows):
    for _ in range(2):
        tables.store(rows(("a", 1)), str(tmp_path))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))
    assert len(pq.read_table(tmp_path)) == 0
    assert_rows(tables.read_current_rows(spark, str(tmp_path)), [("a", 1)])


def test_truncated_manifest_hint_is_tolerated_and_concurrent_writer_fails(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)))
    stale_manifest = table.manifest()
    table.append(rows(("b", 2)))
    filesystem.write_text(spark, f"{tmp_path}/_manifests/newest", "")
    with pytest.raises(FileExistsError, match="another writer"):
        table.switch(stale_manifest, [])
    assert_rows(table.read(), [("a", 1), ("b", 2)])
