"""Tests for directory listing and file corruption detection in a local session."""

import pyarrow.parquet as pq
import pytest

from tillflow import filesystem


def test_glob_names_returns_sorted_distinct_names(spark, tmp_path):
    for name in (
        "one, two/day=2",
        "one, two/day=1",
        "three/day=2",
        "three/day=, x",
        "four/other",
    ):
        (tmp_path / name).mkdir(parents=True)
    assert filesystem.glob_names(spark, f"{tmp_path}/*/day=*") == [
        "day=, x",
        "day=1",
        "day=2",
    ]


@pytest.mark.parametrize("pattern", ["missing", "missing/*", "*"])
def test_glob_names_returns_empty_list_when_nothing_matches(spark, tmp_path, pattern):
    assert filesystem.glob_names(spark, f"{tmp_path}/{pattern}") == []


def test_corrupted_parquet_is_detected_without_crc_file(spark, tmp_path):
    folder = tmp_path / "numbers"
    spark.range(0, 10_000, 1, 1).write.parquet(str(folder), compression="none")
    assert list(folder.glob(".*.crc")) == []
    assert len(spark.read.parquet(str(folder)).collect()) == 10_000

    # Simulate corruption by flipping one bit in the middle of the column data.
    [file] = folder.glob("part-*")
    content = bytearray(file.read_bytes())
    content[len(content) // 2] ^= 1
    file.write_bytes(content)
    assert pq.read_table(file)["id"].to_pylist() != list(range(10_000))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.read.parquet(str(folder)).collect()
