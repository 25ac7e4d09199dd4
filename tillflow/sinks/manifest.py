"""Versioned manifests that list the loads in a table.

Each commit atomically adds a numbered file to ``_manifests``. A version hint file in the same
directory records the latest version, so finding it takes a few calls regardless of history length.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tillflow import filesystem


class Load(NamedTuple):
    """A directory of Parquet files produced by a single write or by compacting several loads."""

    number: int
    """Sequence number, increasing with each write. A compacted load takes its newest input's."""
    name: str
    label: str
    """The directory name, which sorts in sequence number order."""
    size: int
    folds: int = 0
    """Compaction level: the number of times the rows have been compacted."""
    parts: Sequence[str] | None = None
    """The active values of the last partition column, if the table is partitioned."""
    is_whole: bool = True
    """False once a later load has replaced some of this load's partitions."""


class Manifest(NamedTuple):
    """A table snapshot. ``notes`` holds small metadata committed atomically with the data."""

    version: int
    loads: list[Load]
    notes: dict[str, Any]


def _manifest_path(table_path: str, version: int) -> str:
    return f"{table_path}/_manifests/{version:010d}.json"


def _version_hint_path(table_path: str) -> str:
    return f"{table_path}/_manifests/newest"


def read_manifest(spark: SparkSession, table_path: str) -> Manifest:
    """Read the latest manifest. A hint left stale or empty by a failure only adds lookups."""
    has_hint = filesystem.exists(spark, _version_hint_path(table_path))
    version = (
        int(filesystem.read_text(spark, _version_hint_path(table_path)) or 0)
        if has_hint
        else 0
    )
    while filesystem.exists(spark, _manifest_path(table_path, version + 1)):
        version += 1
    if not version:
        return Manifest(0, [], {})
    content = json.loads(
        filesystem.read_text(spark, _manifest_path(table_path, version))
    )
    return Manifest(
        version, [Load(**load) for load in content["loads"]], content["notes"]
    )


def commit(
    spark: SparkSession,
    table_path: str,
    base: Manifest,
    loads: Sequence[Load],
    notes: Mapping[str, Any],
) -> Manifest:
    """Publish the state that follows ``base``. This fails if another writer has done so first."""
    manifest = Manifest(base.version + 1, sorted(loads), {**base.notes, **notes})
    content = {
        "loads": [load._asdict() for load in manifest.loads],
        "notes": manifest.notes,
    }
    temp_path = f"{table_path}/_manifests/draft-{uuid.uuid4().hex}"
    filesystem.write_text(spark, temp_path, json.dumps(content))
    filesystem.publish(spark, temp_path, _manifest_path(table_path, manifest.version))
    filesystem.write_text(spark, _version_hint_path(table_path), str(manifest.version))
    return manifest
