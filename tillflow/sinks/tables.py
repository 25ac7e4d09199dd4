"""Parquet tables whose writes can be retried after a failure without data loss or duplicates.

Every write goes to a new directory in ``_loads`` and is committed once the table's manifest lists
it. Writes are therefore atomic, a write with an already committed name is skipped, and data files
are never overwritten or deleted. Plain Parquet readers ignore the hidden directories, so they
cannot mix current loads with superseded ones. A table supports one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow import filesystem
from tillflow.scale.groups import get_latest_per_key
from tillflow.session import using
from tillflow.sinks.manifest import Load, Manifest, commit, read_manifest

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, str], None]
"""Takes a batch DataFrame and a load name that is stable across replays of that batch."""

# Compact once a level has this many small loads, which limits write amplification.
FOLD_AFTER = 16
SMALL_LOAD_BYTES = 1024**3
TARGET_FILE_BYTES = 128 * 1024**2
# Spark's partition directory name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# File count, not size, drives the cost of a partitioned write, so small ones need all cores too.
_MAX_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"
}


def _as_struct(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else StructType([*schema])
    )


def null_safe_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join on ``keys`` using null-safe equality."""
    join_key = F.struct(*keys)
    return left.join(
        right.select(join_key.alias("_key")), join_key == F.col("_key"), how
    )


def collect_partition_days(rows: DataFrame, day: str) -> set[str]:
    """Collect a date column's distinct partition values. One per day keeps the result small."""
    partitions_df = rows.select(
        F.coalesce(F.col(day).cast("string"), F.lit(_NULL_PARTITION))
    ).distinct()
    return {value for (value,) in partitions_df.collect()}


class Table:
    """A table that supports appends and full overwrites.

    ``partition_by`` creates a directory per value, and ``sort_by`` sorts rows within each file to
    enable data skipping on those columns. Small loads are compacted as they accumulate. Set
    ``keeps_loads`` to disable this when readers depend on which load a row belongs to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        keeps_loads: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = _as_struct(schema)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.keeps_loads = keeps_loads

    def manifest(self) -> Manifest:
        """Read the table's current manifest."""
        return read_manifest(self.spark, self.path)

    def loads(self) -> list[Load]:
        """Return the table's current loads, oldest first."""
        return self.manifest().loads

    def has(self, load_name: str, manifest: Manifest | None = None) -> bool:
        """Return whether a load with this name was ever committed, even if later superseded."""
        is_listed = any(
            load.name == load_name for load in (manifest or self.manifest()).loads
        )
        return is_listed or filesystem.exists(
            self.spark, self._retirement_mark(load_name)
        )

    def scan(
        self, loads: Sequence[Load], days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given loads, adding a ``load`` column with each row's load label.

        ``days`` prunes on the last partition column, so other directories are never listed.
        """
        schema = _as_struct(self.schema).add("load", "string")
        paths = [path for load in loads for path in self._folders(load, days)]
        reader = self.spark.read.schema(schema)
        if not paths:
            return reader.parquet().limit(0)
        return reader.option("basePath", f"{self.path}/_loads").parquet(*paths)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the partitions in ``days``."""
        return self.scan(self.loads(), days).select(*self.schema.names)

    def within_span(self, rows: DataFrame, time_col: str) -> DataFrame:
        """Read the stored rows between the min and max ``time_col`` of ``rows``, inclusive."""
        bounds = rows.agg(
            F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
        ).first()
        return self.read().where(
            F.col(time_col).between(*[F.timestamp_micros(F.lit(t)) for t in bounds])
        )

    def append(
        self,
        rows: DataFrame,
        load_name: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Append ``rows``, unless ``load_name`` has already been committed."""
        manifest = self.manifest()
        if not self._is_replay(load_name, manifest):
            manifest = manifest if self.keeps_loads else self.fold(manifest)
            self.switch(
                manifest,
                [*manifest.loads, self.write_load(rows, manifest, load_name)],
                notes,
            )

    def replace(self, rows: DataFrame, load_name: str | None = None) -> None:
        """Overwrite the table with ``rows``, unless ``load_name`` has already been committed."""
        manifest = self.manifest()
        if not self._is_replay(load_name, manifest):
            self.switch(manifest, [self.write_load(rows, manifest, load_name)])

    def insert_missing(
        self, rows: DataFrame, keys: Sequence[str], time_col: str
    ) -> None:
        """Append the rows whose key is not yet in the table. ``rows`` must be deduplicated.

        Rows with the same key must have the same ``time_col`` value, which avoids a full scan. If
        it is a date partition column, only the partitions of the incoming rows are read.
        Otherwise it must be a timestamp, and only the time range of the incoming rows is read.
        """
        is_date_partitioned = time_col in self.partition_by
        if self.loads():
            stored_df = (
                self.read(collect_partition_days(rows, time_col))
                if is_date_partitioned
                else self.within_span(rows, time_col)
            )
            rows = null_safe_filter_join(rows, stored_df, keys, "left_anti")
        self.append(rows.hint("rebalance", time_col) if is_date_partitioned else rows)

    def fold(self, manifest: Manifest | None = None) -> Manifest:
        """Compact the small loads at each level into one if there are at least ``FOLD_AFTER``."""
        manifest = manifest or self.manifest()
        for level in sorted({load.folds for load in manifest.loads}):
            small_loads = [
                x
                for x in manifest.loads
                if x.folds == level and x.size < SMALL_LOAD_BYTES
            ]
            if len(small_loads) >= FOLD_AFTER:
                manifest = self.rewrite(manifest, small_loads)
        return manifest

    def rewrite(
        self,
        manifest: Manifest,
        loads: Sequence[Load],
        predicate: Column | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Manifest:
        """Compact ``loads`` into one load, keeping only rows that match ``predicate`` if given."""
        rows = (
            self.scan(loads) if predicate is None else self.scan(loads).where(predicate)
        )
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        else:
            rows = rows.coalesce(
                math.ceil((1 + sum(load.size for load in loads)) / TARGET_FILE_BYTES)
            )
        compacted_load = self.write_load(rows, manifest)._replace(
            number=max(load.number for load in loads),
            folds=1 + max(load.folds for load in loads),
        )
        return self.switch(
            manifest,
            [*(x for x in manifest.loads if x not in loads), compacted_load],
            notes,
        )

    def write_load(
        self, rows: DataFrame, manifest: Manifest, load_name: str | None = None
    ) -> Load:
        """Stage rows in a new directory, invisible to readers until :meth:`switch` commits it."""
        sequence_number = manifest.version + 1
        attempt_id = uuid.uuid4().hex[:12]
        label = "-".join(
            filter(None, [f"{sequence_number:010d}", load_name, attempt_id])
        )
        load_dir = self._folder(label)
        rows = rows.select(*self.schema.names)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        with using(
            rows.sparkSession, _MAX_PARALLELISM_SETTINGS if self.partition_by else {}
        ):
            rows.write.partitionBy(*self.partition_by).parquet(load_dir)
        log.info("wrote %s", load_dir)

        load = Load(
            sequence_number,
            load_name or "",
            label,
            filesystem.get_directory_size(self.spark, load_dir),
        )
        if not self.partition_by:
            return load
        partition_dirs = filesystem.glob_names(
            self.spark, self._part_folders(label, "*")
        )
        return load._replace(
            parts=[dir_name.partition("=")[2] for dir_name in partition_dirs]
        )

    def switch(
        self,
        manifest: Manifest,
        loads: Sequence[Load],
        notes: Mapping[str, Any] | None = None,
    ) -> Manifest:
        """Commit a snapshot of ``loads``. Removed named loads get a marker file for :meth:`has`."""
        for load_name in {load.name for load in manifest.loads} - {
            "",
            *(load.name for load in loads),
        }:
            filesystem.write_text(self.spark, self._retirement_mark(load_name), "")
        return commit(self.spark, self.path, manifest, loads, notes or {})

    def _is_replay(self, load_name: str | None, manifest: Manifest) -> bool:
        if load_name is not None and not re.fullmatch(r"\w[\w.-]*", load_name):
            raise ValueError(
                f"a load name may hold only letters, digits and '_.-': {load_name!r}"
            )
        return load_name is not None and self.has(load_name, manifest)

    def _retirement_mark(self, load_name: str) -> str:
        return f"{self.path}/_retired/{load_name}"

    def _folder(self, label: str) -> str:
        return f"{self.path}/_loads/load={label}"

    def _part_folders(self, label: str, pattern: str) -> str:
        *parent_cols, leaf_col = self.partition_by
        return f"{self._folder(label)}/{'*=*/' * len(parent_cols)}{leaf_col}={pattern}"

    def _folders(self, load: Load, days: Collection[str] | None) -> list[str]:
        if days is None and load.is_whole:
            return [self._folder(load.label)]
        selected_partitions = [
            value for value in load.parts if days is None or value in days
        ]
        return [self._part_folders(load.label, value) for value in selected_partitions]


def store(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by, sort_by)
    table.replace(rows)
    return table.read()


def read_current_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table at ``path``, inferring the schema from its files."""
    load_dirs = [
        f"{path}/_loads/load={load.label}" for load in read_manifest(spark, path).loads
    ]
    return (
        spark.read.option("basePath", f"{path}/_loads").parquet(*load_dirs).drop("load")
    )


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, and reads return the latest version of each key. At
    ``compact_after`` loads, the delta loads are compacted into one. The base load is included only
    once they reach a quarter of its size, so small upserts do not repeatedly rewrite a large table.

    ``day`` is an optional date partition column, which must be functionally dependent on the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
        day: str | None = None,
        compact_after: int = 32,
    ) -> None:
        storage_schema = _as_struct(schema).add("deleted", "boolean")
        self.versions = Table(
            spark, path, storage_schema, [day] if day else [], sort_by, keeps_loads=True
        )
        self.keys = list(keys)
        self.day = day
        self.compact_after = compact_after

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        days: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally limited to the partitions in ``days``.

        ``prefilter`` filters the stored versions before the shuffle. If it keeps a version of a
        key, it must also keep all newer versions of that key.
        """
        loads = self.versions.loads()
        rows = prefilter(self.versions.scan(loads, days))
        if len(loads) > 1:
            rows = get_latest_per_key(rows, self.keys, ["load"])
        return rows.where(~F.col("deleted")).select(*self.versions.schema.names[:-1])

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``rows``, reading only their date partitions."""
        days = (
            collect_partition_days(rows, self.day)
            if self.day and not self.is_new()
            else None
        )
        return self.read(
            lambda stored_df: null_safe_filter_join(
                stored_df, rows, self.keys, "left_semi"
            ),
            days,
        )

    def is_new(self) -> bool:
        """Return True if nothing has been written yet."""
        return not self.versions.loads()

    def upsert(
        self,
        changes_df: DataFrame,
        load_name: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Insert or replace one row per key. A row with ``deleted`` set to true deletes its key."""
        self._compact()
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", F.lit(False))
        self.versions.append(self._by_day(changes_df), load_name, notes)

    def combined(
        self, incoming_df: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Aggregate ``incoming_df`` (one row per key) together with the matching stored rows."""
        if self.is_new():
            return incoming_df
        group_cols = dict.fromkeys([*self.keys, *self.versions.partition_by])
        return (
            self.matching(incoming_df)
            .unionByName(incoming_df)
            .groupBy(*group_cols)
            .agg(*aggregates)
        )

    def merge(
        self, incoming_df: DataFrame, aggregates: Sequence[Column], load_name: str
    ) -> None:
        """Upsert the result of :meth:`combined`."""
        self.upsert(self.combined(incoming_df, aggregates), load_name)

    def catch_up(
        self, journal: Table, compute_changes: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``compute_changes`` to the unprocessed journal loads and upsert the result.

        The journal must not be compacted until all downstream tables have caught up.
        """
        last_processed = self.versions.manifest().notes.get("journal", 0)
        pending_loads = [
            load for load in journal.loads() if load.number > last_processed
        ]
        if pending_loads:
            high_water_mark = pending_loads[-1].number
            changes_df = compute_changes(journal.scan(pending_loads).drop("load"))
            self.upsert(
                changes_df, f"journal-{high_water_mark}", {"journal": high_water_mark}
            )

    def _by_day(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", self.day) if self.day else rows

    def _compact(self) -> None:
        manifest = self.versions.manifest()
        if len(manifest.loads) < self.compact_after:
            return
        base_load, *delta_loads = manifest.loads
        retained_loads = (
            []
            if 4 * sum(load.size for load in delta_loads) >= base_load.size
            else [base_load]
        )
        rows = get_latest_per_key(
            self.versions.scan(manifest.loads[len(retained_loads) :]),
            self.keys,
            ["load"],
        )
        # Tombstones must be retained while an older load may still contain the deleted key.
        rows = self._by_day(rows if retained_loads else rows.where(~F.col("deleted")))
        self.versions.switch(
            manifest, [*retained_loads, self.versions.write_load(rows, manifest)]
        )


class DailyTable(Table):
    """A table that supports overwriting a date range. Its last partition column must be a date.

    The manifest tracks which load holds each date partition, so read cost does not grow with the
    number of reloads.
    """

    def replace_days(
        self, rows: DataFrame, start_date: dt.date | None, end_date: dt.date | None
    ) -> None:
        """Overwrite the inclusive date range with ``rows``. A bound of None is open-ended."""

        def is_outside_range(day: str) -> bool:
            return bool(
                start_date
                and day < start_date.isoformat()
                or end_date
                and day > end_date.isoformat()
            )

        manifest, retained_loads = self.manifest(), []
        for load in manifest.loads:
            if retained_days := list(filter(is_outside_range, load.parts)):
                is_whole = load.is_whole and retained_days == load.parts
                retained_loads.append(
                    load._replace(parts=retained_days, is_whole=is_whole)
                )
        self.switch(manifest, [*retained_loads, self.write_load(rows, manifest)])
