"""Output table maintenance for long-running applications: retention and small-file compaction."""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections import Counter
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.outputs import OUTPUTS
from tillflow.session import run_concurrently
from tillflow.sinks.folders import OutputFolders
from tillflow.sinks.manifest import Manifest
from tillflow.sinks.tables import SMALL_LOAD_BYTES, Table

log = logging.getLogger(__name__)

_MAINTENANCE_LOG_SCHEMA = (
    "output_name string, cutoff timestamp, rows_before bigint, rows_after bigint, "
    "files_before bigint, files_after bigint"
)
# Key in the manifest notes for the cumulative expired row count per topic partition.
_EXPIRED = "expired"


def maintain_outputs(folders: OutputFolders, cutoff: dt.datetime) -> None:
    """Expire rows whose source message arrived before ``cutoff`` and compact small loads.

    Each output is updated atomically, so readers see each retained row once even after an
    interruption. Replayed batches are still detected and do not restore expired rows. Large loads
    with no expired rows are not rewritten. Run this while the application is stopped.
    """
    cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=dt.UTC)
    actions = [
        partial(_maintain_table, folders.table(name), cutoff) for name in OUTPUTS
    ]
    log_entries = [
        {"output_name": name, "cutoff": cutoff, **metrics}
        for name, metrics in zip(OUTPUTS, run_concurrently(folders.spark, actions))
    ]
    log_df = folders.spark.createDataFrame(
        pa.Table.from_pylist(log_entries), _MAINTENANCE_LOG_SCHEMA
    )
    get_maintenance_log(folders).append(log_df.coalesce(1))


def get_maintenance_log(folders: OutputFolders) -> Table:
    """Return the log of row and file counts per output before and after each completed run."""
    return Table(folders.spark, f"{folders.root}/upkeep_log", _MAINTENANCE_LOG_SCHEMA)


def build_retention_report(folders: OutputFolders) -> DataFrame:
    """Report retained and expired row counts and arrival ranges per output and topic partition."""

    def get_retention_rows(name: str) -> DataFrame:
        table = folders.table(name)
        manifest = table.manifest()
        retained_df = table.scan(manifest.loads).select("msg_partition", "arrived_at")
        counts_json = F.lit(json.dumps(manifest.notes.get(_EXPIRED, [])))
        pairs_df = folders.spark.range(1).select(
            F.explode(F.from_json(counts_json, "array<array<long>>"))
        )
        expired_counts_df = pairs_df.select(F.col("col")[0], F.col("col")[1]).toDF(
            "msg_partition", "expired"
        )
        return retained_df.unionByName(
            expired_counts_df, allowMissingColumns=True
        ).withColumn("output_name", F.lit(name))

    return (
        reduce(DataFrame.union, map(get_retention_rows, OUTPUTS))
        .groupBy("output_name", "msg_partition")
        .agg(
            F.count_if(F.isnull("expired")).alias("kept_count"),
            F.zeroifnull(F.sum("expired")).alias("expired_count"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def _maintain_table(table: Table, cutoff: dt.datetime) -> dict[str, int]:
    old_manifest = new_manifest = table.manifest()
    is_expired = F.coalesce(F.col("arrived_at") < cutoff, F.lit(False))
    # Collects one row per load and one per topic partition.
    counts = (
        table.scan(old_manifest.loads)
        .groupingSets([["load"], ["msg_partition"]], "load", "msg_partition")
        .agg(F.count("*").alias("rows"), F.count_if(is_expired).alias("expired"))
        .collect()
    )
    labels_with_expired_rows = {row.load for row in counts if row.expired}
    candidate_loads = [
        load
        for load in old_manifest.loads
        if load.label in labels_with_expired_rows or load.size < SMALL_LOAD_BYTES
    ]
    expired_counts = Counter(
        {row.msg_partition: row.expired for row in counts if row.load is None}
    )
    if (
        labels_with_expired_rows
        or len(candidate_loads) > 1
        or any(load.folds == 0 for load in candidate_loads)
    ):
        cumulative_counts = expired_counts + Counter(
            dict(old_manifest.notes.get(_EXPIRED, []))
        )
        new_manifest = table.rewrite(
            old_manifest,
            candidate_loads,
            ~is_expired,
            {_EXPIRED: list(cumulative_counts.items())},
        )

    def count_files(manifest: Manifest) -> int:
        return len(table.scan(manifest.loads).inputFiles())

    row_count = sum(row.rows for row in counts if row.load is None)
    metrics = {
        "rows_before": row_count,
        "rows_after": row_count - expired_counts.total(),
        "files_before": count_files(old_manifest),
        "files_after": count_files(new_manifest),
    }
    log.info("upkeep of %s: %s", table.path, metrics)
    return metrics
