"""SparkSession setup and helpers for the shared working directory."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillflow import filesystem

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each streaming query runs in a cloned session. With isolation enabled, it would recompile
    # all generated code and start its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.hadoop.parquet.page.verify-checksum.enabled": "true",
}
# Without its native library, Hadoop runs chmod for every local file and directory it creates.
# Java's default launch mechanism would spawn an extra helper process for each call.
_LOCAL_LINUX_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork"
}


def build_session(
    app_name: str = "tillflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings. The jobs also run on any other session."""
    jvm_conf = (
        _LOCAL_LINUX_SETTINGS
        if sys.platform == "linux" and (master or "").startswith("local")
        else {}
    )
    conf = {**SETTINGS, **jvm_conf, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark):
        # In local mode, one partition per core is enough and driver-side file listing is fastest.
        local_defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        }
        for key, default in local_defaults.items():
            spark.conf.set(key, spark.conf.get(key, default))
        # Parquet pages have their own checksums, and SETTINGS enables verification on read.
        filesystem.disable_local_checksum_files(spark)
    return spark


@contextmanager
def using(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named in ``spark.checkpoint.dir``, which all executors reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table that lasts until the application ends.

    Parquet allows column pruning and predicate pushdown, and gives the planner an accurate size.
    :func:`checkpoint` inherits its plan's size estimate, which grows unbounded in iterative joins.
    """
    spark = df.sparkSession
    path = filesystem.create_temp_dir(spark, get_shared_dir(spark))
    df.write.mode("append").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently; raise the first failure after all finish."""

    def run_with_active_session(action: Callable[[], T]) -> T:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(run_with_active_session), action
            )
            for action in actions
        ]
    return [future.result() for future in futures]
