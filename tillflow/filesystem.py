"""File system helpers for operations that Spark's readers and writers do not cover.

They use the Hadoop FileSystem API, so they work on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, address: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(address)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, address: str) -> bool:
    """Return whether a file or directory exists at ``address``."""
    fs, path = _locate(spark, address)
    return fs.exists(path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, distinct base names of the files and directories matching a glob."""
    fs, glob_path = _locate(spark, pattern)
    statuses = fs.globStatus(glob_path)
    if not statuses:
        return []
    # Fetch all paths as one string, since each Py4J call costs more than listing a directory.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return sorted(
        {path.rpartition("/")[2] for path in path_seq.mkString("\0").split("\0")}
    )


def get_directory_size(spark: SparkSession, address: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _locate(spark, address)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, address: str) -> str:
    """Read a small text file into a string."""
    fs, path = _locate(spark, address)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, address: str, text: str) -> None:
    """Create or overwrite a file with ``text``. Not atomic: a failure may leave a partial file."""
    fs, path = _locate(spark, address)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish(spark: SparkSession, draft: str, address: str) -> None:
    """Set a staged file's mtime to now and rename it to its final path, which must not exist."""
    fs, source = _locate(spark, draft)
    _, target = _locate(spark, address)
    fs.setTimes(source, time.time_ns() // 10**6, -1)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(
            f"could not publish {address}; is another writer at work?"
        )


def disable_local_checksum_files(spark: SparkSession) -> None:
    """Stop this JVM from writing ``.crc`` sidecar files on the local file system."""
    fs, _ = _locate(spark, "file:///")
    fs.setWriteChecksum(False)


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent``. Only that directory is deleted on exit."""
    address = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, path = _locate(spark, address)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return address
