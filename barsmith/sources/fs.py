"""Small Hadoop FileSystem helpers (existence, listing, marker files).

They go through the JVM's Hadoop client so they work on any file system the
cluster mounts (HDFS, object stores, local disk in tests).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one Parquet file."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if there is one."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, False).close()


def names(spark: SparkSession, folder: str) -> set[str]:
    """Names of what ``folder`` holds; none if it does not exist."""
    fs, p = _fs_and_path(spark, folder)
    return {status.getPath().getName() for status in fs.listStatus(p)} if fs.exists(p) else set()
