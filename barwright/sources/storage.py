"""Small file-system helpers over the Hadoop FileSystem of the session.

They work on any Hadoop-compatible store (HDFS, object stores, local disk).
Only paths a job created itself in the same run are ever deleted.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def disk_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it; None if it is not on a disk but in another kind of store."""
    fs, p = _fs(spark, path)
    uri = fs.makeQualified(p).toUri()
    return str(uri.getPath()) if uri.getScheme() == "file" else None


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def delete_created(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never call on a path given by a caller)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
