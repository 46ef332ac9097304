"""Listing folders on whatever file system a path names (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def scanned_file() -> Column:
    """The path of the file a row was read from, as it is written; Spark's metadata gives it URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers ``n`` of sub-folders ``<prefix>=<n>`` of ``folder`` that hold a ``_SUCCESS`` marker."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            tail = name.split("=", 1)[1]
            if tail.isdigit() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(tail))
    return sorted(out)


def next_version(spark: SparkSession, folder: str, prefix: str) -> int:
    """One more than the highest ``<prefix>=<n>`` sub-folder of ``folder``, committed or not."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return 0
    seen = [-1]
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            tail = name.split("=", 1)[1]
            if tail.isdigit():
                seen.append(int(tail))
    return max(seen) + 1


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and authority of its file system."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()
