"""Small helpers for stored tables: existence checks and completion markers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return folder_exists(spark, path.rstrip("/") + "/_SUCCESS")


def committed_attempts(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> list[str]:
    """Committed ``attempt=<id>`` folders under ``path`` (those holding ``marker``), oldest first."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("attempt="):
            if fs.exists(child.suffix("/" + marker)):
                found.append((status.getModificationTime(), child.toString()))
    return [name for _, name in sorted(found)]


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the given inputs' sizes, file counts and modification times."""
    import hashlib

    parts = []
    for path in paths:
        fs, p = file_system(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        parts.append(f"{path}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
