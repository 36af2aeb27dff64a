"""Versioned folders: write new data beside old data instead of deleting anything.

A job that replaces a table, a partition or a landing writes a new version folder
named ``v=<utc stamp>-<random>`` and marks it complete with Spark's ``_SUCCESS`` file.
Readers take the newest complete version. Old versions stay until a retention job,
outside these jobs, removes them; no job here deletes a folder it did not make in
the same run.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version(base: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def is_complete(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


def subfolders(spark: SparkSession, base: str, prefix: str) -> list[str]:
    """Names of the folders directly under ``base`` that start with ``prefix``."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest complete version folder under ``base``, or None."""
    for name in reversed(subfolders(spark, base, "v=")):
        path = f"{base.rstrip('/')}/{name}"
        if is_complete(spark, path):
            return path
    return None


def complete_versions(spark: SparkSession, base: str) -> list[str]:
    """Every complete version folder under ``base``, oldest first."""
    paths = [f"{base.rstrip('/')}/{name}" for name in subfolders(spark, base, "v=")]
    return [p for p in paths if is_complete(spark, p)]


def partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly under ``root``."""
    return [name.split("=", 1)[1] for name in subfolders(spark, root, f"{column}=")]
