"""Session helpers: building a session and finding shared folders for job output."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Pages can be large; keep Arrow batches for the HTML pass small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}


def build_session(app_name: str = "courtline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for job state.

    ``spark.checkpoint.dir`` is used when set; otherwise the SQL warehouse folder,
    which is shared storage on a cluster. Never a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_courtline"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; keeps a directory already set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job's files under the shared folder.

    With ``key`` the folder is stable (a restarted job finds its progress there);
    without it each call gets a new folder, so a run never touches another run's files.
    """
    if key is None:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        key = f"run-{stamp}-{uuid.uuid4().hex[:8]}"
    return f"{shared_dir(spark)}/courtline/{job}/{key}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ship_by_value(module_name: str) -> None:
    """Send the functions of ``module_name`` to executors by value.

    Functions that run in Python workers (page parsing, CSV parsing, name folding,
    streaming state) are pickled with their code, so executors need no installed
    copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def stream_reader_for(spark: SparkSession, path: str, schema, files_per_batch: int | None = None):
    """A file-stream reader for ``path`` and the location to load.

    A table stored as a folder is streamed as that folder; a table stored as a single
    file is streamed from its parent folder restricted to that file name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if "*" not in path and fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()), p.getParent().toString()
    return reader, path
