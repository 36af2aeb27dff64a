"""Tables by name: reading input tables, staging views and materialized tables."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.session import job_dir, shared_dir
from courtline.sources.versions import complete_versions, latest_version, new_version


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def save_and_reload(df: DataFrame, job: str, base: str | None = None) -> DataFrame:
    """Write ``df`` once to a new folder, under ``base`` or the shared folder's folder
    for ``job``, and read it back.

    Cuts the lineage and pins nondeterministic columns: every later use reads the
    same files, computed once (a checkpoint would compute the plan twice).
    """
    path = new_version(base) if base else job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_run(df: DataFrame, root: str) -> None:
    """Append ``df`` to the table under ``root`` as one new run folder. The folder
    counts once it is complete, so a run that stops half-way adds nothing."""
    df.write.parquet(new_version(root))


def read_runs(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of every complete run folder under ``root``; none before the first."""
    folders = complete_versions(spark, root)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_loads(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An append-only table with ``_written``, the time at which each row's file was written."""
    return read_table(spark, tables_dir, name).select("*", F.col("_metadata.file_modification_time").alias("_written"))


def kept_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder in which ``job`` keeps its table between runs over ``tables_dir``."""
    return job_dir(spark, job, key=hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16])


def write_for_lookup(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` sorted by ``key``, with a Bloom filter of it in every row group.

    A filter on one value then reads the row groups whose range and Bloom filter admit it: one or two of a large
    table, and mostly none for a value that it lacks.
    """
    (df.repartitionByRange(F.col(key)).sortWithinPartitions(key)
     .write.option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path))


def extend_table(rows: DataFrame, root: str, extend: Callable[[DataFrame | None, DataFrame], DataFrame],
                 load: str = "load_id", in_order: bool = False, lookup: str | None = None) -> str:
    """Bring the table kept under ``root`` up to date with ``rows`` (see ``read_loads``); returns its folder.

    ``extend(held, new)`` makes the next table from the held one and the rows of the loads
    that it lacks. ``load`` names the column that tells loads apart. Only that column is
    read of all rows; the rest is read of new loads alone. The table is built anew, with
    ``held`` None, at first and when files of a held load were rewritten or removed, or
    (``in_order``) when a new load is older than a held one. ``lookup`` names a column by whose values the table is
    searched (see ``write_for_lookup``).
    """
    spark = rows.sparkSession
    held, path = latest_version(spark, f"{root}/rows"), new_version(f"{root}/rows")

    def ledger(version: str) -> str:
        return f"{root}/loads/{version.rsplit('/', 1)[1]}"

    rows.groupBy(F.col(load).alias("load")).agg(
        F.count(F.lit(1)).alias("n"), F.max("_written").alias("written")).write.parquet(ledger(path))
    found, new = spark.read.parquet(ledger(path)), rows.drop("_written")
    before = None
    if held:
        known = spark.read.parquet(ledger(held))
        fresh = found.join(known, "load", "left_anti").select(F.col("load").alias(load))
        low, newest = fresh.agg(F.min(load)).first()[0], known.agg(F.max("load")).first()[0]
        late = in_order and None not in (low, newest) and low <= newest
        if not late and known.join(found, known.columns, "left_anti").isEmpty():
            if low is None:
                return held
            before = spark.read.parquet(held)
            new = new.where(F.col(load) >= low).join(fresh, load, "left_semi")
    if lookup:
        write_for_lookup(extend(before, new), path, lookup)
    else:
        extend(before, new).write.parquet(path)
    return path


def staging_view(df: DataFrame, view: str) -> DataFrame:
    """Create or replace a pass-through view over a source."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.table(view)


def materialize_table(df: DataFrame, name: str, base: str | None = None) -> DataFrame:
    """Replace the table ``name`` with the result and return the table as read back.

    The result is written to a new version folder (under ``base``, by default the
    shared folder's ``tables/<name>``) and the catalog entry is pointed at it as an
    external table, so replacing the table removes no files. A managed table or a
    view of that name is left alone and reported.
    """
    path = new_version(base or f"{shared_dir(df.sparkSession)}/tables/{name}")
    df.write.parquet(path)
    return point_table(df.sparkSession, name, path)


def point_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make ``name`` an external table over the folder ``path``. A table with the same columns
    only changes its folder, so that readers find it at any time."""
    schema = spark.read.parquet(path).schema
    if not replaceable(spark, name):
        spark.catalog.createTable(name, path=path, source="parquet")
    elif spark.table(name).schema == schema and not bucket_count(spark, name):
        move_table(spark, name, path)
    else:
        spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def replaceable(spark: SparkSession, name: str) -> bool:
    """Whether an external table ``name`` exists. A temporary view of that name is dropped; a
    managed table or a view is reported."""
    if not spark.catalog.tableExists(name):
        return False
    kind = spark.catalog.getTable(name).tableType
    if kind == "TEMPORARY":
        spark.catalog.dropTempView(name)
        return replaceable(spark, name)
    if kind != "EXTERNAL":
        raise ValueError(f"{name} is a {kind.lower()} table; not replacing it")
    return True


def move_table(spark: SparkSession, name: str, path: str) -> None:
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def bucket_count(spark: SparkSession, name: str) -> int:
    """The number of buckets of a table, 0 if it has none."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Num Buckets'").first()
    return int(described["data_type"]) if described else 0


def materialize_bucketed(df: DataFrame, name: str, key: str, buckets: int, base: str | None = None) -> DataFrame:
    """Like ``materialize_table``, with the rows bucketed and sorted by ``key``.

    Tables with equally many buckets join and group on ``key`` without a shuffle, however often they are read. A bucket
    is read by one task: bucket tables in which no key has a large share of the rows, such as aggregates by ``key``.
    """
    spark = df.sparkSession
    path = new_version(base or f"{shared_dir(spark)}/tables/{name}")
    staged = f"{name}_{uuid.uuid4().hex[:8]}"
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(staged))
    if not replaceable(spark, name):
        spark.sql(f"ALTER TABLE {staged} RENAME TO {name.rsplit('.', 1)[-1]}")
    elif spark.table(name).schema == spark.table(staged).schema and bucket_count(spark, name) == buckets:
        move_table(spark, name, path)
        spark.sql(f"DROP TABLE {staged}")  # the catalog entry made above; its files stay
    else:
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {staged} RENAME TO {name.rsplit('.', 1)[-1]}")
    return spark.table(name)
