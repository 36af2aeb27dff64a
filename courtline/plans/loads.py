"""Loading staged files into the typed tables, and auditing the stage and its loads.

A typed table is a folder of run folders, with the file version (``file_id``) as a
column. Each run appends one folder, which counts only once it is complete, and skips
the versions that complete folders already hold. So a run that stops half-way adds
nothing, its retry loses nothing, and the number of files does not depend on the number
of versions. Each call writes into a new table under the session's shared folder unless
a folder is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators.dedup import desc, first_per_group
from courtline.schemas import CONTRACTS_SCHEMA, TOTALS_SCHEMA
from courtline.session import job_dir
from courtline.sources import staged
from courtline.sources.tables import append_run, read_runs, read_table, save_and_reload

LOADED_STATUSES = ["LOADED", "PARTIALLY_LOADED"]
TABLE_NAMES = {staged.STATS: "PLAYER_TOTALS", staged.SALARIES: "PLAYER_CONTRACTS"}


def _with_file_id(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("file_id", T.LongType(), True), *schema.fields])


def write_versions(df: DataFrame, root: str, schema: T.StructType) -> None:
    """Append the file versions in ``df`` that ``root`` does not hold yet as one run."""
    written = read_versions(df.sparkSession, root, schema).select("file_id").distinct()
    append_run(df.join(written, "file_id", "left_anti"), root)


def read_versions(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return read_runs(spark, root, _with_file_id(schema))


def staged_file_inventory(files: DataFrame) -> DataFrame:
    newest = staged.newest_versions(files)
    versions = files.groupBy("path").agg(F.count(F.lit(1)).alias("versions"))
    return newest.join(versions, "path").select("path", "file_id", "size_bytes", "modified_at", "versions")


def load_reconciliation(files: DataFrame, rows: DataFrame, history: DataFrame) -> DataFrame:
    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records"),
                                         F.count_distinct("line_no").alias("n_lines"))
    version = ["path", "size_bytes", "modified_at"]
    last = first_per_group(history, version, [desc("loaded_at"), desc("load_id")], ["status", "row_count"])
    newest_time = files.groupBy("path").agg(F.max("modified_at").alias("_newest"))
    out = (files.join(counts, "file_id", "left").join(last, version, "left").join(newest_time, "path"))
    return out.select("file_id", "path", F.coalesce("n_records", F.lit(0)).alias("n_records"),
                      F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                      F.col("status").alias("history_status"), F.col("row_count").alias("history_rows"),
                      (F.col("modified_at") == F.col("_newest")).alias("is_newest"))


def run_staged_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_file_inventory(read_table(spark, tables_dir, "landed_files"))


def run_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_reconciliation(read_table(spark, tables_dir, "landed_files"),
                               read_table(spark, tables_dir, "landed_rows"),
                               read_table(spark, tables_dir, "load_history"))


def run_load_stats_by_name(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Append the newest stats versions to the typed totals table (whole-file
    rejection), report rejected versions, and return the rows appended."""
    target_dir = target_dir or job_dir(spark, "load_stats_by_name")
    accepted, rejected = staged.load_stats(read_table(spark, tables_dir, "landed_files"),
                                           read_table(spark, tables_dir, "landed_rows"))
    write_versions(accepted.drop("line_no"), f"{target_dir}/player_totals", TOTALS_SCHEMA)
    append_run(rejected, f"{target_dir}/rejected_files")
    return read_versions(spark, f"{target_dir}/player_totals", TOTALS_SCHEMA)


def run_load_contracts_by_name(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Append the newest salary versions to the contracts table and return the rows."""
    target_dir = target_dir or job_dir(spark, "load_contracts_by_name")
    accepted, rejected = staged.load_contracts(read_table(spark, tables_dir, "landed_files"),
                                               read_table(spark, tables_dir, "landed_rows"))
    write_versions(accepted.drop("line_no"), f"{target_dir}/player_contracts", CONTRACTS_SCHEMA)
    append_run(rejected, f"{target_dir}/rejected_files")
    return read_versions(spark, f"{target_dir}/player_contracts", CONTRACTS_SCHEMA)


def run_quarantine_bad_stat_records(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load good records of every newest stats version; return the quarantine."""
    target_dir = target_dir or job_dir(spark, "quarantine_bad_stat_records")
    good, bad = staged.quarantine(read_table(spark, tables_dir, "landed_files"),
                                  read_table(spark, tables_dir, "landed_rows"))
    write_versions(good.drop("line_no"), f"{target_dir}/player_totals", TOTALS_SCHEMA)
    return save_and_reload(bad, "quarantined_records", f"{target_dir}/quarantine")


def load_new_files(spark: SparkSession, files: DataFrame, rows: DataFrame, history: DataFrame,
                   target_dir: str, run_id: str | None = None) -> DataFrame:
    """Load the staged versions not loaded before and record each load.

    ``history`` is the warehouse's load history; this job's own records are kept in
    ``<target_dir>/history`` and count as history too, so a second run loads nothing.
    Data is written before its history rows, and versions already written are skipped,
    so a run stopped in between and restarted writes no row twice.
    """
    run_id = run_id or job_dir(spark, "run").rsplit("/", 1)[-1]
    history_cols = ["load_id", "path", "size_bytes", "modified_at", "table_name", "loaded_at", "row_count", "status"]
    ledger_path = f"{target_dir}/history"
    ledger = history.select(*history_cols)
    ledger = ledger.unionByName(read_runs(spark, ledger_path, ledger.schema))
    version = ["path", "size_bytes", "modified_at"]
    done = ledger.where(F.col("status").isin(LOADED_STATUSES)).select(*version).distinct()
    stage = staged.newest_versions(files)
    pending = stage.join(done, version, "left_anti")

    outcomes = []
    for dataset, fields, aliases, table, keep_empty in [
            (staged.STATS, staged.TOTALS_FIELDS, staged.TOTALS_ALIASES, "player_totals", False),
            (staged.SALARIES, staged.CONTRACT_FIELDS, staged.CONTRACT_ALIASES, "player_contracts", True)]:
        todo = pending.where(F.col("dataset") == dataset)
        accepted, rejected = staged.load_by_name(todo, rows, fields, aliases, empty_as_null=not keep_empty)
        schema = TOTALS_SCHEMA if dataset == staged.STATS else CONTRACTS_SCHEMA
        write_versions(accepted.drop("line_no"), f"{target_dir}/{table}", schema)
        written = accepted.groupBy("file_id").agg(F.count(F.lit(1)).alias("_written"))
        rejected_ids = rejected.select("file_id", F.lit(True).alias("_rejected"))
        outcomes.append(
            todo.join(rejected_ids, "file_id", "left").join(written, "file_id", "left")
                .select("path", "file_id", "dataset", "size_bytes", "modified_at",
                        F.when(F.col("_rejected"), "rejected").otherwise("loaded").alias("action"),
                        F.when(F.col("_rejected"), F.lit(0)).otherwise(F.coalesce("_written", F.lit(0)))
                         .cast("bigint").alias("rows_loaded")))
    skipped = stage.join(done, version, "left_semi").select(
        "path", "file_id", "dataset", "size_bytes", "modified_at",
        F.lit("skipped").alias("action"), F.lit(0).cast("bigint").alias("rows_loaded"))
    outcome_path = f"{target_dir}/runs/{run_id}"
    result = skipped.unionByName(outcomes[0]).unionByName(outcomes[1])
    result.write.parquet(outcome_path)
    outcome = spark.read.schema(result.schema).parquet(outcome_path)

    base = ledger.agg(F.coalesce(F.max("load_id"), F.lit(0))).first()[0]
    table_name = F.create_map(*[F.lit(x) for kv in TABLE_NAMES.items() for x in kv])
    new_history = outcome.where(F.col("action") != "skipped").select(
        (F.lit(base + 1) + F.monotonically_increasing_id()).alias("load_id"),
        "path", "size_bytes", "modified_at", F.element_at(table_name, F.col("dataset")).alias("table_name"),
        F.current_timestamp().alias("loaded_at"), F.col("rows_loaded").alias("row_count"),
        F.when(F.col("action") == "loaded", "LOADED").otherwise("LOAD_FAILED").alias("status"))
    append_run(new_history, ledger_path)
    return outcome.select("path", "file_id", "dataset", "action", "rows_loaded")


def run_load_new_files(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    return load_new_files(spark, read_table(spark, tables_dir, "landed_files"),
                          read_table(spark, tables_dir, "landed_rows"),
                          read_table(spark, tables_dir, "load_history"),
                          target_dir or job_dir(spark, "load_new_files"))


# Equivalent SQL (DuckDB) for the tests, generated from the schema lists above so that the mapping of
# 32 columns cannot drift from the code.
def _newest_sql(dataset: str | None = None) -> str:
    only = f"AND dataset = '{dataset}'" if dataset else ""
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
  FROM landed_files) WHERE rn = 1 {only}"""


def _text_sql(fields, aliases) -> str:
    lookup = staged.name_lookup(fields, aliases)
    cols = []
    for name, *_ in fields:
        names = [k for k, v in lookup.items() if v == name]
        pos = "least(" + ", ".join(f"NULLIF(list_position(lc, '{n}'), 0)" for n in names) + ")"
        cols.append(f"r.cells[{pos}] AS {name}")
    return ", ".join(cols)


def _convert_sql(name: str, dtype: T.DataType, empty_as_null: bool) -> str:
    if isinstance(dtype, T.StringType):
        return f"NULLIF({name}, '')" if empty_as_null else name
    t = f"NULLIF(regexp_replace({name}, '^\\s+|\\s+$', '', 'g'), '')"
    if isinstance(dtype, T.LongType):
        return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]*(\\.0*)?') "
                f"THEN TRY_CAST(TRY_CAST({t} AS DECIMAL(38,6)) AS BIGINT) END")
    return f"TRY_CAST({t} AS DECIMAL({dtype.precision},{dtype.scale}))"


def _typed_ctes(fields, aliases, dataset: str, empty_as_null: bool, p: str = "", versions: str | None = None) -> str:
    """CTEs {p}v (newest versions, or ``versions``), {p}t (text by table column), {p}c
    (converted, with bad)."""
    converted = ", ".join(f"{_convert_sql(n, d, empty_as_null)} AS {n}" for n, d, *_ in fields)
    bad = " OR ".join(f"({n} IS NOT NULL AND {n} <> '' AND ({_convert_sql(n, d, empty_as_null)}) IS NULL)"
                      for n, d, *_ in fields)
    return f"""{p}v AS ({versions or _newest_sql(dataset)}),
{p}t AS (SELECT r.file_id, r.line_no, {_text_sql(fields, aliases)}
      FROM landed_rows r JOIN (SELECT file_id, list_transform(columns, lambda x: lower(x)) AS lc FROM {p}v) f
      ON r.file_id = f.file_id),
{p}c AS (SELECT file_id, line_no, {converted}, ({bad}) AS bad FROM {p}t)"""


_STATS_CTES = _typed_ctes(staged.TOTALS_FIELDS, staged.TOTALS_ALIASES, staged.STATS, True)
_TOTAL_COLS = ", ".join(n for n, *_ in staged.TOTALS_FIELDS)
_CONTRACT_COLS = ", ".join(n for n, *_ in staged.CONTRACT_FIELDS)

LOAD_STATS_BY_NAME_SQL = f"""WITH {_STATS_CTES}
SELECT file_id, {_TOTAL_COLS} FROM c
WHERE file_id NOT IN (SELECT file_id FROM c WHERE bad)
"""

LOAD_CONTRACTS_BY_NAME_SQL = f"""WITH {_typed_ctes(staged.CONTRACT_FIELDS, staged.CONTRACT_ALIASES, staged.SALARIES, False)}
SELECT file_id, {_CONTRACT_COLS} FROM c
"""

_EMPTY = " AND ".join(f"({n} IS NULL OR {n} = '')" for n, *_ in staged.TOTALS_FIELDS if n != "player")
_CELL_CHECKS = "\nUNION ALL\n".join(
    f"SELECT file_id, line_no, '{n}' AS column, {n} AS value, 'unconvertible' AS reason FROM t "
    f"WHERE {n} IS NOT NULL AND {n} <> '' AND ({_convert_sql(n, d, True)}) IS NULL"
    for n, d, *_ in staged.TOTALS_FIELDS)
QUARANTINE_BAD_STAT_RECORDS_SQL = f"""WITH {_STATS_CTES}
{_CELL_CHECKS}
UNION ALL
SELECT file_id, line_no, NULL, NULL, 'empty_record' FROM t WHERE {_EMPTY}
"""

STAGED_FILE_INVENTORY_SQL = f"""
WITH v AS ({_newest_sql()})
SELECT v.path, v.file_id, v.size_bytes, v.modified_at,
       (SELECT count(*) FROM landed_files f WHERE f.path = v.path) AS versions
FROM v
"""

LOAD_RECONCILIATION_SQL = """
WITH n AS (SELECT file_id, count(*) AS n_records, count(DISTINCT line_no) AS n_lines FROM landed_rows GROUP BY file_id),
h AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY path, size_bytes, modified_at ORDER BY loaded_at DESC, load_id DESC) AS rn
        FROM load_history) WHERE rn = 1)
SELECT f.file_id, f.path, coalesce(n.n_records, 0) AS n_records, coalesce(n.n_lines, 0) AS n_lines,
       h.status AS history_status, h.row_count AS history_rows,
       f.modified_at = (SELECT max(modified_at) FROM landed_files g WHERE g.path = f.path) AS is_newest
FROM landed_files f LEFT JOIN n ON f.file_id = n.file_id
LEFT JOIN h ON f.path = h.path AND f.size_bytes = h.size_bytes AND f.modified_at = h.modified_at
"""

LOAD_NEW_FILES_SQL = f"""
WITH {_STATS_CTES},
stage AS ({_newest_sql()}),
done AS (SELECT DISTINCT path, size_bytes, modified_at FROM load_history WHERE status IN ('LOADED', 'PARTIALLY_LOADED')),
s AS (SELECT file_id, bool_or(bad) AS bad FROM c GROUP BY file_id),
k AS (SELECT file_id, count(*) AS n FROM landed_rows GROUP BY file_id)
SELECT v.path, v.file_id, v.dataset,
  CASE WHEN d.path IS NOT NULL THEN 'skipped' WHEN s.bad THEN 'rejected' ELSE 'loaded' END AS action,
  CASE WHEN d.path IS NOT NULL OR s.bad THEN 0 ELSE coalesce(k.n, 0) END AS rows_loaded
FROM stage v LEFT JOIN done d ON v.path = d.path AND v.size_bytes = d.size_bytes AND v.modified_at = d.modified_at
LEFT JOIN s ON v.file_id = s.file_id LEFT JOIN k ON v.file_id = k.file_id
"""

STREAM_LOAD_STAGED_FILES_SQL = f"""WITH {_typed_ctes(staged.TOTALS_FIELDS, staged.TOTALS_ALIASES, staged.STATS, True,
                                                   versions="SELECT * FROM landed_files WHERE dataset = 'stats'")}
SELECT file_id, {_TOTAL_COLS} FROM c
WHERE file_id NOT IN (SELECT file_id FROM c WHERE bad)
"""
