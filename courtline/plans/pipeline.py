"""The extract-load-transform run as one Spark application: stored pages to the
materialized player fact table.

Stages: extract both page tables, land each dataset as CSV under the run year,
convert the landed CSV to Parquet, load the Parquet by column name into empty typed
tables (one load each), put staging views over them, and replace the fact table. A
dataset with a value that does not convert stops the run before the fact table changes.
Every file lands in a new run folder, and each stage overwrites only what the run
itself wrote, so a run restarted after a stop produces the same fact table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.marts import player_fact
from courtline.plans.pages import extract_contracts, extract_season_totals
from courtline.schemas import CONTRACT_ALIASES, CONTRACT_FIELDS, CURRENT_SEASON, SALARY_COLUMN, TOTALS_ALIASES, TOTALS_FIELDS
from courtline.session import job_dir
from courtline.sources.files import csv_to_parquet, land_csv
from courtline.sources.staged import load_by_name
from courtline.sources.tables import materialize_table, read_table, save_and_reload, staging_view
from courtline.sources.versions import new_version

STATS_DATASET, CONTRACTS_DATASET = "season_totals", "contracts"


class DatasetRejected(ValueError):
    """A landed dataset holds a value that its table's column cannot take."""


def lake_as_staged(lake: DataFrame, dataset: str, load_id: int) -> tuple[DataFrame, DataFrame]:
    """A converted landing as one staged version (file_id, columns) and its records.
    A landing's part files share one header; how many there are means nothing."""
    mine = lake.where(F.col("path").startswith(dataset + "/")).withColumn("file_id", F.lit(load_id).cast("bigint"))
    files = mine.groupBy("file_id").agg(F.first("header").alias("columns"))
    return files, mine.select("file_id", "line_no", "cells")


def typed_load(lake: DataFrame, dataset: str, fields, aliases, load_id: int, loaded_at: datetime,
               empty_as_null: bool, rejected_dir: str) -> DataFrame:
    """The dataset's rows in table types. One bad value rejects the dataset: the
    rejection is saved under ``rejected_dir`` and raised."""
    files, rows = lake_as_staged(lake, dataset, load_id)
    accepted, rejected = load_by_name(files, rows, fields, aliases, empty_as_null=empty_as_null)
    report = save_and_reload(rejected.select(F.lit(dataset).alias("dataset"), "bad_records", "first_bad_column"),
                             "rejected_datasets", rejected_dir).first()
    if report:
        raise DatasetRejected(f"{dataset}: {report.bad_records} records do not convert, "
                              f"first column {report.first_bad_column}")
    return accepted.drop("file_id", "line_no").select(
        "*", F.lit(load_id).cast("bigint").alias("load_id"), F.lit(loaded_at).cast("timestamp").alias("loaded_at"))


def elt_end_to_end(spark: SparkSession, season_pages: DataFrame, contract_pages: DataFrame, root: str,
                   run_year: int = CURRENT_SEASON, fact_table: str = "elt_player_fact",
                   salary_column: str = SALARY_COLUMN) -> DataFrame:
    loaded_at = datetime.now(timezone.utc)
    landing, lake = f"{root}/landing", f"{root}/lake"
    stats = extract_season_totals(season_pages, season=run_year).drop("page_id", "url", "row_idx")
    contracts = extract_contracts(contract_pages).drop("page_id", "url", "row_idx")
    landed = [land_csv(stats, landing, STATS_DATASET, run_year),
              land_csv(contracts, landing, CONTRACTS_DATASET, run_year)]
    # Only this run's landings are converted, so files left by a stopped run in the
    # same folder are never read again.
    converted = csv_to_parquet(spark, landing, lake, sources=landed)

    totals = typed_load(converted, STATS_DATASET, TOTALS_FIELDS, TOTALS_ALIASES, 1, loaded_at, True, f"{root}/rejected")
    salaries = typed_load(converted, CONTRACTS_DATASET, CONTRACT_FIELDS, CONTRACT_ALIASES, 2, loaded_at, False,
                          f"{root}/rejected")
    totals_path, salaries_path = new_version(f"{root}/tables/player_totals"), new_version(f"{root}/tables/player_contracts")
    totals.write.parquet(totals_path)
    salaries.write.parquet(salaries_path)
    stg_totals = staging_view(spark.read.schema(totals.schema).parquet(totals_path), "stg_player_totals")
    stg_contracts = staging_view(spark.read.schema(salaries.schema).parquet(salaries_path), "stg_player_contracts")
    return materialize_table(player_fact(stg_totals, stg_contracts, run_year, salary_column), fact_table)


def run_elt_end_to_end(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return elt_end_to_end(spark, read_table(spark, tables_dir, "season_pages"),
                          read_table(spark, tables_dir, "contract_pages"), root or job_dir(spark, "elt_end_to_end"))
