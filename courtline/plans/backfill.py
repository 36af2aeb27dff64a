"""Bringing the loaded totals table up to date from the stored pages."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.joins import broadcast_if_small
from courtline.plans.reconciliation import CELLS, KEY, all_pages, cells_vs_table, line_values, page_cells
from courtline.schemas import LOAD_FIELDS, TOTALS_COLUMNS, TOTALS_SCHEMA, struct_of
from courtline.session import job_dir
from courtline.sources.tables import append_run, read_runs, read_table, save_and_reload
from courtline.sources.versions import complete_versions

LOADED = struct_of([*[(f.name, f.dataType) for f in TOTALS_SCHEMA], *LOAD_FIELDS])


def with_backfill(totals: DataFrame, root: str) -> DataFrame:
    """The totals table with all loads that backfills appended under ``root``."""
    return totals.select(*LOADED.names).unionByName(read_runs(totals.sparkSession, f"{root}/loads", LOADED))


def backfill_totals(pages: DataFrame, totals: DataFrame, root: str) -> DataFrame:
    """Append season lines that ``totals`` lacks, or holds with other numbers, as one new load; returns its rows.

    The lines are those of ``cells_vs_table``. A key with any value that does not convert goes to the quarantine under
    ``root`` and adds nothing. A load counts once it is complete, so a stopped run adds nothing, and
    neither does a run that finds nothing new.
    """
    spark = totals.sparkSession
    cells = save_and_reload(page_cells(pages), "page_cells")
    held = with_backfill(totals, root)
    keys = broadcast_if_small(save_and_reload(cells_vs_table(cells, held).select(*KEY), "backfill_keys"))
    wanted = cells.join(keys, KEY, "left_semi")
    newest = wanted.groupBy(*KEY).agg(F.max(F.struct("fetched_at", "page_id")).alias("newest"))
    wanted = (wanted.join(newest, KEY).where((F.col("fetched_at") == F.col("newest.fetched_at")) & (F.col("page_id") == F.col("newest.page_id")))
              .select(*cells.columns))
    names = [name for name, _ in CELLS]
    lines = line_values(wanted, names)
    place = {name: f"_{name}" if name in KEY else name for name in names}
    bad = F.array_compact(F.array(*[F.when(F.col(place[name])["bad"], F.lit(name)) for name in names]))
    typed = save_and_reload(lines.select(*KEY, bad.alias("bad"), F.struct(*[
        F.col("season") if name == "season" else F.col(place[name])["value"].alias(name) for name in TOTALS_COLUMNS]).alias("line")), "backfill_lines")
    refused = typed.where(F.size("bad") > 0).groupBy(*KEY).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("bad")))).alias("columns"))
    append_run(refused, f"{root}/quarantine")
    rows = typed.join(refused, KEY, "left_anti").select("line.*").distinct()
    if rows.isEmpty():
        return spark.createDataFrame([], TOTALS_SCHEMA)
    last = held.agg(F.max("load_id").alias("load_id"), F.max(F.unix_micros("loaded_at")).alias("at")).first()
    now = datetime.now(timezone.utc)
    if last["at"] is not None:
        now = max(now, datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=last["at"] + 1))
    append_run(rows.select("*", F.lit((last["load_id"] or 0) + 1).cast("bigint").alias("load_id"), F.lit(now).alias("loaded_at")), f"{root}/loads")
    return spark.read.schema(LOADED).parquet(complete_versions(spark, f"{root}/loads")[-1]).select(*TOTALS_COLUMNS)


def run_backfill_totals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The rows added to the loaded table, in a new folder unless ``root`` names one that is kept between runs."""
    return backfill_totals(all_pages(spark, tables_dir), read_table(spark, tables_dir, "player_totals"), root or job_dir(spark, "backfill_totals"))
