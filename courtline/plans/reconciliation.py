"""Season lines on stored pages compared with the loaded totals table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators.joins import broadcast_if_small
from courtline.plans.pages import LEAGUE_AVERAGE, SEASON_CONTAINER, SEASON_SKIP, latest_usable, parsed_pages
from courtline.schemas import TOTALS_FIELDS
from courtline.sources.html_tables import page_rows
from courtline.sources.staged import convert_text, is_bad
from courtline.sources.tables import read_table, save_and_reload

KEY = ["season", "player", "team"]
CELLS = [(name, dtype) for name, dtype, _ in TOTALS_FIELDS if name != "season"]  # in the pages' cell order
NUMBERS = [name for name, dtype in CELLS[4:] if not isinstance(dtype, T.StringType)]


def _newest_values(rows: DataFrame, *newest: str) -> DataFrame:
    """Per key the distinct values of every number column on its newest rows.

    Rows are first reduced per key and time, so a key with many rows is never gathered.
    """
    values = rows.groupBy(*KEY, *newest).agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in NUMBERS])
    packed = values.groupBy(*KEY).agg(F.max(F.struct(*newest, F.struct(*NUMBERS).alias("values"))).alias("newest"))
    return packed.select(*KEY, "newest.values")


def page_cells(pages: DataFrame) -> DataFrame:
    """Player lines of each address's newest usable page as text: the key, the page and its ``cells``."""
    parsed = latest_usable(parsed_pages(pages, SEASON_CONTAINER, ["url", "season", "fetched_at"]))
    rows = page_rows(parsed, SEASON_SKIP, keep=["season", "fetched_at"])
    return (rows.select(F.col("season").cast("bigint"), *[F.get("cells", F.lit(i)).alias(name) for i, (name, _) in enumerate(CELLS) if name in KEY],
                        "fetched_at", "page_id", "cells")
            .where((F.col("player") != "") & (F.col("team") != "") & (F.col("player") != LEAGUE_AVERAGE)))


def line_values(cells: DataFrame, names: list[str]) -> DataFrame:
    """``page_cells`` with the named columns as structs of their value and whether its text failed to convert."""
    def read(i: int, name: str, dtype: T.DataType) -> Column:
        value = convert_text(F.get("cells", F.lit(i)), dtype)
        return F.struct(value.alias("value"), is_bad(F.get("cells", F.lit(i)), value, dtype).alias("bad")).alias(name)

    return cells.select(*KEY, "fetched_at", "page_id", *[read(i, name, dtype).alias(name if name not in KEY else f"_{name}")
                                                         for i, (name, dtype) in enumerate(CELLS) if name in names])


def cells_vs_table(cells: DataFrame, totals: DataFrame) -> DataFrame:
    """Season lines (season, player, team) of ``page_cells`` that ``totals`` lacks
    (``missing``) or whose newest load holds other numbers (``changed``, with the columns).

    Only the table's rows for keys that stand on a page are aggregated.
    """
    lines = save_and_reload(_newest_values(line_values(cells, NUMBERS), "fetched_at", "page_id"), "page_lines")
    keys = broadcast_if_small(lines.select(*KEY))
    loaded = totals.select(*KEY, "loaded_at", *[F.struct(F.col(c).alias("value"), F.lit(False).alias("bad")).alias(c) for c in NUMBERS])
    table = _newest_values(loaded.join(keys, KEY, "left_semi"), "loaded_at").withColumnRenamed("values", "held")
    differing = F.filter(F.array(*[F.when(~F.col("values")[c].eqNullSafe(F.col("held")[c]), F.lit(c)) for c in NUMBERS]),
                         lambda c: c.isNotNull())
    missing = F.col("held").isNull()
    out = lines.join(table, KEY, "left").select(
        *KEY, F.when(missing, "missing").otherwise("changed").alias("status"),
        F.when(missing, F.array().cast("array<string>")).otherwise(differing).alias("columns"))
    return out.where((F.col("status") == "missing") | (F.size("columns") > 0))


def page_vs_table(pages: DataFrame, totals: DataFrame) -> DataFrame:
    """``cells_vs_table`` of the newest usable pages."""
    return cells_vs_table(page_cells(pages), totals)


def all_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "season_pages").unionByName(read_table(spark, tables_dir, "group_pages"))


def run_page_vs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_vs_table(all_pages(spark, tables_dir), read_table(spark, tables_dir, "player_totals"))
