"""The season summary and the player fact table.

One row per player of a season: the kept row of the player's season (the season-total
row of a traded player sorts first because digits sort before letters), the team
relabeled ``2TM`` when the player had several teams, per-game rates, shooting ratios,
and for the fact table the player's salary for the salary season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import parse_money, per_game
from courtline.operators.relabel import distinct_count_over_one, relabel_multi_value
from courtline.schemas import CURRENT_SEASON, MULTI_TEAM_LABEL, SALARY_COLUMN
from courtline.sources.tables import extend_table, kept_dir, materialize_table, read_loads, read_table

RATES = {"mpg": "mp", "ppg": "pts", "rpg": "trb", "apg": "ast", "spg": "stl", "bpg": "blk", "topg": "tov"}
# Columns a kept row carries: everything the summaries, career totals and leader
# boards read. Keeping the list short lets the scan read only these columns.
KEPT_COLUMNS = ["age", "team", "pos", "g", "mp", "pts", "trb", "ast", "stl", "blk", "tov",
                "fg_pct", "fg3_pct", "ft_pct"]


def kept_pack(by: list[str], columns: list[str] = KEPT_COLUMNS):
    """The struct whose minimum over a group is its kept row.

    The row that speaks for a player's season sorts first: smallest team (a traded
    player's season total such as 2TM comes before team codes, NULL last), then the
    newest load, more games, more points; the payload follows.
    """
    payload = [c for c in columns if c not in by]
    return F.struct(
        F.struct(F.col("team").isNull(), F.col("team"), -F.unix_micros("loaded_at"),
                 F.col("g").isNull(), -F.col("g"), F.col("pts").isNull(), -F.col("pts")).alias("o"),
        F.struct(*payload).alias("v"))


def kept_aggregates(by: list[str], columns: list[str] = KEPT_COLUMNS):
    """Aggregates that carry a group's kept row and its team range; all associative,
    so partial results from separate loads combine with the same functions."""
    return [F.min(kept_pack(by, columns)).alias("_kept"), *distinct_count_over_one("team")]


def unpack_kept(agg: DataFrame, by: list[str], label: str = MULTI_TEAM_LABEL,
                columns: list[str] = KEPT_COLUMNS) -> DataFrame:
    """Kept-row columns from the aggregates, ``team`` relabeled for several teams."""
    payload = [c for c in columns if c not in by]
    unpacked = agg.select(*by, *[F.col("_kept.v")[c].alias(c) for c in payload], "_team_min", "_team_max")
    return relabel_multi_value(unpacked, "team", label)


def kept_rows(totals: DataFrame, by: list[str], label: str = MULTI_TEAM_LABEL,
              columns: list[str] = KEPT_COLUMNS) -> DataFrame:
    """One row per ``by`` group: the kept row's ``columns``, with ``team`` relabeled.

    Rows that tie on the kept-row order are interchangeable; the aggregation settles
    such ties on ``columns`` in order, NULL first.
    """
    return unpack_kept(totals.groupBy(*by).agg(*kept_aggregates(by, columns)), by, label, columns)


def summarize(kept: DataFrame, leading: list[str] | None = None) -> DataFrame:
    """Per-game rates and ratios of kept rows."""
    return kept.select(*(leading or []), "player", "age", "team", "pos",
                       *[per_game(total, "g").alias(name) for name, total in RATES.items()],
                       "fg_pct", "fg3_pct", "ft_pct")


def current_rows(totals: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    """Rows of one season; the filter reaches the Parquet scan."""
    return totals.where(F.col("season") == F.lit(season))


def season_summary(totals: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    """One row per player (NULL player is one group) of ``season``."""
    return summarize(kept_rows(current_rows(totals, season), ["player"]))


def salary_pick(contracts: DataFrame, salary_column: str = SALARY_COLUMN) -> DataFrame:
    """Per non-NULL player, the contract row whose salary text sorts first (binary text
    order, empty text first, NULL last), parsed as money."""
    picked = (contracts.where(F.col("player").isNotNull())
                       .groupBy("player").agg(F.min(salary_column).alias("_text")))
    return picked.select("player", parse_money("_text").alias("salary"))


def player_fact(totals: DataFrame, contracts: DataFrame, season: int = CURRENT_SEASON,
                salary_column: str = SALARY_COLUMN) -> DataFrame:
    """Season summary with the salary joined on the exact player name.

    Both sides are already one row per player and hash-partitioned on it by their
    aggregations, so the left join needs no further shuffle of either side.
    """
    return season_summary(totals, season).join(salary_pick(contracts, salary_column), "player", "left")


def player_season_lookup(totals: DataFrame, player: str | None = None,
                         season: int = CURRENT_SEASON) -> DataFrame:
    """Points and final team label of one player's season; every named player when
    ``player`` is None."""
    rows = current_rows(totals, season)
    rows = rows.where(F.col("player") == F.lit(player)) if player is not None else rows.where(F.col("player").isNotNull())
    return kept_rows(rows, ["player"]).select("player", "pts", F.col("team").alias("final_team"))


def run_season_summary(spark: SparkSession, tables_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    return season_summary(read_table(spark, tables_dir, "player_totals"), season)


def run_player_fact(spark: SparkSession, tables_dir: str, season: int = CURRENT_SEASON,
                    salary_column: str = SALARY_COLUMN, table: str = "player_fact") -> DataFrame:
    """Build the fact table and replace ``table`` with it."""
    fact = player_fact(read_table(spark, tables_dir, "player_totals"),
                       read_table(spark, tables_dir, "player_contracts"), season, salary_column)
    return materialize_table(fact, table)


def player_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals table in a kept copy sorted by player, for lookups of single players; new loads are added first."""
    totals = read_loads(spark, tables_dir, "player_totals")
    root = kept_dir(spark, "player_rows", tables_dir)
    return spark.read.parquet(extend_table(totals, root, lambda held, new: new if held is None else held.unionByName(new), lookup="player"))


def run_player_season_lookup(spark: SparkSession, tables_dir: str, player: str | None = None,
                             season: int = CURRENT_SEASON) -> DataFrame:
    """One player's line; without a name every player's, which needs no lookup table."""
    totals = read_table(spark, tables_dir, "player_totals") if player is None else player_rows(spark, tables_dir)
    return player_season_lookup(totals, player, season)


# Equivalent SQL (DuckDB) over the input tables registered by name; the tests compare
# each job with it.
# Rows that tie on the kept-row order are interchangeable; the aggregation resolves the
# tie on the remaining columns in column order with NULL first, and so does the SQL.
KEPT_TIE_BREAK = ", ".join(f"{c} ASC NULLS FIRST" for c in KEPT_COLUMNS)

KEPT_ROWS_SQL = f"""
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY player ORDER BY team ASC NULLS LAST, loaded_at DESC,
                       g DESC NULLS LAST, pts DESC NULLS LAST, {KEPT_TIE_BREAK}) AS rn,
    count(DISTINCT team) OVER (PARTITION BY player) AS team_count
  FROM player_totals WHERE season = 2025)
SELECT * EXCLUDE (team), CASE WHEN team_count > 1 THEN '2TM' ELSE team END AS team
FROM ranked WHERE rn = 1
"""

SEASON_SUMMARY_SQL = f"""
WITH kept AS ({KEPT_ROWS_SQL})
SELECT player, age, team, pos,
  CAST(round(CAST(mp AS DECIMAL(20,1)) / NULLIF(g, 0), 1) AS DOUBLE) AS mpg,
  CAST(round(CAST(pts AS DECIMAL(20,0)) / NULLIF(g, 0), 1) AS DOUBLE) AS ppg,
  CAST(round(CAST(trb AS DECIMAL(20,0)) / NULLIF(g, 0), 1) AS DOUBLE) AS rpg,
  CAST(round(CAST(ast AS DECIMAL(20,0)) / NULLIF(g, 0), 1) AS DOUBLE) AS apg,
  CAST(round(CAST(stl AS DECIMAL(20,0)) / NULLIF(g, 0), 1) AS DOUBLE) AS spg,
  CAST(round(CAST(blk AS DECIMAL(20,0)) / NULLIF(g, 0), 1) AS DOUBLE) AS bpg,
  CAST(round(CAST(tov AS DECIMAL(20,0)) / NULLIF(g, 0), 1) AS DOUBLE) AS topg,
  fg_pct, fg3_pct, ft_pct
FROM kept
"""

PLAYER_FACT_SQL = f"""
WITH summary AS ({SEASON_SUMMARY_SQL}),
salaries AS (
  SELECT player, TRY_CAST(replace(replace(NULLIF(min(salary_2024_25), ''), '$', ''), ',', '') AS DOUBLE) AS salary
  FROM player_contracts WHERE player IS NOT NULL GROUP BY player)
SELECT s.*, c.salary FROM summary s LEFT JOIN salaries c ON s.player = c.player
"""

PLAYER_SEASON_LOOKUP_SQL = f"""
WITH kept AS ({KEPT_ROWS_SQL})
SELECT player, pts, team AS final_team FROM kept WHERE player IS NOT NULL
"""
