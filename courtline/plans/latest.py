"""Upsert views of the append-only totals table and the team views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import is_total_label
from courtline.operators.dedup import newest_per_key
from courtline.schemas import CURRENT_SEASON
from courtline.sources.tables import extend_table, kept_dir, point_table, read_loads, read_table

TOTALS_KEY = ["player", "season", "team"]
CHANGE_COLUMNS = ["g", "gs", "mp", "pts", "trb", "ast", "stl", "blk", "tov"]


def latest_player_totals(totals: DataFrame) -> DataFrame:
    """Per (player, season, team), NULLs grouping together, a row of the newest load."""
    return newest_per_key(totals, TOTALS_KEY).select(*totals.columns)


def team_rows(latest: DataFrame) -> DataFrame:
    """Rows for one team (not a traded player's season total), with a team."""
    return latest.where(F.col("team").isNotNull() & ~is_total_label("team"))


def team_rosters(totals: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    latest = latest_player_totals(totals.where(F.col("season") == season))
    return (team_rows(latest).where(F.col("player").isNotNull())
                             .select("team", "player", "g", "pts"))


def team_top_scorers(totals: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    """Players whose points equal their team's best (all of them on a tie).

    The team maximum is an aggregate joined back, so no team is sorted whole in one task.
    """
    roster = team_rosters(totals, season).where(F.col("pts").isNotNull())
    best = roster.groupBy("team").agg(F.max("pts").alias("pts"))
    return roster.join(best, ["team", "pts"]).select("team", "player", "pts")


def traded_players(totals: DataFrame) -> DataFrame:
    rows = team_rows(latest_player_totals(totals)).where(F.col("player").isNotNull())
    agg = rows.groupBy("player", "season").agg(F.array_sort(F.collect_set("team")).alias("teams"))
    return (agg.withColumn("n_teams", F.size("teams").cast("bigint"))
               .where(F.col("n_teams") >= 2)
               .select("player", "season", "n_teams", "teams"))


def team_season_totals(totals: DataFrame) -> DataFrame:
    rows = team_rows(latest_player_totals(totals))
    return rows.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("n_players"), *[F.sum(c).alias(c) for c in ["g", "pts", "trb", "ast"]])


def league_shooting_trend(totals: DataFrame) -> DataFrame:
    rows = team_rows(latest_player_totals(totals)).where(F.col("season").isNotNull())
    agg = rows.groupBy("season").agg(*[F.sum(c).alias(c) for c in ["fga", "fg3a", "fg"]])
    share = lambda num: F.when(F.col("fga") != 0, F.col(num).cast("double") / F.col("fga").cast("double"))
    return agg.select("season", "fga", "fg3a", "fg", share("fg3a").alias("three_share"), share("fg").alias("fg_ratio"))


def stat_changes_between_loads(totals: DataFrame, columns: list[str] = CHANGE_COLUMNS) -> DataFrame:
    """Column-level differences between consecutive loads of each player-season-team line."""
    rows = totals.where(F.col("player").isNotNull() & F.col("team").isNotNull()).distinct()
    per_load = Window.partitionBy(*TOTALS_KEY, "load_id")
    most = F.max("_n").over(Window.partitionBy(*TOTALS_KEY))  # a window also groups NULL seasons
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(per_load)).withColumn("_most", most).where("_most = 1")
    by_time = Window.partitionBy(*TOTALS_KEY).orderBy("loaded_at", "load_id")
    paired = rows.select(*TOTALS_KEY, F.col("load_id").alias("to_load"),
                         F.lag("load_id").over(by_time).alias("from_load"),
                         *[F.col(c).cast("string").alias(f"new_{c}") for c in columns],
                         *[F.lag(F.col(c).cast("string")).over(by_time).alias(f"old_{c}") for c in columns])
    paired = paired.where(F.col("from_load").isNotNull())
    changes = F.array(*[F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")),
                               F.struct(F.lit(c).alias("column"), F.col(f"old_{c}").alias("old_value"),
                                        F.col(f"new_{c}").alias("new_value"))) for c in columns])
    return (paired.select(*TOTALS_KEY, "from_load", "to_load", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
                  .select(*TOTALS_KEY, "from_load", "to_load", "c.column", "c.old_value", "c.new_value"))


def load_summary(totals: DataFrame, contracts: DataFrame) -> DataFrame:
    t = totals.groupBy("load_id").agg(
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("player").alias("players"), F.count_distinct("season").alias("seasons"))
    c = contracts.groupBy("load_id").agg(
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("player").alias("players"), F.lit(None).cast("bigint").alias("seasons"))
    return (t.select(F.lit("player_totals").alias("table"), "*")
             .unionByName(c.select(F.lit("player_contracts").alias("table"), "*")))


def shared_name_suspects(totals: DataFrame) -> DataFrame:
    rows = totals.where(F.col("player").isNotNull())
    agg = rows.groupBy("player", "season", "load_id").agg(
        F.count_distinct("age").alias("n_ages"), F.count_distinct("pos").alias("n_positions"),
        F.count(F.when(is_total_label("team"), F.lit(1))).alias("n_total_rows"))
    return agg.where((F.col("n_ages") > 1) | (F.col("n_positions") > 1) | (F.col("n_total_rows") > 1))


def _totals(spark, tables_dir):
    return read_table(spark, tables_dir, "player_totals")


def run_latest_player_totals(spark: SparkSession, tables_dir: str, table: str = "latest_player_totals") -> DataFrame:
    """Merge the loads that the upsert table lacks into it, by key."""
    path = extend_table(read_loads(spark, tables_dir, "player_totals"), kept_dir(spark, "latest_player_totals", tables_dir),
                        lambda held, new: latest_player_totals(new if held is None else held.unionByName(new)))
    return point_table(spark, table, path)


def run_team_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_rosters(_totals(spark, tables_dir))


def run_team_top_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_top_scorers(_totals(spark, tables_dir))


def run_traded_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traded_players(_totals(spark, tables_dir))


def run_team_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_season_totals(_totals(spark, tables_dir))


def run_league_shooting_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league_shooting_trend(_totals(spark, tables_dir))


def run_stat_changes_between_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stat_changes_between_loads(_totals(spark, tables_dir))


def run_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_summary(_totals(spark, tables_dir), read_table(spark, tables_dir, "player_contracts"))


def run_shared_name_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_name_suspects(_totals(spark, tables_dir))


# Equivalent SQL (DuckDB) for the tests. Ties among a key's newest rows are broken on every column, in
# column order with NULL first, which is how the aggregation resolves them.
_ALL_TOTALS = ("age, pos, g, gs, mp, fg, fga, fg_pct, fg3, fg3a, fg3_pct, fg2, fg2a, fg2_pct, efg_pct, "
               "ft, fta, ft_pct, orb, drb, trb, ast, stl, blk, tov, pf, pts, trp_dbl, awards, load_id")
_TIE_BREAK = ", ".join(f"{c} ASC NULLS FIRST" for c in _ALL_TOTALS.split(", "))

LATEST_PLAYER_TOTALS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY player, season, team ORDER BY loaded_at DESC, {_TIE_BREAK}) AS rn
  FROM player_totals) WHERE rn = 1
"""

_TEAM_ROWS_SQL = f"""
SELECT * FROM ({LATEST_PLAYER_TOTALS_SQL}) WHERE team IS NOT NULL AND NOT regexp_matches(team, '^[0-9]TM$')
"""

TEAM_ROSTERS_SQL = f"""
SELECT team, player, g, pts FROM ({_TEAM_ROWS_SQL}) WHERE season = 2025 AND player IS NOT NULL
"""

TEAM_TOP_SCORERS_SQL = f"""
WITH r AS (SELECT * FROM ({TEAM_ROSTERS_SQL}) WHERE pts IS NOT NULL)
SELECT team, player, pts FROM r WHERE pts = (SELECT max(pts) FROM r r2 WHERE r2.team = r.team)
"""

TRADED_PLAYERS_SQL = f"""
SELECT player, season, count(DISTINCT team) AS n_teams, list_sort(list(DISTINCT team)) AS teams
FROM ({_TEAM_ROWS_SQL}) WHERE player IS NOT NULL GROUP BY player, season HAVING count(DISTINCT team) >= 2
"""

TEAM_SEASON_TOTALS_SQL = f"""
SELECT team, season, count(*) AS n_players, sum(g)::BIGINT AS g, sum(pts)::BIGINT AS pts,
       sum(trb)::BIGINT AS trb, sum(ast)::BIGINT AS ast
FROM ({_TEAM_ROWS_SQL}) GROUP BY team, season
"""

LEAGUE_SHOOTING_TREND_SQL = f"""
SELECT season, sum(fga)::BIGINT AS fga, sum(fg3a)::BIGINT AS fg3a, sum(fg)::BIGINT AS fg,
       sum(fg3a) / NULLIF(sum(fga), 0) AS three_share, sum(fg) / NULLIF(sum(fga), 0) AS fg_ratio
FROM ({_TEAM_ROWS_SQL}) WHERE season IS NOT NULL GROUP BY season
"""

STAT_CHANGES_BETWEEN_LOADS_SQL = """
WITH d AS (SELECT DISTINCT * FROM player_totals WHERE player IS NOT NULL AND team IS NOT NULL),
bad AS (SELECT player, season, team FROM d GROUP BY player, season, team, load_id HAVING count(*) > 1),
ok AS (SELECT * FROM d WHERE NOT EXISTS (
         SELECT 1 FROM bad WHERE bad.player = d.player AND bad.season IS NOT DISTINCT FROM d.season AND bad.team = d.team)),
p AS (SELECT *, lag(load_id) OVER w AS from_load,
        lag(g::VARCHAR) OVER w AS o_g, lag(gs::VARCHAR) OVER w AS o_gs, lag(mp::VARCHAR) OVER w AS o_mp,
        lag(pts::VARCHAR) OVER w AS o_pts, lag(trb::VARCHAR) OVER w AS o_trb, lag(ast::VARCHAR) OVER w AS o_ast,
        lag(stl::VARCHAR) OVER w AS o_stl, lag(blk::VARCHAR) OVER w AS o_blk, lag(tov::VARCHAR) OVER w AS o_tov
      FROM ok WINDOW w AS (PARTITION BY player, season, team ORDER BY loaded_at, load_id)),
u AS (
  SELECT player, season, team, from_load, load_id AS to_load, 'g' AS column, o_g AS old_value, g::VARCHAR AS new_value FROM p UNION ALL
  SELECT player, season, team, from_load, load_id, 'gs', o_gs, gs::VARCHAR FROM p UNION ALL
  SELECT player, season, team, from_load, load_id, 'mp', o_mp, mp::VARCHAR FROM p UNION ALL
  SELECT player, season, team, from_load, load_id, 'pts', o_pts, pts::VARCHAR FROM p UNION ALL
  SELECT player, season, team, from_load, load_id, 'trb', o_trb, trb::VARCHAR FROM p UNION ALL
  SELECT player, season, team, from_load, load_id, 'ast', o_ast, ast::VARCHAR FROM p UNION ALL
  SELECT player, season, team, from_load, load_id, 'stl', o_stl, stl::VARCHAR FROM p UNION ALL
  SELECT player, season, team, from_load, load_id, 'blk', o_blk, blk::VARCHAR FROM p UNION ALL
  SELECT player, season, team, from_load, load_id, 'tov', o_tov, tov::VARCHAR FROM p)
SELECT * FROM u WHERE from_load IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

LOAD_SUMMARY_SQL = """
SELECT 'player_totals' AS "table", load_id, max(loaded_at) AS loaded_at, count(*) AS rows,
       count(DISTINCT player) AS players, count(DISTINCT season) AS seasons
FROM player_totals GROUP BY load_id
UNION ALL
SELECT 'player_contracts', load_id, max(loaded_at), count(*), count(DISTINCT player), NULL::BIGINT
FROM player_contracts GROUP BY load_id
"""

SHARED_NAME_SUSPECTS_SQL = """
SELECT * FROM (
  SELECT player, season, load_id, count(DISTINCT age) AS n_ages, count(DISTINCT pos) AS n_positions,
         count(*) FILTER (WHERE regexp_matches(team, '^[0-9]TM$')) AS n_total_rows
  FROM player_totals WHERE player IS NOT NULL GROUP BY player, season, load_id)
WHERE n_ages > 1 OR n_positions > 1 OR n_total_rows > 1
"""
