"""Season-by-season views built from the kept row of every player and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import per_game
from courtline.plans.marts import KEPT_ROWS_SQL, KEPT_TIE_BREAK, kept_rows, salary_pick, summarize
from courtline.schemas import CURRENT_SEASON, SALARY_COLUMN
from courtline.sources.tables import extend_table, kept_dir, materialize_bucketed, read_loads, read_table

LEADER_STATS = ["pts", "trb", "ast", "stl", "blk"]
BUCKETS = 64
SKETCH_BITS = 14  # 16,384 counters: a standard error under 1%


def season_kept_rows(totals: DataFrame) -> DataFrame:
    """The kept row of every (season, player) group; NULL player and NULL season are groups."""
    return kept_rows(totals, ["season", "player"])


def season_summary_history(totals: DataFrame) -> DataFrame:
    return summarize(season_kept_rows(totals), leading=["season"])


def player_fact_by_season(spark: SparkSession, seasons: str = "player_seasons", salaries: str = "player_salaries") -> DataFrame:
    """The fact table's columns for every season, with the salary of the salary season, from two
    tables bucketed by player: the join reads matching buckets and shuffles nothing."""
    return spark.table(seasons).join(spark.table(salaries), "player", "left").select("season", "player", *[
        c for c in spark.table(seasons).columns if c not in ("season", "player")], "salary")


def player_career_totals(totals: DataFrame) -> DataFrame:
    """Career sums over each season's kept row; a season counts once."""
    kept = season_kept_rows(totals).where(F.col("player").isNotNull())
    sums = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ["g", "pts", "trb", "ast"]}
    agg = kept.groupBy("player").agg(
        F.count(F.lit(1)).alias("seasons"), F.min("season").alias("first_season"),
        F.max("season").alias("last_season"), sums["g"].alias("g"),
        F.coalesce(F.sum("mp"), F.lit(0).cast("decimal(15,1)")).alias("mp"),
        *[sums[c].alias(c) for c in ["pts", "trb", "ast"]])
    return agg.withColumn("career_ppg", per_game("pts", "g"))


def season_leaders(totals: DataFrame, stats: list[str] = LEADER_STATS, top: int = 10) -> DataFrame:
    """Top ``top`` players per season and stat, ties at the edge included.

    ``rank() <= top`` lets Spark place a partial group limit before the shuffle, so
    each map task sends at most ``top`` rows (plus ties) per season and stat.
    """
    kept = season_kept_rows(totals).where(F.col("player").isNotNull())
    pairs = ", ".join(f"'{s}', CAST({s} AS BIGINT)" for s in stats)
    long = (kept.select("season", "player", F.expr(f"stack({len(stats)}, {pairs}) AS (stat, value)"))
                .where(F.col("value").isNotNull()))
    w = Window.partitionBy("season", "stat").orderBy(F.col("value").desc())
    return (long.withColumn("rank", F.rank().over(w).cast("bigint"))
                .where(F.col("rank") <= top)
                .select("season", "stat", "player", "value", "rank"))


def _with_previous(summary: DataFrame, column: str) -> DataFrame:
    """Join each (player, season) row to the same player's row of the season before."""
    prev = summary.select(F.col("player").alias("_p"), (F.col("season") + 1).alias("_s"),
                          F.col(column).alias(f"prev_{column}"))
    return summary.join(prev, (F.col("player") == F.col("_p")) & (F.col("season") == F.col("_s"))).drop("_p", "_s")


def year_over_year_change(totals: DataFrame) -> DataFrame:
    rows = season_summary_history(totals).where(F.col("player").isNotNull() & F.col("ppg").isNotNull())
    joined = _with_previous(rows.select("player", "season", "ppg"), "ppg")
    delta = (F.col("ppg").cast("decimal(12,1)") - F.col("prev_ppg").cast("decimal(12,1)")).cast("double")
    return joined.select("player", "season", "ppg", "prev_ppg", F.round(delta, 1).alias("delta"))


def player_team_moves(totals: DataFrame) -> DataFrame:
    rows = season_summary_history(totals).where(F.col("player").isNotNull() & F.col("team").isNotNull())
    joined = _with_previous(rows.select("player", "season", "team"), "team")
    return (joined.where(F.col("team") != F.col("prev_team"))
                  .select("player", "season", F.col("prev_team"), "team"))


def age_curve(totals: DataFrame) -> DataFrame:
    rows = season_summary_history(totals).where(F.col("age").isNotNull() & F.col("ppg").isNotNull())
    return rows.groupBy("age").agg(F.count(F.lit(1)).alias("n"), F.avg("ppg").alias("avg_ppg"))


def position_mix(totals: DataFrame) -> DataFrame:
    rows = season_summary_history(totals).where(F.col("player").isNotNull())
    return rows.groupBy("season", "pos").agg(F.count(F.lit(1)).alias("n_players"))


def approx_ppg_percentiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and the 90th percentile of points per game per season.

    ``percentile_approx`` keeps a bounded summary per season (rank error at most
    n / accuracy), merged map-side like any aggregate.
    """
    rows = season_summary_history(totals).where(F.col("ppg").isNotNull())
    q = F.percentile_approx("ppg", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = rows.groupBy("season").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("season", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def player_sketches(held: DataFrame | None, new: DataFrame) -> DataFrame:
    """A sketch of the player names, and the number of rows, of every season and load; ``held`` goes on as it is."""
    fresh = (new.where(F.col("season").isNotNull()).groupBy("season", "load_id")
             .agg(F.hll_sketch_agg("player", F.lit(SKETCH_BITS)).alias("players"), F.count(F.lit(1)).alias("n")))
    return fresh if held is None else held.unionByName(fresh)


def approx_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimated distinct names per season, from merged sketches; the row count is exact."""
    merged = sketches.groupBy("season").agg(F.hll_union_agg("players").alias("players"), F.sum("n").alias("exact_rows"))
    return merged.select("season", F.hll_sketch_estimate("players").alias("approx_players"), "exact_rows")


def debut_season_players(totals: DataFrame) -> DataFrame:
    debuts = (totals.where(F.col("player").isNotNull() & F.col("season").isNotNull() & (F.col("g") > 0))
                    .groupBy("player").agg(F.min("season").alias("season")))
    return debuts.groupBy("season").agg(F.count(F.lit(1)).alias("n_debuts"))


def salary_per_point(totals: DataFrame, contracts: DataFrame, season: int = CURRENT_SEASON,
                     salary_column: str = SALARY_COLUMN) -> DataFrame:
    kept = kept_rows(totals.where(F.col("season") == season), ["player"]).select("player", "team", "pts")
    joined = kept.join(salary_pick(contracts, salary_column), "player")
    return (joined.where(F.col("salary").isNotNull() & (F.col("pts") > 0))
                  .select("player", "team", "salary", "pts",
                          (F.col("salary") / F.col("pts")).alias("dollars_per_point")))


def _totals(spark, tables_dir):
    return read_table(spark, tables_dir, "player_totals")


def run_season_summary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_summary_history(_totals(spark, tables_dir))


def run_player_fact_by_season(spark: SparkSession, tables_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Replace the tables ``player_seasons`` and ``player_salaries``, which many reports join, and join them."""
    materialize_bucketed(season_summary_history(read_table(spark, tables_dir, "player_totals")), "player_seasons", "player", buckets)
    materialize_bucketed(salary_pick(read_table(spark, tables_dir, "player_contracts")), "player_salaries", "player", buckets)
    return player_fact_by_season(spark)


def run_player_career_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_career_totals(_totals(spark, tables_dir))


def run_season_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_leaders(_totals(spark, tables_dir))


def run_year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_over_year_change(_totals(spark, tables_dir))


def run_player_team_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_team_moves(_totals(spark, tables_dir))


def run_age_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_curve(_totals(spark, tables_dir))


def run_position_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return position_mix(_totals(spark, tables_dir))


def run_approx_ppg_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_ppg_percentiles(_totals(spark, tables_dir))


def run_approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A refresh reads the kept sketches and the rows of loads that have none yet."""
    root = kept_dir(spark, "player_sketches", tables_dir)
    return approx_distinct_players(spark.read.parquet(extend_table(read_loads(spark, tables_dir, "player_totals"), root, player_sketches)))


def run_debut_season_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return debut_season_players(_totals(spark, tables_dir))


def run_salary_per_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_per_point(_totals(spark, tables_dir), read_table(spark, tables_dir, "player_contracts"))


# Equivalent SQL (DuckDB) for the tests.
HISTORY_KEPT_SQL = f"""
SELECT * EXCLUDE (team, rn, team_count), CASE WHEN team_count > 1 THEN '2TM' ELSE team END AS team
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY season, player ORDER BY team ASC NULLS LAST, loaded_at DESC,
                       g DESC NULLS LAST, pts DESC NULLS LAST, {KEPT_TIE_BREAK}) AS rn,
    count(DISTINCT team) OVER (PARTITION BY season, player) AS team_count
  FROM player_totals) WHERE rn = 1
"""

SEASON_SUMMARY_HISTORY_SQL = f"""
WITH kept AS ({HISTORY_KEPT_SQL})
SELECT season, player, age, team, pos,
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

PLAYER_FACT_BY_SEASON_SQL = f"""
WITH summary AS ({SEASON_SUMMARY_HISTORY_SQL}),
salaries AS (
  SELECT player, TRY_CAST(replace(replace(NULLIF(min(salary_2024_25), ''), '$', ''), ',', '') AS DOUBLE) AS salary
  FROM player_contracts WHERE player IS NOT NULL GROUP BY player)
SELECT s.*, c.salary FROM summary s LEFT JOIN salaries c ON s.player = c.player
"""

PLAYER_CAREER_TOTALS_SQL = f"""
WITH kept AS ({HISTORY_KEPT_SQL})
SELECT player, count(*) AS seasons, min(season) AS first_season, max(season) AS last_season,
  coalesce(sum(g), 0)::BIGINT AS g, coalesce(sum(mp), 0)::DECIMAL(15,1) AS mp,
  coalesce(sum(pts), 0)::BIGINT AS pts, coalesce(sum(trb), 0)::BIGINT AS trb,
  coalesce(sum(ast), 0)::BIGINT AS ast,
  CAST(round(CAST(coalesce(sum(pts), 0) AS DECIMAL(20,0)) / NULLIF(coalesce(sum(g), 0), 0), 1) AS DOUBLE) AS career_ppg
FROM kept WHERE player IS NOT NULL GROUP BY player
"""

SEASON_LEADERS_SQL = f"""
WITH kept AS ({HISTORY_KEPT_SQL}),
long AS (
  SELECT season, player, 'pts' AS stat, pts AS value FROM kept UNION ALL
  SELECT season, player, 'trb', trb FROM kept UNION ALL
  SELECT season, player, 'ast', ast FROM kept UNION ALL
  SELECT season, player, 'stl', stl FROM kept UNION ALL
  SELECT season, player, 'blk', blk FROM kept)
SELECT * FROM (
  SELECT season, stat, player, value, rank() OVER (PARTITION BY season, stat ORDER BY value DESC) AS rank
  FROM long WHERE player IS NOT NULL AND value IS NOT NULL) WHERE rank <= 10
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH s AS ({SEASON_SUMMARY_HISTORY_SQL}),
r AS (SELECT player, season, ppg FROM s WHERE player IS NOT NULL AND ppg IS NOT NULL)
SELECT a.player, a.season, a.ppg, b.ppg AS prev_ppg, round(a.ppg - b.ppg, 1) AS delta
FROM r a JOIN r b ON a.player = b.player AND a.season = b.season + 1
"""

PLAYER_TEAM_MOVES_SQL = f"""
WITH s AS ({SEASON_SUMMARY_HISTORY_SQL}),
r AS (SELECT player, season, team FROM s WHERE player IS NOT NULL AND team IS NOT NULL)
SELECT a.player, a.season, b.team AS prev_team, a.team
FROM r a JOIN r b ON a.player = b.player AND a.season = b.season + 1 WHERE a.team <> b.team
"""

AGE_CURVE_SQL = f"""
WITH s AS ({SEASON_SUMMARY_HISTORY_SQL})
SELECT age, count(*) AS n, avg(ppg) AS avg_ppg FROM s WHERE age IS NOT NULL AND ppg IS NOT NULL GROUP BY age
"""

POSITION_MIX_SQL = f"""
WITH s AS ({SEASON_SUMMARY_HISTORY_SQL})
SELECT season, pos, count(*) AS n_players FROM s WHERE player IS NOT NULL GROUP BY season, pos
"""

DEBUT_SEASON_PLAYERS_SQL = """
WITH d AS (SELECT player, min(season) AS season FROM player_totals
           WHERE player IS NOT NULL AND season IS NOT NULL AND g > 0 GROUP BY player)
SELECT season, count(*) AS n_debuts FROM d GROUP BY season
"""

SALARY_PER_POINT_SQL = f"""
WITH kept AS ({KEPT_ROWS_SQL}),
sal AS (
  SELECT player, TRY_CAST(replace(replace(NULLIF(min(salary_2024_25), ''), '$', ''), ',', '') AS DOUBLE) AS salary
  FROM player_contracts WHERE player IS NOT NULL GROUP BY player)
SELECT k.player, k.team, s.salary, k.pts, s.salary / k.pts AS dollars_per_point
FROM kept k JOIN sal s ON k.player = s.player WHERE s.salary IS NOT NULL AND k.pts > 0
"""
