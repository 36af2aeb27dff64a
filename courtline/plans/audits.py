"""Audits of the loaded tables: duplicates, relabeling, internal consistency, awards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import is_total_label
from courtline.operators.dedup import asc, number_rows
from courtline.operators.relabel import relabel_by_self_join
from courtline.schemas import CURRENT_SEASON, MULTI_TEAM_LABEL
from courtline.sources.tables import read_table


def duplicate_audit(df: DataFrame, key: str = "player", order: str = "team") -> DataFrame:
    """``(key, order, rn)`` for every row after the first of its key (NULL key is a group)."""
    numbered = number_rows(df.select(key, order), [key], [asc(order)])
    return numbered.where(F.col("rn") > 1).select(key, order, "rn")


def stats_duplicate_audit(totals: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    return duplicate_audit(totals.where(F.col("season") == season))


def contract_duplicate_audit(contracts: DataFrame) -> DataFrame:
    return duplicate_audit(contracts)


def traded_player_relabel_join(totals: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    rows = totals.where(F.col("season") == season).select("player", "team", "g", "pts", "load_id")
    return relabel_by_self_join(rows, ["player"], "team", MULTI_TEAM_LABEL)


# Consistency rules on one row: name and the condition that must hold.
RULES = {
    "fg_sum": "fg = fg2 + fg3",
    "fga_sum": "fga = fg2a + fg3a",
    "trb_sum": "trb = orb + drb",
    "pts_sum": "pts = 2 * fg2 + 3 * fg3 + ft",
    "fg_le_fga": "fg <= fga",
    "3p_le_3pa": "fg3 <= fg3a",
    "2p_le_2pa": "fg2 <= fg2a",
    "ft_le_fta": "ft <= fta",
    "gs_le_g": "gs <= g",
}


def stat_consistency_check(totals: DataFrame) -> DataFrame:
    """One row per row and broken rule; a rule with a NULL operand is not checked."""
    broken = F.array(*[F.when(F.expr(cond) == F.lit(False), F.lit(name)) for name, cond in RULES.items()])
    return (totals.select("player", "season", "team", "load_id",
                          F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule")))


def total_row_consistency(totals: DataFrame) -> DataFrame:
    """Compare each season-total row with the sum of the same load's team rows."""
    rows = totals.where(F.col("player").isNotNull()).distinct()  # whole rows: players may share a name and totals
    group = ["player", "season", "load_id"]
    totals_rows = rows.where(is_total_label("team"))
    team_sums = (rows.where(F.col("team").isNotNull() & ~is_total_label("team"))
                     .groupBy(*group).agg(F.count(F.lit(1)).alias("n_team_rows"),
                                          F.sum("g").alias("g_sum"), F.sum("pts").alias("pts_sum")))
    joined = totals_rows.join(team_sums.withColumnsRenamed({c: f"_{c}" for c in group}),
                              [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group], "left")
    n_label = F.substring("team", 1, 1).cast("bigint")
    n_team = F.coalesce(F.col("n_team_rows"), F.lit(0))
    ok = F.coalesce((n_label == n_team) & (F.col("g") == F.col("g_sum")) & (F.col("pts") == F.col("pts_sum")), F.lit(False))
    return joined.select(*group, F.col("team").alias("total_team"), n_label.alias("n_label"),
                         n_team.alias("n_team_rows"), F.col("g").alias("g_total"), "g_sum",
                         F.col("pts").alias("pts_total"), "pts_sum", ok.alias("ok"))


def awards_exploded(totals: DataFrame) -> DataFrame:
    """One row per player, season and award token; ``NAME-N`` gives the voting place N."""
    rows = totals.where(F.col("player").isNotNull() & F.col("awards").isNotNull() & (F.col("awards") != ""))
    tokens = rows.select("player", "season", F.explode(F.split("awards", ",")).alias("t"))
    tokens = tokens.select("player", "season", F.trim("t").alias("t")).where(F.col("t") != "")
    placed = F.col("t").rlike("^.+-[0-9]+$")
    return (tokens.select("player", "season",
                          F.when(placed, F.regexp_extract("t", "^(.+)-([0-9]+)$", 1)).otherwise(F.col("t")).alias("award"),
                          F.when(placed, F.regexp_extract("t", "^(.+)-([0-9]+)$", 2).cast("bigint")).alias("place"))
                  .distinct())


def _totals(spark, tables_dir):
    return read_table(spark, tables_dir, "player_totals")


def run_stats_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_duplicate_audit(_totals(spark, tables_dir))


def run_contract_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_duplicate_audit(read_table(spark, tables_dir, "player_contracts"))


def run_traded_player_relabel_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traded_player_relabel_join(_totals(spark, tables_dir))


def run_stat_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stat_consistency_check(_totals(spark, tables_dir))


def run_total_row_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_row_consistency(_totals(spark, tables_dir))


def run_awards_exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return awards_exploded(_totals(spark, tables_dir))


# Equivalent SQL (DuckDB) for the tests.
STATS_DUPLICATE_AUDIT_SQL = """
SELECT * FROM (SELECT player, team, row_number() OVER (PARTITION BY player ORDER BY team ASC NULLS LAST) AS rn
               FROM player_totals WHERE season = 2025) WHERE rn > 1
"""

CONTRACT_DUPLICATE_AUDIT_SQL = """
SELECT * FROM (SELECT player, team, row_number() OVER (PARTITION BY player ORDER BY team ASC NULLS LAST) AS rn
               FROM player_contracts) WHERE rn > 1
"""

TRADED_PLAYER_RELABEL_JOIN_SQL = """
WITH x AS (SELECT player, team, g, pts, load_id FROM player_totals WHERE season = 2025),
t AS (SELECT player FROM x WHERE team = '2TM')
SELECT x.*, CASE WHEN t.player IS NOT NULL THEN '2TM' ELSE x.team END AS final_team
FROM x LEFT JOIN t ON x.player = t.player
"""

STAT_CONSISTENCY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT player, season, team, load_id, '{name}' AS rule FROM player_totals WHERE ({cond}) = false"
    for name, cond in RULES.items())

TOTAL_ROW_CONSISTENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM player_totals WHERE player IS NOT NULL),
t AS (SELECT * FROM d WHERE regexp_matches(team, '^[0-9]TM$')),
s AS (SELECT player, season, load_id, count(*) AS n_team_rows, sum(g)::BIGINT AS g_sum, sum(pts)::BIGINT AS pts_sum
      FROM d WHERE team IS NOT NULL AND NOT regexp_matches(team, '^[0-9]TM$') GROUP BY player, season, load_id)
SELECT t.player, t.season, t.load_id, t.team AS total_team, CAST(substr(t.team, 1, 1) AS BIGINT) AS n_label,
       coalesce(s.n_team_rows, 0) AS n_team_rows, t.g AS g_total, s.g_sum, t.pts AS pts_total, s.pts_sum,
       coalesce(CAST(substr(t.team, 1, 1) AS BIGINT) = coalesce(s.n_team_rows, 0) AND t.g = s.g_sum AND t.pts = s.pts_sum, false) AS ok
FROM t LEFT JOIN s ON t.player = s.player AND t.season IS NOT DISTINCT FROM s.season AND t.load_id = s.load_id
"""

AWARDS_EXPLODED_SQL = """
WITH tok AS (
  SELECT player, season, trim(unnest(string_split(awards, ','))) AS t
  FROM player_totals WHERE player IS NOT NULL AND awards IS NOT NULL AND awards <> '')
SELECT DISTINCT player, season,
  CASE WHEN regexp_matches(t, '^.+-[0-9]+$') THEN regexp_extract(t, '^(.+)-([0-9]+)$', 1) ELSE t END AS award,
  CASE WHEN regexp_matches(t, '^.+-[0-9]+$') THEN CAST(regexp_extract(t, '^(.+)-([0-9]+)$', 2) AS BIGINT) END AS place
FROM tok WHERE t <> ''
"""
