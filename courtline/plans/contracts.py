"""Contract queries: money cleaning, the current listing, payroll and name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import fold_name, parse_money, season_label
from courtline.operators.dedup import asc, desc, first_per_group
from courtline.plans import marts
from courtline.plans.marts import season_summary
from courtline.schemas import CURRENT_SEASON, MONEY_COLUMNS, MULTI_TEAM_LABEL, SALARY_COLUMN, SALARY_COLUMNS
from courtline.sources.tables import extend_table, kept_dir, point_table, read_loads, read_table


def has_text(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def clean_contract_money(contracts: DataFrame) -> DataFrame:
    return contracts.select("player", "team", *[parse_money(c).alias(c) for c in MONEY_COLUMNS], "load_id")


def _season_amounts(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per season column: (keep..., season label, text)."""
    pairs = ", ".join(f"'{season_label(c)}', {c}" for c in SALARY_COLUMNS)
    return df.select(*keep, F.expr(f"stack({len(SALARY_COLUMNS)}, {pairs}) AS (season, _text)"))


def contract_unpivot(contracts: DataFrame) -> DataFrame:
    long = _season_amounts(contracts, ["player", "team", "load_id"]).where(has_text("_text"))
    return long.select("player", "team", "load_id", "season", parse_money("_text").alias("amount"))


def contract_top_salary_text(contracts: DataFrame, salary_column: str = SALARY_COLUMN) -> DataFrame:
    """Per player (NULL player included) the largest salary text, any NULL first."""
    agg = contracts.groupBy("player").agg(
        F.max(salary_column).alias("_max"),
        (F.count(F.lit(1)) > F.count(salary_column)).alias("_has_null"))
    return agg.select("player", F.when(~F.col("_has_null"), parse_money("_max")).alias("salary"))


def current_listing(contracts: DataFrame) -> DataFrame:
    """Rows of the newest load, exact repeats once, named players only.

    The newest load time is a one-row aggregate, so broadcasting it is safe at any size.
    """
    newest = contracts.agg(F.max("loaded_at").alias("_newest"))
    return (contracts.join(F.broadcast(newest), F.col("loaded_at") == F.col("_newest"))
                     .drop("_newest").where(F.col("player").isNotNull()).distinct())


def current_contracts(contracts: DataFrame) -> DataFrame:
    """Upsert view: per (player, team) a row of the newest load; smallest salary text wins."""
    order = [desc("loaded_at"), asc(SALARY_COLUMN)]
    return first_per_group(contracts, ["player", "team"], order).select(*contracts.columns)


def team_payroll(contracts: DataFrame) -> DataFrame:
    long = _season_amounts(current_listing(contracts).where(F.col("team").isNotNull()), ["team"])
    long = long.withColumn("amount", parse_money("_text"))
    agg = long.groupBy("team", "season").agg(F.sum("amount").alias("payroll"),
                                             F.count("amount").alias("n_contracts"))
    return agg.where(F.col("n_contracts") > 0)


def expiring_contracts(contracts: DataFrame) -> DataFrame:
    rows = current_listing(contracts).where(has_text("salary_2024_25") & ~has_text("salary_2025_26"))
    return rows.select("player", "team", parse_money("salary_2024_25").alias("salary")).distinct()


def contract_length(contracts: DataFrame) -> DataFrame:
    rows = current_listing(contracts)
    years = sum(F.when(has_text(c), 1).otherwise(0) for c in SALARY_COLUMNS).cast("bigint")
    amounts = F.array(*[parse_money(c) for c in SALARY_COLUMNS])
    total = F.aggregate(F.filter(amounts, lambda a: a.isNotNull()), F.lit(None).cast("double"),
                        lambda acc, a: F.coalesce(acc, F.lit(0.0)) + a)
    return rows.select("player", "team", years.alias("years"),
                       F.when(years > 0, total).alias("total"), parse_money("guaranteed").alias("guaranteed"))


def team_salary_rank(contracts: DataFrame, salary_column: str = SALARY_COLUMN) -> DataFrame:
    """rank = 1 + number of the team's rows with a larger salary.

    Rows are first counted per (team, salary). Each team's amounts are cut into ranges of
    about one percent; ranks count inside a range, and the rows of higher ranges are added
    from a table of range sizes. So no team is sorted whole.
    """
    rows = (current_listing(contracts).where(F.col("team").isNotNull())
            .select("team", "player", parse_money(salary_column).alias("salary"))
            .where(F.col("salary").isNotNull()).distinct())
    size = F.floor(F.log2(F.abs("salary")) * 64)
    part = F.when(F.col("salary") > 0, size).when(F.col("salary") < 0, -10_000_000 - size).otherwise(-1_000_000)
    counts = rows.groupBy("team", "salary").agg(F.count(F.lit(1)).alias("_n")).withColumn("_part", part)

    def above(order: str, *keys: str):
        rows_above = Window.partitionBy("team", *keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(rows_above), F.lit(0))

    higher = counts.groupBy("team", "_part").agg(F.sum("_n").alias("_n")).select("team", "_part", above("_part").alias("_higher"))
    ranks = (counts.withColumn("_inside", above("salary", "_part")).join(higher, ["team", "_part"])
             .select("team", "salary", (F.col("_higher") + F.col("_inside") + 1).alias("rank")))
    return rows.join(ranks, ["team", "salary"]).select("team", "player", "salary", "rank")


def approx_salary_quantiles(contracts: DataFrame, salary_column: str = SALARY_COLUMN,
                            accuracy: int = 10000) -> DataFrame:
    rows = (current_listing(contracts).where(F.col("team").isNotNull())
            .select("team", parse_money(salary_column).alias("amount")).where(F.col("amount").isNotNull()))
    agg = rows.groupBy("team").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("team", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def stats_names(totals: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    return (totals.where((F.col("season") == season) & F.col("player").isNotNull())
                  .select("player").distinct())


def contract_name_mismatch(contracts: DataFrame, totals: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    """Contract names with no exact stats name, matched again after folding.

    Both sides are reduced to distinct names before the (Python) fold runs.
    """
    stats = stats_names(totals, season)
    names = contracts.where(F.col("player").isNotNull()).select("player").distinct()
    unmatched = names.join(stats, "player", "left_anti").select(
        F.col("player").alias("contract_name"), fold_name("player").alias("_fold"))
    folded_stats = stats.select(F.col("player").alias("stats_name"), fold_name("player").alias("_fold"))
    joined = unmatched.join(folded_stats, "_fold", "left")
    return joined.select("contract_name", "stats_name",
                         F.when(F.col("stats_name").isNotNull(), F.lit("folded")).otherwise(F.lit("none")).alias("match"))


def players_without_contract(totals: DataFrame, contracts: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    named = contracts.where(F.col("player").isNotNull()).select("player").distinct()
    summary = season_summary(totals, season).where(F.col("player").isNotNull())
    return summary.join(named, "player", "left_anti").select("player", "team")


def contracts_without_stats(contracts: DataFrame, totals: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    counts = (contracts.where(F.col("player").isNotNull())
                       .groupBy("player").agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.join(stats_names(totals, season), "player", "left_anti")


def contract_team_mismatch(totals: DataFrame, contracts: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    listed = current_listing(contracts).select("player", F.col("team").alias("contract_team")).distinct()
    single = (season_summary(totals, season)
              .where(~F.col("team").eqNullSafe(F.lit(MULTI_TEAM_LABEL)))
              .select("player", F.col("team").alias("stats_team")))
    pairs = listed.join(single, "player")
    differs = F.col("stats_team").isNull() | F.col("contract_team").isNull() | (F.col("stats_team") != F.col("contract_team"))
    return pairs.where(differs).select("player", "stats_team", "contract_team")


def _contracts(spark, tables_dir):
    return read_table(spark, tables_dir, "player_contracts")


def _totals(spark, tables_dir):
    return read_table(spark, tables_dir, "player_totals")


def run_clean_contract_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_contract_money(_contracts(spark, tables_dir))


def run_contract_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_unpivot(_contracts(spark, tables_dir))


def run_contract_top_salary_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_top_salary_text(_contracts(spark, tables_dir))


def run_current_contracts(spark: SparkSession, tables_dir: str, table: str = "current_contracts") -> DataFrame:
    """Merge the loads that the upsert table lacks into it, by key."""
    path = extend_table(read_loads(spark, tables_dir, "player_contracts"), kept_dir(spark, "current_contracts", tables_dir),
                        lambda held, new: current_contracts(new if held is None else held.unionByName(new)))
    return point_table(spark, table, path)


def run_team_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_payroll(_contracts(spark, tables_dir))


def run_expiring_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expiring_contracts(_contracts(spark, tables_dir))


def run_contract_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_length(_contracts(spark, tables_dir))


def run_team_salary_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_salary_rank(_contracts(spark, tables_dir))


def run_approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_salary_quantiles(_contracts(spark, tables_dir))


def run_contract_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_name_mismatch(_contracts(spark, tables_dir), _totals(spark, tables_dir))


def run_players_without_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players_without_contract(_totals(spark, tables_dir), _contracts(spark, tables_dir))


def run_contracts_without_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts_without_stats(_contracts(spark, tables_dir), _totals(spark, tables_dir))


def run_contract_team_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_team_mismatch(_totals(spark, tables_dir), _contracts(spark, tables_dir))


# Equivalent SQL (DuckDB) for the tests.
def _money_sql(c: str) -> str:
    return f"TRY_CAST(replace(replace(NULLIF({c}, ''), '$', ''), ',', '') AS DOUBLE)"


CLEAN_CONTRACT_MONEY_SQL = ("SELECT player, team, "
                            + ", ".join(f"{_money_sql(c)} AS {c}" for c in MONEY_COLUMNS)
                            + ", load_id FROM player_contracts")

CONTRACT_UNPIVOT_SQL = "\nUNION ALL\n".join(
    f"SELECT player, team, load_id, '{season_label(c)}' AS season, {_money_sql(c)} AS amount "
    f"FROM player_contracts WHERE {c} IS NOT NULL AND {c} <> ''" for c in SALARY_COLUMNS)

CONTRACT_TOP_SALARY_TEXT_SQL = f"""
SELECT player, CASE WHEN count(*) = count(salary_2024_25) THEN {_money_sql('max(salary_2024_25)')} END AS salary
FROM player_contracts GROUP BY player
"""

CURRENT_LISTING_SQL = """
SELECT DISTINCT * FROM player_contracts
WHERE loaded_at = (SELECT max(loaded_at) FROM player_contracts) AND player IS NOT NULL
"""

CURRENT_CONTRACTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY player, team ORDER BY loaded_at DESC, salary_2024_25 ASC NULLS LAST,
    salary_2025_26 ASC NULLS FIRST, salary_2026_27 ASC NULLS FIRST, salary_2027_28 ASC NULLS FIRST,
    salary_2028_29 ASC NULLS FIRST, salary_2029_30 ASC NULLS FIRST, guaranteed ASC NULLS FIRST, load_id) AS rn
  FROM player_contracts) WHERE rn = 1
"""

TEAM_PAYROLL_SQL = "SELECT team, season, sum(amount) AS payroll, count(amount) AS n_contracts FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT team, '{season_label(c)}' AS season, {_money_sql(c)} AS amount FROM ({CURRENT_LISTING_SQL}) WHERE team IS NOT NULL"
    for c in SALARY_COLUMNS) + "\n) GROUP BY team, season HAVING count(amount) > 0"

EXPIRING_CONTRACTS_SQL = f"""
SELECT DISTINCT player, team, {_money_sql('salary_2024_25')} AS salary FROM ({CURRENT_LISTING_SQL})
WHERE salary_2024_25 IS NOT NULL AND salary_2024_25 <> '' AND (salary_2025_26 IS NULL OR salary_2025_26 = '')
"""

_YEARS = " + ".join(f"CASE WHEN {c} IS NOT NULL AND {c} <> '' THEN 1 ELSE 0 END" for c in SALARY_COLUMNS)
_TOTAL = " + ".join(f"coalesce({_money_sql(c)}, 0)" for c in SALARY_COLUMNS)
_ANY = " OR ".join(f"{_money_sql(c)} IS NOT NULL" for c in SALARY_COLUMNS)
CONTRACT_LENGTH_SQL = f"""
SELECT player, team, CAST({_YEARS} AS BIGINT) AS years,
  CASE WHEN ({_YEARS}) > 0 AND ({_ANY}) THEN {_TOTAL} END AS total,
  {_money_sql('guaranteed')} AS guaranteed
FROM ({CURRENT_LISTING_SQL})
"""

TEAM_SALARY_RANK_SQL = f"""
WITH r AS (SELECT DISTINCT team, player, {_money_sql('salary_2024_25')} AS salary
           FROM ({CURRENT_LISTING_SQL}) WHERE team IS NOT NULL)
SELECT team, player, salary, rank() OVER (PARTITION BY team ORDER BY salary DESC) AS rank
FROM r WHERE salary IS NOT NULL
"""

CONTRACT_NAME_MISMATCH_SQL = """
WITH s AS (SELECT DISTINCT player FROM player_totals WHERE season = 2025 AND player IS NOT NULL),
c AS (SELECT DISTINCT player FROM player_contracts WHERE player IS NOT NULL),
u AS (SELECT player FROM c WHERE player NOT IN (SELECT player FROM s)),
f AS (SELECT player, trim(regexp_replace(lower(nfc_normalize(player)), '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), ' ') AS k FROM s),
g AS (SELECT player, trim(regexp_replace(lower(nfc_normalize(player)), '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), ' ') AS k FROM u)
SELECT g.player AS contract_name, f.player AS stats_name,
       CASE WHEN f.player IS NOT NULL THEN 'folded' ELSE 'none' END AS match
FROM g LEFT JOIN f ON g.k = f.k
"""

CONTRACTS_WITHOUT_STATS_SQL = """
SELECT player, count(*) AS n_rows FROM player_contracts
WHERE player IS NOT NULL AND player NOT IN (SELECT player FROM player_totals WHERE season = 2025 AND player IS NOT NULL)
GROUP BY player
"""

PLAYERS_WITHOUT_CONTRACT_SQL = f"""
WITH s AS ({marts.SEASON_SUMMARY_SQL})
SELECT player, team FROM s WHERE player IS NOT NULL
  AND player NOT IN (SELECT player FROM player_contracts WHERE player IS NOT NULL)
"""

CONTRACT_TEAM_MISMATCH_SQL = f"""
WITH s AS ({marts.SEASON_SUMMARY_SQL}),
c AS (SELECT DISTINCT player, team AS contract_team FROM ({CURRENT_LISTING_SQL}))
SELECT c.player, s.team AS stats_team, c.contract_team
FROM c JOIN s ON c.player = s.player
WHERE s.team IS DISTINCT FROM '2TM' AND (s.team IS NULL OR c.contract_team IS NULL OR s.team <> c.contract_team)
"""
