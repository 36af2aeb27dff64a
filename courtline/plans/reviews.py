"""Reviews of the loaded tables: what changed between contract listings, all rows of
players worth a look, and tests to pass before the fact table is rebuilt."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import parse_money, strip_chars
from courtline.plans.contracts import has_text
from courtline.schemas import CURRENT_SEASON, MONEY_COLUMNS, SALARY_COLUMN
from courtline.session import job_dir
from courtline.sources.tables import append_run, read_runs, read_table

POSITIONS = ["PG", "SG", "SF", "PF", "C"]


def contract_changes_between_loads(contracts: DataFrame) -> DataFrame:
    """Money columns of each (player, team) contract that differ between consecutive
    loads holding it. A contract listed with different amounts in one load is left out."""
    times = contracts.groupBy("load_id").agg(F.max("loaded_at").alias("_time"))
    amounts = F.struct(*[parse_money(c).alias(c) for c in MONEY_COLUMNS])
    lines = (contracts.where(has_text("player") & has_text("team"))
             .select("player", "team", "load_id", amounts.alias("a"))
             .groupBy("player", "team", "load_id").agg(F.min("a").alias("new"), F.max("a").alias("_other"))
             .join(times, "load_id"))
    contract = Window.partitionBy("player", "team")
    by_time = contract.orderBy("_time", "load_id")
    pairs = (lines.withColumn("_unclear", F.max(F.col("new") != F.col("_other")).over(contract))
             .withColumn("old", F.lag("new").over(by_time)).withColumn("from_load", F.lag("load_id").over(by_time))
             .where(~F.col("_unclear") & F.col("from_load").isNotNull()))
    changes = F.array(*[F.struct(F.lit(c).alias("column"), F.col("old")[c].alias("old_amount"),
                                 F.col("new")[c].alias("new_amount")) for c in MONEY_COLUMNS])
    changed = F.filter(changes, lambda x: ~x["old_amount"].eqNullSafe(x["new_amount"]))
    return (pairs.select("player", "team", "from_load", F.col("load_id").alias("to_load"), F.explode(changed).alias("c"))
                 .select("player", "team", "from_load", "to_load", "c.*"))


def player_records(totals: DataFrame, contracts: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Every loaded row of the named players from both tables; by default of the
    players whose contracts name at least two teams."""
    if names is None:
        teams = contracts.where(has_text("player") & has_text("team")).groupBy("player")
        chosen = teams.agg(F.min("team").alias("a"), F.max("team").alias("b")).where("a < b").select("player")
    else:
        chosen = totals.sparkSession.createDataFrame([(n,) for n in names], "player string")
    stats = totals.join(chosen, "player", "left_semi").select(F.lit("stats").alias("source"), *totals.columns)
    listed = contracts.join(chosen, "player", "left_semi").select(F.lit("contracts").alias("source"), *contracts.columns)
    return stats.unionByName(listed, allowMissingColumns=True)


def repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that share ``keys`` (NULLs equal) with another row."""
    many = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").alias("many")
    return df.alias("df").join(many, reduce(and_, [F.col(f"df.{k}").eqNullSafe(F.col(f"many.{k}")) for k in keys]), "left_semi")


def source_data_tests(totals: DataFrame, contracts: DataFrame, failures_dir: str) -> DataFrame:
    """One row per test with the rows tested and failed. Failing rows are kept under
    ``failures_dir`` as (test, row as JSON). Every test runs, whatever the others find."""
    players, listed = totals.where("player IS NOT NULL"), contracts.where("player IS NOT NULL")
    positions, current = totals.where("pos IS NOT NULL"), totals.where(F.col("season") == CURRENT_SEASON)
    salaries = contracts.where(has_text(SALARY_COLUMN))
    tests = {
        "totals_player_not_null": (totals, totals.where("player IS NULL")),
        "contracts_player_not_null": (contracts, contracts.where("player IS NULL")),
        "totals_key_unique": (players, repeated(players, ["player", "season", "team", "load_id"])),
        "contracts_player_unique": (listed, repeated(listed, ["player", "load_id"])),
        "totals_pos_accepted": (positions, positions.where(~F.col("pos").isin(POSITIONS))),
        "current_games_positive": (current, current.where("g IS NULL OR g < 1")),
        "contracts_salary_numeric": (salaries, salaries.where(strip_chars(SALARY_COLUMN).try_cast("double").isNull())),
        "contracts_player_known": (listed, listed.join(players.select("player").distinct(), "player", "left_anti")),
    }
    failures = reduce(DataFrame.unionByName, [
        bad.select(F.lit(name).alias("test"), F.to_json(F.struct(*bad.columns)).alias("row"))
        for name, (_, bad) in tests.items()])
    append_run(failures, failures_dir)
    failed = (read_runs(totals.sparkSession, failures_dir, failures.schema)
              .groupBy("test").agg(F.count(F.lit(1)).alias("n_failed")))
    tested = reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("test"), "n_rows")
        for name, (rows, _) in tests.items()])
    n_failed = F.coalesce("n_failed", F.lit(0))
    return tested.join(failed, "test", "left").select("test", "n_rows", n_failed.alias("n_failed"), (n_failed == 0).alias("passed"))


def run_contract_changes_between_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    relists = read_table(spark, tables_dir, "contract_relists")
    return contract_changes_between_loads(read_table(spark, tables_dir, "player_contracts").unionByName(relists))


def run_player_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_records(read_table(spark, tables_dir, "player_totals"), read_table(spark, tables_dir, "player_contracts"))


def run_source_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_data_tests(read_table(spark, tables_dir, "player_totals"), read_table(spark, tables_dir, "player_contracts"),
                             job_dir(spark, "source_data_tests"))


# Equivalent SQL (DuckDB) for the tests.
_AMOUNTS = ", ".join(f"TRY_CAST(translate({c}, '$,', '') AS DOUBLE) AS {c}" for c in MONEY_COLUMNS)
_CHANGES = "\nUNION ALL\n".join(
    f"SELECT player, team, from_load, load_id AS to_load, '{c}' AS column, old_{c} AS old_amount, {c} AS new_amount "
    f"FROM p WHERE from_load IS NOT NULL AND old_{c} IS DISTINCT FROM {c}" for c in MONEY_COLUMNS)
CONTRACT_CHANGES_BETWEEN_LOADS_SQL = f"""
WITH u AS (SELECT * FROM player_contracts UNION ALL BY NAME SELECT * FROM contract_relists),
t AS (SELECT load_id, max(loaded_at) AS newest FROM u GROUP BY load_id),
d AS (SELECT DISTINCT player, team, load_id, {_AMOUNTS} FROM u WHERE player <> '' AND team <> ''),
twice AS (SELECT player, team FROM d GROUP BY player, team, load_id HAVING count(*) > 1),
p AS (SELECT d.*, lag(load_id) OVER w AS from_load, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in MONEY_COLUMNS)}
      FROM d JOIN t USING (load_id) WHERE (player, team) NOT IN (SELECT (player, team) FROM twice)
      WINDOW w AS (PARTITION BY player, team ORDER BY newest, load_id))
{_CHANGES}
"""

PLAYER_RECORDS_SQL = """
WITH n AS (SELECT player FROM player_contracts WHERE player <> '' AND team <> '' GROUP BY player HAVING count(DISTINCT team) > 1)
SELECT 'stats' AS source, * FROM player_totals WHERE player IN (FROM n)
UNION ALL BY NAME
SELECT 'contracts' AS source, * FROM player_contracts WHERE player IN (FROM n)
"""

SOURCE_DATA_TESTS_SQL = f"""
WITH r AS (
  SELECT 'totals_player_not_null' AS test, player IS NULL AS bad FROM player_totals
  UNION ALL SELECT 'contracts_player_not_null', player IS NULL FROM player_contracts
  UNION ALL SELECT 'totals_key_unique', count(*) OVER (PARTITION BY player, season, team, load_id) > 1
            FROM player_totals WHERE player IS NOT NULL
  UNION ALL SELECT 'contracts_player_unique', count(*) OVER (PARTITION BY player, load_id) > 1
            FROM player_contracts WHERE player IS NOT NULL
  UNION ALL SELECT 'totals_pos_accepted', pos NOT IN ('PG', 'SG', 'SF', 'PF', 'C') FROM player_totals WHERE pos IS NOT NULL
  UNION ALL SELECT 'current_games_positive', coalesce(g, 0) < 1 FROM player_totals WHERE season = {CURRENT_SEASON}
  UNION ALL SELECT 'contracts_salary_numeric', TRY_CAST(translate({SALARY_COLUMN}, '$,', '') AS DOUBLE) IS NULL
            FROM player_contracts WHERE {SALARY_COLUMN} <> ''
  UNION ALL SELECT 'contracts_player_known', player NOT IN (SELECT player FROM player_totals WHERE player IS NOT NULL)
            FROM player_contracts WHERE player IS NOT NULL)
SELECT test, count(*) AS n_rows, count(*) FILTER (bad) AS n_failed, n_failed = 0 AS passed FROM r GROUP BY test
"""
