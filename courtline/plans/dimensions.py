"""Dimension tables that keep their past: contract versions and numbered players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import is_total_label, parse_money
from courtline.functions.seasons import season_label
from courtline.operators.joins import broadcast_if_small
from courtline.plans.contracts import _money_sql, has_text
from courtline.schemas import MONEY_COLUMNS, SALARY_COLUMNS
from courtline.sources.tables import extend_table, kept_dir, materialize_table, point_table, read_loads, read_table
from courtline.sources.versions import latest_version


def contracts_by_listing(rows: DataFrame) -> DataFrame:
    """One row (``player``, ``team``, ``loaded_at``, ``amounts``) per contract and listing; the largest amounts count,
    compared column by column."""
    amounts = F.struct(*[parse_money(c).alias(c) for c in MONEY_COLUMNS])
    return rows.where(has_text("player") & has_text("team")).groupBy("player", "team", "loaded_at").agg(F.max(amounts).alias("amounts"))


def numbered_listings(rows: DataFrame) -> DataFrame:
    """Every ``loaded_at`` with its number ``n``. One row per listing, so a single ordered window is safe."""
    return rows.select("loaded_at").distinct().withColumn("n", F.row_number().over(Window.orderBy("loaded_at")))


def contract_history(held: DataFrame | None, new: DataFrame) -> DataFrame:
    """Versions of every contract with the period they held, extended by the listings of ``new``.

    All rows with one ``loaded_at`` are a listing. A version is a longest run of listings
    that hold the (player, team) pair with the same amounts; of several rows in a listing
    the one with the largest amounts counts, compared column by column. Closed versions of
    ``held`` stay as they are; its open ones go on where the new listings repeat them.
    """
    listings = numbered_listings(new)
    listed = (contracts_by_listing(new)
              .join(broadcast_if_small(listings), "loaded_at")
              .select("player", "team", "n", F.col("loaded_at").alias("valid_from"), "amounts"))
    if held is not None:
        listed = listed.unionByName(held.where("valid_to IS NULL").select(
            "player", "team", F.lit(0).alias("n"), "valid_from", F.struct(*MONEY_COLUMNS).alias("amounts")))
    along = Window.partitionBy("player", "team").orderBy("n")
    goes_on = (F.lag("n").over(along) == F.col("n") - 1) & F.lag("amounts").over(along).eqNullSafe(F.col("amounts"))
    versions = (listed.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
                .withColumn("version", F.sum("new").over(along)).groupBy("player", "team", "version")
                .agg(F.min("valid_from").alias("valid_from"), F.max("n").alias("last"), F.first("amounts").alias("amounts")))
    ends = listings.select((F.col("n") - 1).alias("last"), F.col("loaded_at").alias("valid_to"))
    out = (versions.join(broadcast_if_small(ends), "last", "left")
           .select("player", "team", "amounts.*", "valid_from", "valid_to"))
    return out if held is None else held.where("valid_to IS NOT NULL").unionByName(out)


def team_payroll_bridge(rows: DataFrame) -> DataFrame:
    """How each team's payroll of each season moved from one listing to the next.

    ``signed`` and ``released`` are contracts that only the later or the earlier listing holds, ``changed`` the
    difference of the amounts of those in both. So ``closing = opening + signed - released + changed``.
    """
    listings = numbered_listings(rows)
    held = contracts_by_listing(rows).join(broadcast_if_small(listings), "loaded_at")
    # A contract closes the step to its listing and opens the step after it.
    sides = held.select("player", "team", "amounts", F.explode(F.array(
        F.struct(F.col("n").alias("step"), F.lit(True).alias("later")), F.struct((F.col("n") + 1).alias("step"), F.lit(False).alias("later")))).alias("s"))
    side = lambda later: F.max(F.when(F.col("s.later") == later, F.col("amounts")))
    pairs = sides.groupBy("player", "team", "s.step").agg(side(False).alias("old"), side(True).alias("new"))
    seasons = F.explode(F.array(*[F.struct(F.lit(season_label(c)).alias("season"), F.coalesce(f"old.{c}", F.lit(0.0)).alias("old"),
                                           F.coalesce(f"new.{c}", F.lit(0.0)).alias("new")) for c in SALARY_COLUMNS]))
    moved = pairs.select("team", "step", F.col("old").isNotNull().alias("before"), F.col("new").isNotNull().alias("after"), seasons.alias("v"))
    old, new, before, after = F.col("v.old"), F.col("v.new"), F.col("before"), F.col("after")
    total = lambda amount, when: F.sum(F.when(when, amount).otherwise(0.0))
    steps = moved.groupBy("team", "v.season", "step").agg(
        F.sum(old).alias("opening"), total(new, ~before).alias("signed"), total(old, ~after).alias("released"),
        total(new - old, before & after).alias("changed"), F.sum(new).alias("closing"))
    ends = listings.where("n > 1").select(F.col("n").alias("step"), F.col("loaded_at").alias("listed_at"))
    return (steps.join(broadcast_if_small(ends), "step")
            .select("team", "season", "listed_at", "opening", "signed", "released", "changed", "closing"))


def player_dimension(totals: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per person, a (player, year of birth) pair, with a number of their own.

    Persons in ``known`` (an earlier result) keep their ``player_id``; others get numbers
    above all of those. The numbers are settled when the result is written.
    """
    rows = (totals.where("player IS NOT NULL AND season IS NOT NULL AND age IS NOT NULL")
            .select("player", (F.col("season") - F.col("age")).alias("born"), "season", "team"))
    persons = rows.groupBy("player", "born").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.size(F.collect_set("season")).cast("bigint").alias("seasons"),
        F.array_sort(F.collect_set(F.when(~is_total_label("team"), F.col("team")))).alias("teams"))
    names = persons.groupBy("player").agg((F.count(F.lit(1)) - 1).alias("namesakes"))
    out, number = persons.join(names, "player"), F.monotonically_increasing_id()
    if known is not None:
        above = known.agg(F.max("player_id")).first()[0]
        out = out.join(known.select("player", "born", "player_id"), ["player", "born"], "left")
        number = F.coalesce("player_id", number + (0 if above is None else above + 1))
    return out.select(number.alias("player_id"), "player", "born", "first_season", "last_season", "seasons", "teams", "namesakes")


def _listings(spark: SparkSession, tables_dir: str, read=read_table) -> DataFrame:
    return read(spark, tables_dir, "player_contracts").unionByName(read(spark, tables_dir, "contract_relists"))


def run_team_payroll_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_payroll_bridge(_listings(spark, tables_dir))


def run_contract_history(spark: SparkSession, tables_dir: str, table: str = "contract_history") -> DataFrame:
    """Extend the history table by the listings that it lacks."""
    listed = _listings(spark, tables_dir, read_loads)
    root = kept_dir(spark, "contract_history", tables_dir)
    return point_table(spark, table, extend_table(listed, root, contract_history, load="loaded_at", in_order=True))


def run_player_dimension(spark: SparkSession, tables_dir: str, table: str = "player_dimension") -> DataFrame:
    """Write the dimension anew; players keep the numbers of the version before."""
    root = kept_dir(spark, "player_dimension", tables_dir)
    held = latest_version(spark, root)
    known = spark.read.parquet(held) if held else None
    return materialize_table(player_dimension(read_table(spark, tables_dir, "player_totals"), known), table, root)


# Equivalent SQL (DuckDB) for the tests.
_MONEY = ", ".join(MONEY_COLUMNS)
CONTRACT_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM player_contracts UNION ALL BY NAME SELECT * FROM contract_relists),
t AS (SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS n FROM (SELECT DISTINCT loaded_at FROM r)),
m AS (SELECT player, team, loaded_at, {", ".join(f"{_money_sql(c)} AS {c}" for c in MONEY_COLUMNS)}
      FROM r WHERE player <> '' AND team <> ''),
k AS (SELECT m.*, n FROM m JOIN t USING (loaded_at)
      QUALIFY row_number() OVER (PARTITION BY player, team, loaded_at
                                 ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in MONEY_COLUMNS)}) = 1),
g AS (SELECT *, n - row_number() OVER (PARTITION BY player, team, {_MONEY} ORDER BY n) AS run FROM k),
v AS (SELECT player, team, {_MONEY}, min(loaded_at) AS valid_from, max(n) AS last FROM g GROUP BY player, team, {_MONEY}, run)
SELECT player, team, {_MONEY}, valid_from, t.loaded_at AS valid_to FROM v LEFT JOIN t ON t.n = v.last + 1
"""

TEAM_PAYROLL_BRIDGE_SQL = f"""
WITH r AS (SELECT * FROM player_contracts UNION ALL BY NAME SELECT * FROM contract_relists),
t AS (SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS n FROM (SELECT DISTINCT loaded_at FROM r)),
m AS (SELECT player, team, loaded_at, {", ".join(f"{_money_sql(c)} AS {c}" for c in MONEY_COLUMNS)} FROM r WHERE player <> '' AND team <> ''),
k AS (SELECT m.*, n FROM m JOIN t USING (loaded_at)
      QUALIFY row_number() OVER (PARTITION BY player, team, loaded_at
                                 ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in MONEY_COLUMNS)}) = 1),
a AS ({" UNION ALL ".join(f"SELECT player, team, n, '{season_label(c)}' AS season, coalesce({c}, 0) AS amount FROM k" for c in SALARY_COLUMNS)}),
j AS (SELECT coalesce(o.team, c.team) AS team, coalesce(o.season, c.season) AS season, coalesce(o.n + 1, c.n) AS n, o.amount AS old, c.amount AS new
      FROM a o FULL JOIN a c ON o.player = c.player AND o.team = c.team AND o.season = c.season AND c.n = o.n + 1)
SELECT team, season, t.loaded_at AS listed_at, coalesce(sum(old), 0) AS opening, coalesce(sum(new) FILTER (WHERE old IS NULL), 0) AS signed,
       coalesce(sum(old) FILTER (WHERE new IS NULL), 0) AS released, coalesce(sum(new - old), 0) AS changed, coalesce(sum(new), 0) AS closing
FROM j JOIN t USING (n) WHERE n > 1 GROUP BY team, season, t.loaded_at
"""

# Without player_id, whose values are free.
PLAYER_DIMENSION_SQL = """
WITH p AS (SELECT player, season - age AS born, min(season) AS first_season, max(season) AS last_season,
                  count(DISTINCT season) AS seasons,
                  coalesce(list_sort(list(DISTINCT team) FILTER (WHERE NOT regexp_matches(team, '^[0-9]TM$'))), []) AS teams
           FROM player_totals WHERE player IS NOT NULL AND season IS NOT NULL AND age IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY player) - 1 AS namesakes FROM p
"""
