import pytest
from pyspark.sql import functions as F

from courtline.plans import marts
from courtline.sources.tables import write_for_lookup
from tests.sql_check import assert_same

SUMMARY_COLS = ["player", "age", "team", "pos", "mpg", "ppg", "rpg", "apg", "spg", "bpg", "topg",
                "fg_pct", "fg3_pct", "ft_pct"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_season_summary_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    df = marts.run_season_summary(spark, d)
    assert_same(df, d, marts.SEASON_SUMMARY_SQL, SUMMARY_COLS)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_player_fact_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    df = marts.run_player_fact(spark, d, table=f"fact_{which}")
    assert_same(df, d, marts.PLAYER_FACT_SQL, SUMMARY_COLS + ["salary"])


def test_player_season_lookup_matches_sql(spark, odd):
    df = marts.run_player_season_lookup(spark, odd)
    assert_same(df, odd, marts.PLAYER_SEASON_LOOKUP_SQL, ["player", "pts", "final_team"])


def test_lookup_of_one_player(spark, odd):
    everyone = {r.player: tuple(r) for r in marts.run_player_season_lookup(spark, odd).collect()}
    for player in [*sorted(everyone)[:2], "nobody"]:
        found = [tuple(r) for r in marts.run_player_season_lookup(spark, odd, player).collect()]
        assert found == ([everyone[player]] if player in everyone else [])


def test_lookups_read_few_row_groups(spark, scratch):
    """A made-up table of 20,000 names in many small row groups."""
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("parquet.block.size", str(64 << 10))
    try:
        names = spark.range(200_000).select(F.sha1((F.col("id") % 20_000).cast("string")).alias("player"), "id")
        write_for_lookup(names, f"{scratch}/lookup", "player")
    finally:
        settings.unset("parquet.block.size")

    def read(name):
        rows = spark.read.parquet(f"{scratch}/lookup").where(F.col("player") == name)
        count = len(rows.collect())
        scan = rows._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        return count, scan.metrics().apply("numOutputRows").value()

    present, absent = names.first().player, "5" * 40
    count, scanned = read(present)
    assert count == 10 and scanned < 20_000
    assert read(absent) == (0, 0)
