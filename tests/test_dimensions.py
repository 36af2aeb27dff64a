"""Tables kept between runs: upsert views, contract versions and numbered players."""

import shutil

import pytest
from pyspark.sql import functions as F

from courtline.plans import contracts, dimensions, latest
from tests.sql_check import assert_same, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_first_build_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(dimensions.run_contract_history(spark, d), d, dimensions.CONTRACT_HISTORY_SQL)
    players = dimensions.run_player_dimension(spark, d)
    assert_same(players.drop("player_id"), d, dimensions.PLAYER_DIMENSION_SQL)
    assert players.select("player_id").distinct().count() == players.count()


@pytest.fixture
def growing(spark, scratch, sf001, request):
    """Copies of the loaded tables that hold one load less than half of them; ``add`` appends the rest."""
    folder = f"{scratch}/growing_{request.node.name}"
    parts = {}
    for name in ("player_totals", "player_contracts", "contract_relists"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        times = sorted(r[0] for r in rows.select("loaded_at").distinct().collect())
        cut = F.col("loaded_at") < times[len(times) // 2]
        parts[name] = rows.where(~cut)
        rows.where(cut).write.parquet(f"{folder}/{name}.parquet")

    def add():
        for name, rest in parts.items():
            rest.write.mode("append").parquet(f"{folder}/{name}.parquet")
            spark.catalog.refreshByPath(f"{folder}/{name}.parquet")
    return folder, add


JOBS = [(latest.run_latest_player_totals, latest.latest_player_totals, "player_totals"),
        (contracts.run_current_contracts, contracts.current_contracts, "player_contracts")]


def test_new_loads_are_merged(spark, growing):
    folder, add = growing
    for job, *_ in JOBS:
        job(spark, folder, table="growing_t").count()
    add()
    for job, rebuild, name in JOBS:
        got = job(spark, folder, table="growing_t")
        whole = spark.read.parquet(f"{folder}/{name}.parquet")
        assert spark_rows(got) == spark_rows(rebuild(whole).select(*got.columns))
        files = got.inputFiles()
        assert job(spark, folder, table="growing_t").inputFiles() == files  # nothing new: nothing written


def test_history_goes_on_and_players_keep_numbers(spark, growing, scratch):
    folder, add = growing
    dimensions.run_contract_history(spark, folder, table="growing_h").count()
    before = {(r.player, r.born): r.player_id for r in dimensions.run_player_dimension(spark, folder, table="growing_p").collect()}
    add()
    got = spark_rows(dimensions.run_contract_history(spark, folder, table="growing_h"))
    shutil.copytree(folder, f"{folder}_copy")
    assert got == spark_rows(dimensions.run_contract_history(spark, f"{folder}_copy", table="growing_h2"))
    after = {(r.player, r.born): r.player_id for r in dimensions.run_player_dimension(spark, folder, table="growing_p").collect()}
    assert before.items() <= after.items() and len(set(after.values())) == len(after)


def test_versions_of_a_contract(spark):
    # Listings 1 to 5: the same amounts twice, a change, a gap, and a return with equal amounts.
    day = lambda n: F.to_timestamp(F.lit(f"2025-01-0{n}"))
    def listing(n, *rows):
        money = [F.lit(None).cast("string").alias(c) for c in dimensions.MONEY_COLUMNS[1:]]
        frame = spark.createDataFrame([*rows, (None, "AAA", "$9")], "player string, team string, salary_2024_25 string")
        return frame.select("*", *money, day(n).alias("loaded_at"))
    days = [listing(1, ("Ann", "AAA", "$1,000")), listing(2, ("Ann", "AAA", "1000"), ("Ann", "AAA", "")), listing(3, ("Ann", "AAA", "$2")),
            listing(4), listing(5, ("Ann", "AAA", "$2"))]
    want = [(1000.0, 1, 3), (2.0, 3, 4), (2.0, 5, None)]
    held = None
    for one in days:
        held = dimensions.contract_history(held, one)
    whole = dimensions.contract_history(None, days[0].unionByName(days[1]).unionByName(days[2]).unionByName(days[3]).unionByName(days[4]))
    for found in (held, whole):
        rows = found.orderBy("valid_from").collect()
        assert [(r.salary_2024_25, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows] == want
