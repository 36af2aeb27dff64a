"""Reviews of the loaded tables against equivalent SQL."""

import pytest

from courtline.plans import reviews
from tests.sql_check import assert_same

CASES = [(reviews.run_contract_changes_between_loads, reviews.CONTRACT_CHANGES_BETWEEN_LOADS_SQL),
         (reviews.run_player_records, reviews.PLAYER_RECORDS_SQL),
         (reviews.run_source_data_tests, reviews.SOURCE_DATA_TESTS_SQL)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, request, which, case):
    d = request.getfixturevalue(which)
    job, sql = case
    assert_same(job(spark, d), d, sql)


def test_named_players_keep_repeats_and_ignore_unknown_names(spark, odd):
    totals, contracts = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ["player_totals", "player_contracts"])
    name = contracts.where("player <> ''").first().player
    got = reviews.player_records(totals, contracts, [name, name, "Nobody At All"])
    want = totals.where(totals.player == name).count() + contracts.where(contracts.player == name).count()
    assert got.count() == want > 0
