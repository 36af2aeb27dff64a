"""Physical plans keep the properties the jobs rely on at scale."""

from courtline.plans import contracts, history, marts
from courtline.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_season_filter_reaches_the_scan_and_columns_are_pruned(spark, sf001):
    text = plan(marts.season_summary(read_table(spark, sf001, "player_totals")))
    assert "PushedFilters: [IsNotNull(season), EqualTo(season,2025)]" in text
    assert "awards" not in text and "trp_dbl" not in text and "efg_pct" not in text


def test_fact_table_runs_without_python(spark, sf001):
    df = marts.player_fact(read_table(spark, sf001, "player_totals"), read_table(spark, sf001, "player_contracts"))
    text = plan(df)
    assert not any(node in text for node in PYTHON_NODES)


def test_kept_rows_pre_aggregate_before_the_shuffle(spark, sf001):
    text = plan(marts.season_summary(read_table(spark, sf001, "player_totals")))
    exchange = text.index("Exchange")
    assert "SortAggregate" in text[exchange:] or "HashAggregate" in text[exchange:]


def test_leaders_limit_each_group_before_the_shuffle(spark, sf001):
    df = history.season_leaders(read_table(spark, sf001, "player_totals"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("WindowGroupLimit") >= 2


def test_newest_contract_load_is_a_one_row_broadcast(spark, sf001):
    text = plan(contracts.current_listing(read_table(spark, sf001, "player_contracts")))
    assert "BroadcastExchange" in text and "BroadcastNestedLoopJoin" not in text
