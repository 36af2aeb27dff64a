"""Backfilling the totals table from pages: what it must leave behind."""

import pytest

from courtline.plans import backfill, reconciliation
from courtline.schemas import TOTALS_COLUMNS
from courtline.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_only_quarantined_keys_stay_different(spark, scratch, request, which):
    tables, root = request.getfixturevalue(which), f"{scratch}/backfill-{which}"
    added = backfill.run_backfill_totals(spark, tables, root)
    assert added.columns == TOTALS_COLUMNS and added.count() > 0 and added.count() == added.distinct().count()
    totals = read_table(spark, tables, "player_totals")
    reported = {(r.season, r.player, r.team) for r in reconciliation.run_page_vs_table(spark, tables).collect()}
    held = backfill.with_backfill(totals, root)
    left = reconciliation.page_vs_table(reconciliation.all_pages(spark, tables), held).collect()
    refused = {tuple(r)[:3] for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert {(r.season, r.player, r.team) for r in left} <= refused
    assert {(r.season, r.player, r.team) for r in added.collect()} == reported - refused
    assert held.where(f"load_id > {totals.agg({'load_id': 'max'}).first()[0]}").select("load_id", "loaded_at").distinct().count() == 1
    assert backfill.run_backfill_totals(spark, tables, root).count() == 0


def test_unconvertible_lines_are_quarantined(spark, scratch):
    """A made-up page: two players, one of them with an age that is no number."""
    cells = lambda *start: "<tr>" + "".join(f"<td>{v}" for v in [*start, *["1"] * (31 - len(start))])
    html = '<div id="div_totals_stats"><table><tr><th>Player</th></tr>' + cells("Ann", "20", "AAA", "C") + cells("Bo", "old", "BBB", "C") + "</table></div>"
    pages = spark.createDataFrame([(1, "u", 2025, "2025-04-01 00:00:00", html)], "page_id long, url string, season long, fetched_at string, html string")
    pages = pages.withColumn("fetched_at", pages.fetched_at.cast("timestamp"))
    rows = backfill.backfill_totals(pages, spark.createDataFrame([], backfill.LOADED), f"{scratch}/backfill-bad").collect()
    assert [(r.player, r.age, r.season, r.awards) for r in rows] == [("Ann", 20, 2025, "1")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/backfill-bad/quarantine").drop("v").collect()] == [(2025, "Bo", "BBB", ["age"])]
