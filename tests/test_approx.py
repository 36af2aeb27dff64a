"""Approximate aggregates checked against exact answers computed by brute force."""

import math

from pyspark.sql import functions as F

from courtline.plans import contracts, history


def _within_rank(values, got, q):
    """True when ``got`` is a value whose ascending rank lies within 1% of n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_ppg_percentiles_within_rank_bound(spark, odd):
    got = {r.season: r for r in history.run_approx_ppg_percentiles(spark, odd).collect()}
    rows = history.run_season_summary_history(spark, odd).where("ppg IS NOT NULL").select("season", "ppg").collect()
    by_season = {}
    for r in rows:
        by_season.setdefault(r.season, []).append(r.ppg)
    assert set(got) == set(by_season)
    for season, values in by_season.items():
        g = got[season]
        assert g.n == len(values)
        for q, v in [(0.25, g.p25), (0.5, g.p50), (0.75, g.p75), (0.9, g.p90)]:
            assert _within_rank(values, v, q)


def test_salary_quantiles_within_rank_bound(spark, odd):
    got = {r.team: r for r in contracts.run_approx_salary_quantiles(spark, odd).collect()}
    listing = contracts.current_listing(spark.read.parquet(f"{odd}/player_contracts.parquet"))
    amounts = listing.where("team IS NOT NULL").select("team", contracts.parse_money("salary_2024_25").alias("a"))
    by_team = {}
    for r in amounts.where("a IS NOT NULL").collect():
        by_team.setdefault(r.team, []).append(r.a)
    assert set(got) == set(by_team)
    for team, values in by_team.items():
        assert got[team].n == len(values)
        assert _within_rank(values, got[team].p50, 0.5) and _within_rank(values, got[team].p90, 0.9)


def test_sketches_are_extended_by_new_loads_alone(spark, odd):
    totals = spark.read.parquet(f"{odd}/player_totals.parquet")
    last = totals.agg(F.max("load_id")).first()[0]
    held = history.player_sketches(None, totals.where(F.col("load_id") < last))
    grown = history.player_sketches(held, totals.where(F.col("load_id") == last))
    whole = history.player_sketches(None, totals)
    rows = lambda sketches: sorted(tuple(r) for r in history.approx_distinct_players(sketches).collect())
    assert rows(grown) == rows(whole) and rows(whole)


def test_distinct_players_within_five_percent(spark, sf001):
    got = {r.season: r for r in history.run_approx_distinct_players(spark, sf001).collect()}
    totals = spark.read.parquet(f"{sf001}/player_totals.parquet").where("season IS NOT NULL")
    exact = {r.season: (r.d, r.n) for r in totals.groupBy("season").agg(
        F.count_distinct("player").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for season, (d, n) in exact.items():
        assert abs(got[season].approx_players - d) <= 0.05 * d
        assert got[season].exact_rows == n
