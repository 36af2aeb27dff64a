"""Audit rows that must not be lost: shared names and lines without a season (made up for the tests)."""

from datetime import datetime

from courtline.plans.audits import total_row_consistency
from courtline.plans.latest import stat_changes_between_loads


def totals(spark, sf0001, rows):
    schema = spark.read.parquet(f"{sf0001}/player_totals.parquet").schema
    held = [dict.fromkeys(schema.names) | {"loaded_at": datetime(2025, 1, row["load_id"])} | row for row in rows]
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in held], schema)


def test_players_who_share_name_and_totals_stay_apart(spark, sf0001):
    line = {"player": "Sam Poe", "season": 2024, "load_id": 1, "g": 10, "pts": 100}
    rows = [{**line, "team": "2TM", "age": 20}, {**line, "team": "2TM", "age": 30},
            {**line, "team": "AAA", "age": 20, "g": 5, "pts": 50}, {**line, "team": "AAA", "age": 20, "g": 5, "pts": 50},
            {**line, "team": "AAA", "age": 30, "g": 5, "pts": 50}]
    found = total_row_consistency(totals(spark, sf0001, rows)).collect()
    assert [(r["n_team_rows"], r["g_sum"], r["pts_sum"], r["ok"]) for r in found] == [(2, 10, 100, True)] * 2


def test_changes_of_a_line_without_a_season(spark, sf0001):
    line = {"player": "Sam Poe", "season": None, "team": "AAA", "g": 10}
    rows = [{**line, "load_id": 1, "pts": 100}, {**line, "load_id": 2, "pts": 104}]
    found = stat_changes_between_loads(totals(spark, sf0001, rows)).collect()
    assert [(r["season"], r["column"], r["old_value"], r["new_value"]) for r in found] == [(None, "pts", "100", "104")]
