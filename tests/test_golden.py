"""Hand-written rows that pin ordering, NULL and rounding rules of the season jobs.

All names, teams and numbers here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from courtline.plans import audits, contracts, marts
from courtline.schemas import CONTRACTS_SCHEMA, TOTALS_SCHEMA

T = dt.datetime(2025, 4, 6, 10, 0, 0)
LOAD = StructType([StructField("load_id", LongType()), StructField("loaded_at", TimestampType())])
# player, age, team, pos, g, mp, pts, trb, ast, stl, blk, tov, fg%, 3p%, ft%, season
STATS = [
    ("Ada Stone", 25, "BOS", "PG", 20, 610, 23, 45, 101, 5, 1, 29, ".456", ".350", ".800", 2025),
    ("Ada Stone", 24, "PHI", "PG", 70, 2100, 1400, 280, 350, 70, 14, 140, ".440", ".330", ".790", 2024),
    ("Bo Rivers", 31, "ATL", "SF", 20, 600, 200, 100, 40, 20, 10, 20, ".460", ".400", ".700", 2025),
    ("Bo Rivers", 31, "2TM", "SF", 60, 1800, 660, 240, 90, 48, 24, 54, ".450", ".390", ".710", 2025),
    ("Bo Rivers", 31, "LAL", "SF", 40, 1200, 460, 140, 50, 28, 14, 34, ".445", ".385", ".715", 2025),
    ("Cy Núñez", 28, "3TM", "C", 30, 450, 180, 150, 30, 9, 33, 21, ".600", ".000", ".650", 2025),
    ("Cy Núñez", 28, "CHI", "C", 10, 150, 50, 50, 10, 3, 11, 7, ".600", ".000", ".650", 2025),
    ("Cy Núñez", 28, "DEN", "C", 10, 150, 60, 50, 10, 3, 11, 7, ".600", ".000", ".650", 2025),
    ("Cy Núñez", 28, "MIA", "C", 10, 150, 70, 50, 10, 3, 11, 7, ".600", ".000", ".650", 2025),
    ("Di O'Hara", 22, "UTA", "SG", 30, 600, 300, 60, 60, 30, 3, 30, ".420", ".360", ".850", 2025),
    ("Di O'Hara", 22, "NYK", "SG", 10, 100, 40, 10, 10, 5, 0, 5, ".400", ".300", ".900", 2025),
    ("Ed Vale", 35, "POR", "C", 3, 10, 2, 4, 0, 0, 1, 2, "1.000", None, None, 2025),
    ("Ed Vale", 35, "POR", "C", 3, 10, 2, 4, 0, 0, 1, 2, "1.000", None, None, 2025),
    ("Fay Wu", 27, None, "PF", 1, 1, 0, 0, 0, 0, 0, 0, None, None, None, 2025),
    ("Fay Wu", 27, "SAC", "PF", 50, 1500, 750, 400, 100, 50, 25, 75, ".500", ".333", ".750", 2025),
]
CONTRACTS = [
    ("Ada Stone", "BOS", "$51,234,567"), ("Bo Rivers", "ATL", "$9,000,000"), ("Bo Rivers", "LAL", "$10,000,000"),
    ("Cy Núñez", "CHI", None), ("Cy Núñez", "MIA", "$2,500,000"), ("Di O'Hara", "UTA", None),
    ("fay wu", "SAC", "$700,000"), (None, None, None),
]
EXPECTED_FACT = [
    ("Ada Stone", 25, "BOS", "PG", 30.5, 1.2, 2.3, 5.1, 0.3, 0.1, 1.5, "0.456", "0.350", "0.800", 51234567.0),
    ("Bo Rivers", 31, "2TM", "SF", 30.0, 11.0, 4.0, 1.5, 0.8, 0.4, 0.9, "0.450", "0.390", "0.710", 10000000.0),
    ("Cy Núñez", 28, "2TM", "C", 15.0, 6.0, 5.0, 1.0, 0.3, 1.1, 0.7, "0.600", "0.000", "0.650", 2500000.0),
    ("Di O'Hara", 22, "2TM", "SG", 10.0, 4.0, 1.0, 1.0, 0.5, 0.0, 0.5, "0.400", "0.300", "0.900", None),
    ("Ed Vale", 35, "POR", "C", 3.3, 0.7, 1.3, 0.0, 0.0, 0.3, 0.7, "1.000", None, None, None),
    ("Fay Wu", 27, "SAC", "PF", 30.0, 15.0, 8.0, 2.0, 1.0, 0.5, 1.5, "0.500", "0.333", "0.750", None),
]


def _dec(v):
    return None if v is None else Decimal(v)


@pytest.fixture(scope="module")
def tables(spark):
    names = TOTALS_SCHEMA.names
    rows = []
    for (player, age, team, pos, g, mp, pts, trb, ast, stl, blk, tov, fg, fg3, ft, season) in STATS:
        rec = dict.fromkeys(names)
        rec.update(player=player, age=age, team=team, pos=pos, g=g, mp=Decimal(mp), pts=pts, trb=trb, ast=ast,
                   stl=stl, blk=blk, tov=tov, fg_pct=_dec(fg), fg3_pct=_dec(fg3), ft_pct=_dec(ft), season=season)
        rows.append(tuple(rec[n] for n in names) + (1, T))
    totals = spark.createDataFrame(rows, StructType(TOTALS_SCHEMA.fields + LOAD.fields))
    crow = [(p, t, s, None, None, None, None, None, None, 1, T) for p, t, s in CONTRACTS]
    contract_df = spark.createDataFrame(crow, StructType(CONTRACTS_SCHEMA.fields + LOAD.fields))
    return totals, contract_df


def test_player_fact_golden_rows(tables):
    totals, contract_df = tables
    got = sorted(tuple(r) for r in marts.player_fact(totals, contract_df).collect())
    want = [tuple(_dec(v) if i in (11, 12, 13) else v for i, v in enumerate(row)) for row in EXPECTED_FACT]
    assert got == sorted(want)


def test_worksheet_salary_pick(tables):
    _, contract_df = tables
    got = {r.player: r.salary for r in contracts.contract_top_salary_text(contract_df).collect()}
    assert len(got) == 6 and None in got
    assert got["Bo Rivers"] == 9000000.0 and got["Cy Núñez"] is None


def test_duplicate_audits(tables):
    totals, contract_df = tables
    assert audits.stats_duplicate_audit(totals).count() == 8
    assert audits.contract_duplicate_audit(contract_df).count() == 2


def test_self_join_relabel(tables):
    totals, _ = tables
    rows = audits.traded_player_relabel_join(totals).collect()
    assert len(rows) == 14
    assert sorted(r.player for r in rows if r.final_team == "2TM") == ["Bo Rivers"] * 3
