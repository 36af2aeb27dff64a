"""Schemas of the loaded tables and the header names the pages and staged files use."""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
TEXT = T.StringType()
MINUTES = T.DecimalType(5, 1)
RATIO = T.DecimalType(5, 3)

# Season totals: table column, type, and the header that pages and staged files use for it.
TOTALS_FIELDS: list[tuple[str, T.DataType, str]] = [
    ("player", TEXT, "Player"),
    ("age", BIGINT, "Age"),
    ("team", TEXT, "Team"),
    ("pos", TEXT, "Pos"),
    ("g", BIGINT, "G"),
    ("gs", BIGINT, "GS"),
    ("mp", MINUTES, "MP"),
    ("fg", BIGINT, "FG"),
    ("fga", BIGINT, "FGA"),
    ("fg_pct", RATIO, "FG%"),
    ("fg3", BIGINT, "3P"),
    ("fg3a", BIGINT, "3PA"),
    ("fg3_pct", RATIO, "3P%"),
    ("fg2", BIGINT, "2P"),
    ("fg2a", BIGINT, "2PA"),
    ("fg2_pct", RATIO, "2P%"),
    ("efg_pct", RATIO, "eFG%"),
    ("ft", BIGINT, "FT"),
    ("fta", BIGINT, "FTA"),
    ("ft_pct", RATIO, "FT%"),
    ("orb", BIGINT, "ORB"),
    ("drb", BIGINT, "DRB"),
    ("trb", BIGINT, "TRB"),
    ("ast", BIGINT, "AST"),
    ("stl", BIGINT, "STL"),
    ("blk", BIGINT, "BLK"),
    ("tov", BIGINT, "TOV"),
    ("pf", BIGINT, "PF"),
    ("pts", BIGINT, "PTS"),
    ("trp_dbl", BIGINT, "Trp-Dbl"),
    ("awards", TEXT, "Awards"),
    ("season", BIGINT, "Year"),
]

# Headers that a staged stats file may use instead of the table column name. Any other
# file column matches only a table column of the same name, ignoring case; the page
# title Trp-Dbl is not an alias, so a file that keeps it leaves trp_dbl empty.
TOTALS_ALIASES: dict[str, str] = {
    "3P": "fg3", "3PA": "fg3a", "3P%": "fg3_pct", "2P": "fg2", "2PA": "fg2a",
    "2P%": "fg2_pct", "FG%": "fg_pct", "eFG%": "efg_pct", "FT%": "ft_pct", "Year": "season",
}

# Contracts: every column is text; money stays as printed.
SALARY_SEASONS = ["2024-25", "2025-26", "2026-27", "2027-28", "2028-29", "2029-30"]
CONTRACT_FIELDS: list[tuple[str, T.DataType, str]] = (
    [("player", TEXT, "Player"), ("team", TEXT, "Team")]
    + [("salary_" + s.replace("-", "_"), TEXT, s) for s in SALARY_SEASONS]
    + [("guaranteed", TEXT, "Guaranteed")]
)
CONTRACT_ALIASES: dict[str, str] = {h: c for c, _, h in CONTRACT_FIELDS}
SALARY_COLUMNS = ["salary_" + s.replace("-", "_") for s in SALARY_SEASONS]
MONEY_COLUMNS = SALARY_COLUMNS + ["guaranteed"]

LOAD_FIELDS: list[tuple[str, T.DataType]] = [("load_id", BIGINT), ("loaded_at", T.TimestampType())]

# The season the jobs report on and the contract column they join, as the loaded data
# defines them; every job takes both as parameters.
CURRENT_SEASON = 2025
SALARY_COLUMN = "salary_2024_25"
MULTI_TEAM_LABEL = "2TM"


def struct_of(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype, *_ in fields])


TOTALS_SCHEMA = struct_of(TOTALS_FIELDS)
CONTRACTS_SCHEMA = struct_of(CONTRACT_FIELDS)
TOTALS_COLUMNS = [f[0] for f in TOTALS_FIELDS]
CONTRACT_COLUMNS = [f[0] for f in CONTRACT_FIELDS]
