"""Per-game rates with exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, scale: int = 1) -> Column:
    """Round half away from zero on the decimal value, returned as a double."""
    return F.round(_col(c), scale).cast("double")


def per_game(total, games, scale: int = 1) -> Column:
    """``total / games`` rounded half away from zero; NULL when games is 0 or NULL.

    The division runs on decimals so that exact halves such as 30.25 round up.
    """
    t, g = _col(total), _col(games)
    quotient = t.cast("decimal(20,1)") / g.cast("decimal(20,0)")
    return F.when(g != 0, F.round(quotient, scale).cast("double"))
