"""Money printed as text, such as ``$1,250,000``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(c, chars: str = "$,") -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def parse_money(c) -> Column:
    """Money text as a 64-bit float; NULL for NULL, empty or non-numeric text."""
    return strip_chars(F.nullif(_col(c), F.lit(""))).try_cast("double")
