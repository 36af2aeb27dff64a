"""Player names and team labels."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.session import ship_by_value

ship_by_value(__name__)

_SPACES = re.compile(r"[ \t\n\r\f\v]+")


def fold_text(name: str | None) -> str | None:
    """NFC form, lower case, outer white space removed, inner runs as one space."""
    if name is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", name).lower()).strip(" ")


@F.pandas_udf(T.StringType())
def _fold(names: pd.Series) -> pd.Series:
    return names.map(fold_text)


def fold_name(c) -> Column:
    """Name key for fuzzy matching (see ``fold_text``).

    Spark has no Unicode normalisation built in, so the fold runs in an Arrow-batched
    pandas function; callers apply it to distinct names only.
    """
    return _fold(F.col(c) if isinstance(c, str) else c)


def is_total_label(c) -> Column:
    """True for the season-total label of a traded player: a digit followed by TM."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike("^[0-9]TM$")
