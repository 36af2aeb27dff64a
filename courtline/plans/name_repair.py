"""Suggestions for contract names that match no player of the season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.names import fold_name
from courtline.operators.similar import similar_texts
from courtline.schemas import CURRENT_SEASON
from courtline.sources.tables import save_and_reload


def name_candidates(contracts: DataFrame, totals: DataFrame, season: int = CURRENT_SEASON, most: int = 2) -> DataFrame:
    """Players of ``season`` whose names are within ``most`` edits of a contract name that matches none exactly.

    Names are compared folded (case, spacing and Unicode form), and returned as written: ``contract_name``,
    ``stats_name`` and ``distance``.
    """
    known = totals.where(F.col("season") == season).select(F.col("player").alias("stats_name")).dropna().distinct()
    names = contracts.select(F.col("player").alias("contract_name")).dropna().distinct()
    names = names.join(known, names["contract_name"] == known["stats_name"], "left_anti")
    known = save_and_reload(known.withColumn("right", fold_name("stats_name")), "stats_names")
    names = save_and_reload(names.withColumn("left", fold_name("contract_name")), "contract_names")
    pairs = similar_texts(names.select("left"), known.select("right"), most)
    return names.join(pairs, "left").join(known, "right").select("contract_name", "stats_name", "distance")
