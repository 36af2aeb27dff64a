"""Connected components of a graph held as edges in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.sources.tables import save_and_reload


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest connected node) for every node of ``edges``
    (columns ``a`` and ``b``, of one orderable type; NULLs and loops are ignored).

    Edges are rewired towards smaller nodes, first from every node's larger neighbours,
    then from its smaller ones, until each component is a star around its smallest node.
    That takes a number of rounds logarithmic in the longest path. Minima are aggregated
    before the shuffle, and every round is written to the shared folder.
    """
    held = save_and_reload(edges.where("a != b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                           .distinct(), "components")
    before = None
    while True:
        mark = held.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        both = held.select(F.col("low").alias("node"), F.col("high").alias("next")).unionByName(
            held.select(F.col("high").alias("node"), F.col("low").alias("next")))
        least = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = (both.where(F.col("next") > F.col("node")).join(least, "node")
                  .select(F.col("least").alias("low"), F.col("next").alias("high")).distinct())
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "high").select(
            F.explode(F.array(F.struct(F.col("least").alias("low"), F.col("high")),
                              F.struct(F.col("least").alias("low"), F.col("low").alias("high")))).alias("edge"))
        held = save_and_reload(smaller.select("edge.*").where("low != high").distinct(), "components")
    return (held.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(held.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
