"""Labeling the season total of a traded player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_count_over_one(column: str) -> list[Column]:
    """Aggregates that tell whether a group holds more than one distinct non-NULL value.

    ``min < max`` over the non-NULL values is the same test as ``count(DISTINCT) > 1``
    and aggregates map-side like any ``min``/``max``.
    """
    return [F.min(column).alias(f"_{column}_min"), F.max(column).alias(f"_{column}_max")]


def relabel_multi_value(df: DataFrame, column: str, label: str, out: str | None = None) -> DataFrame:
    """Replace ``column`` with ``label`` where the group held several distinct values.

    Expects the two columns added by ``distinct_count_over_one`` and drops them.
    """
    lo, hi = F.col(f"_{column}_min"), F.col(f"_{column}_max")
    return (df.withColumn(out or column, F.when(lo < hi, F.lit(label)).otherwise(F.col(column)))
              .drop(f"_{column}_min", f"_{column}_max"))


def relabel_by_self_join(df: DataFrame, keys: list[str], column: str, marker: str,
                         out: str = "final_team") -> DataFrame:
    """Left self-join to the rows whose ``column`` equals ``marker``.

    Each row pairs with every marker row of its key (exact match; NULL keys never
    match) and gets ``marker`` in ``out``; rows without a pair keep their own value.
    The marker rows are counted per key first, so the join is one-to-one and the
    repetition is a local ``explode`` rather than a many-to-many join.
    """
    marked = (df.where(F.col(column) == marker)
                .groupBy(*[F.col(k).alias(f"_m_{k}") for k in keys])
                .agg(F.count(F.lit(1)).alias("_m_n")))
    cond = [F.col(k) == F.col(f"_m_{k}") for k in keys]
    copies = F.when(F.col("_m_n").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.col("_m_n")))
    return (df.join(marked, cond, "left")
              .withColumn("_copy", F.explode(copies))
              .withColumn(out, F.when(F.col("_m_n").isNotNull(), F.lit(marker)).otherwise(F.col(column)))
              .drop(*[f"_m_{k}" for k in keys], "_m_n", "_copy"))
