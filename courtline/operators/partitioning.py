"""Partition counts for CPU-heavy steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, per_core: int = 2, scan: DataFrame | None = None) -> DataFrame:
    """Round-robin ``df`` over ``per_core`` partitions per core when its scan yields
    fewer partitions than cores (a small or single-row-group input); a wide input is
    returned as is, so a large scan is never shuffled for this. Pass the table that
    ``df`` filters as ``scan``, so that counting partitions runs no join."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (df if scan is None else scan).rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores * per_core)


def deal(df: DataFrame, per_core: int = 2, per_split: int = 16) -> DataFrame:
    """Round-robin ``df`` over at least ``per_core`` partitions per core and ``per_split`` per split of its scan.

    For rows that each take long, such as pages to parse. A Parquet row group is never cut, so
    one split of a scan can hold all rows of a file and the next ones none, however many splits there are.
    Pages take ten times their stored size and more in memory, so a task gets a small part of a split.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism * per_core, df.rdd.getNumPartitions() * per_split))
