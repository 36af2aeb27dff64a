"""Deduplication: keep one row per group, newest row per key, and row numbering.

All three are written so that a single hot group (for example the NULL player, which
can hold a large share of the rows) never lands whole on one task:

* ``first_per_group`` and ``newest_per_key`` are aggregations (``min`` of a struct whose
  leading fields are the sort key), so each map task pre-aggregates to one row per
  group before the shuffle.
* ``number_rows`` splits every group by input partition, numbers the pieces in parallel
  and adds per-piece offsets computed from a small count table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.sources.tables import save_and_reload


@dataclass(frozen=True)
class Order:
    """One sort key: column name, direction and where NULLs go."""

    column: str
    desc: bool = False
    nulls_last: bool = True


def asc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, True, nulls_last)


def _descending(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return -F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, T.BooleanType):
        return ~col
    if isinstance(dtype, T.NumericType):
        return -col
    raise TypeError(f"descending order on {dtype.simpleString()} is not supported")


def sort_key(df: DataFrame, order: list[Order]) -> Column:
    """A struct that compares like ``ORDER BY order``: the smallest struct is first."""
    fields = []
    for i, o in enumerate(order):
        c = F.col(o.column)
        dtype = df.schema[o.column].dataType
        nulls = c.isNull() if o.nulls_last else c.isNotNull()
        fields.append(nulls.alias(f"n{i}"))
        fields.append((_descending(c, dtype) if o.desc else c).alias(f"v{i}"))
    return F.struct(*fields)


def first_per_group(df: DataFrame, keys: list[str], order: list[Order],
                    columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys`` group: the first by ``order`` (ties: any of the tied rows).

    NULL key values form one group, as in SQL ``GROUP BY``.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(sort_key(df, order).alias("o"), F.struct(*columns).alias("v"))
    return (df.groupBy(*keys)
              .agg(F.min(packed).alias("_first"))
              .select(*keys, *[F.col("_first.v")[c].alias(c) for c in columns]))


def newest_per_key(df: DataFrame, keys: list[str], time_column: str = "loaded_at",
                   then: list[Order] | None = None) -> DataFrame:
    """Upsert view of an append-only table: per key, a row with the largest ``time_column``."""
    return first_per_group(df, keys, [desc(time_column)] + list(then or []))


def null_safe_keys(df: DataFrame, keys: list[str], prefix: str = "_k") -> tuple[DataFrame, list[str]]:
    """Add non-NULL stand-ins for key columns so plain equality joins match NULL to NULL."""
    out, names = df, []
    for i, k in enumerate(keys):
        out = (out.withColumn(f"{prefix}n{i}", F.col(k).isNull())
                  .withColumn(f"{prefix}v{i}", F.coalesce(F.col(k).cast("string"), F.lit(""))))
        names += [f"{prefix}n{i}", f"{prefix}v{i}"]
    return out, names


def number_rows(df: DataFrame, keys: list[str], order: list[Order], name: str = "rn") -> DataFrame:
    """Number the rows of each ``keys`` group 1..n by ``order``; tied rows take
    consecutive numbers in any order. Equivalent to ``row_number()`` over the group.

    A group is split by input partition: each (group, order value, partition) piece is
    numbered on its own, and a small table of piece sizes gives each piece its offset.
    The partition-tagged rows are written once and read back, so both uses see the
    same tags even when the input comes from a nondeterministic shuffle or a task is
    retried.
    """
    order_cols = [o.column for o in order]
    base = save_and_reload(df.withColumn("_pid", F.spark_partition_id())
                             .withColumn("_mid", F.monotonically_increasing_id()), "number_rows")
    base, jkeys = null_safe_keys(base, keys + order_cols)
    piece = jkeys + ["_pid"]
    local = base.withColumn("_local", F.row_number().over(Window.partitionBy(*piece).orderBy("_mid")))
    sizes = base.groupBy(*piece, *keys, *order_cols).agg(F.count(F.lit(1)).alias("_size"))
    group_keys = jkeys[: 2 * len(keys)]
    within = Window.partitionBy(*group_keys).orderBy(
        *[(F.col(o.column).desc_nulls_last() if o.desc else F.col(o.column).asc_nulls_last())
          if o.nulls_last else
          (F.col(o.column).desc_nulls_first() if o.desc else F.col(o.column).asc_nulls_first())
          for o in order], "_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*piece, F.coalesce(F.sum("_size").over(within), F.lit(0)).alias("_offset"))
    return (local.join(offsets, piece)
                 .withColumn(name, F.col("_offset") + F.col("_local"))
                 .drop(*piece, "_mid", "_local", "_offset"))
