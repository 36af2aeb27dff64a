"""Compare a Spark result with DuckDB running equivalent SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return normalized(df.collect())


def duck_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    try:
        return normalized(con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(df, tables_dir: str, sql: str, columns: list[str] | None = None):
    got = spark_rows(df)
    want = duck_rows(tables_dir, sql)
    if columns is not None:
        assert df.columns == columns
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the equivalent SQL"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
