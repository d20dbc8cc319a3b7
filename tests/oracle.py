"""Compare a Spark result with the same query written in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        vals = list(value.values()) if isinstance(value, dict) else list(value)
        return tuple(canon(v, f.dataType) for v, f in zip(vals, dtype.fields))
    if isinstance(dtype, T.ArrayType):
        return tuple(canon(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.MapType):
        items = value.items() if isinstance(value, dict) else zip(value["key"], value["value"])
        return tuple(sorted((canon(k, dtype.keyType), canon(v, dtype.valueType)) for k, v in items))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 9)
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    schema = df.schema
    return [canon(r, schema) for r in df.collect()]


def sql_rows(con, sql: str, schema: T.StructType) -> list[tuple]:
    return [canon(r, schema) for r in con.execute(sql).fetchall()]


def assert_same(df: DataFrame, con, sql: str) -> None:
    got = rows_of(df)
    want = sql_rows(con, sql, df.schema)
    cols = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    assert [c[0] for c in cols] == df.columns, (df.columns, [c[0] for c in cols])
    got_s, want_s = sorted(got, key=repr), sorted(want, key=repr)
    if got_s != want_s:
        extra = [r for r in got_s if r not in want_s][:5]
        missing = [r for r in want_s if r not in got_s][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")
