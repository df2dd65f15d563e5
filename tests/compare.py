"""Multiset comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_VIEWS = ("raw_customers", "raw_interactions", "raw_transactions", "raw_campaigns", "customer_sync")


SPARK_TYPE_OF = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def _connect(sf_dir: str, views=RAW_VIEWS):
    con = duckdb.connect()
    for name in views:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def duckdb_rows(sf_dir: str, sql: str, views=RAW_VIEWS):
    cur = _connect(sf_dir, views).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def duckdb_types(sf_dir: str, sql: str, views=RAW_VIEWS):
    """(column, Spark type name) of the SQL's result, as DuckDB describes it."""
    described = _connect(sf_dir, views).execute(f"DESCRIBE {sql}").fetchall()
    return [(col, SPARK_TYPE_OF.get(dtype, dtype.lower())) for col, dtype, *_ in described]


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("s", str(v))


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sf_dir: str, sql: str, ordered_by: str | None = None):
    """Same columns and types, and the same multiset of rows (floats to 9 digits)."""
    cols, expected = duckdb_rows(sf_dir, sql)
    assert list(df.columns) == cols, (list(df.columns), cols)
    assert df.dtypes == duckdb_types(sf_dir, sql), (df.dtypes, duckdb_types(sf_dir, sql))
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = normalized(got), normalized(expected)
    if g != e:
        diff_g = [r for r in g if r not in set(e)][:5]
        diff_e = [r for r in e if r not in set(g)][:5]
        raise AssertionError(f"rows differ: spark-only {diff_g} duckdb-only {diff_e}")
    if ordered_by is not None:
        values = [r[cols.index(ordered_by)] for r in got]
        assert values == sorted(values, reverse=True), "not ordered"
