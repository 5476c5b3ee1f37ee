"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", decimal.Decimal(repr(round(v, float_digits))).normalize())
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, float_digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, float_digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    return v


def spark_rows(df, columns, float_digits=6):
    return [tuple(_norm(r[c], float_digits) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns, float_digits=6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i], float_digits) for i in idx) for r in rel.fetchall()]


def assert_same(df, con, sql, columns=None, ordered=False, float_digits=6):
    columns = columns or df.columns
    got = spark_rows(df, columns, float_digits)
    want = duck_rows(con, sql, columns, float_digits)
    if ordered:
        assert got == want, f"ordered rows differ; first spark {got[:3]} duckdb {want[:3]}"
        return
    g, w = Counter(got), Counter(want)
    if g != w:
        extra = list((g - w).elements())[:5]
        missing = list((w - g).elements())[:5]
        raise AssertionError(
            f"{len(got)} spark rows vs {len(want)} duckdb rows; only in spark: {extra}; only in duckdb: {missing}"
        )


def assert_agree(make_df, con, sql, columns=None, ordered=False, float_digits=6):
    """Like :func:`assert_same`, but when DuckDB raises, the Spark job must fail too."""
    try:
        con.sql(sql).fetchall()
    except duckdb.Error:
        try:
            make_df().collect()
        except Exception:
            return
        raise AssertionError("DuckDB statement fails but the Spark job succeeded")
    assert_same(make_df(), con, sql, columns=columns, ordered=ordered, float_digits=float_digits)
