"""Row-multiset comparison of a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from infra_analytics.sources.tables import SCHEMAS, table_path


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(tables_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()], names


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_df, tables_dir: str, sql: str) -> str:
    """Empty string when equal as multisets, else a short report."""
    cols = spark_df.columns
    expected, names = duck_rows(tables_dir, sql, cols)
    if sorted(names) != sorted(cols):
        return f"columns differ: spark {cols} sql {names}"
    got = spark_rows(spark_df)
    ce, cg = Counter(expected), Counter(got)
    if ce == cg:
        return ""
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    return (f"{len(got)} rows vs {len(expected)} expected\n missing: {missing}\n extra: {extra}")
