"""Helpers comparing a DataFrame with expected-result SQL run by DuckDB over the stored tables."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["marathon_results", "marathon_pages", "race_pages", "result_pages", "survey_responses", "survey_stat"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(it):
    return sorted((tuple(_norm(x) for x in r) for r in it), key=repr)


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def assert_matches(df, con, sql: str):
    cur = con.execute(sql)
    want = rows(cur.fetchall())
    cols = [d[0] for d in cur.description]
    got = rows(tuple(r) for r in df.collect())
    assert df.columns == cols
    assert len(got) == len(want)
    assert got == want
